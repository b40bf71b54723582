"""What keeps the jobs' work in proportion to their input."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ratelane.functions.codec import inspect_changes
from ratelane.functions.schemas import ENTITIES, MESSAGE_SCHEMA
from ratelane.operators import enrich
from ratelane.session import apply_job_conf
from ratelane.sources.topics import archive_path

# Change messages made up for the test.
BODIES = {"customer": {"CUSTOMER_NUMBER": 1, "DISTRICT": "7", "CUSTOMER_NAME": 1.50}, "address": {"ADDRESS_ID": 5, "CUSTOMER_NUMBER": 1},
          "phone": {"ADDRESS_ID": 5, "TELEPHONE_NUMBER": "555"}}


def test_parsing_bodies_compiles_as_a_whole(spark):
    """Code that outgrows the JVM's limit for a method would run many times slower, one expression at a time."""
    rows = spark.createDataFrame([(e, json.dumps({"event_id": "e", "after": after})) for e, after in BODIES.items()],
                                 "entity string, value string").repartition(2)
    before = spark.conf.get("spark.sql.codegen.fallback")
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        found = {r["entity"]: r for r in inspect_changes(rows).collect()}
    finally:
        spark.conf.set("spark.sql.codegen.fallback", before)
    assert [found[e]["reason"] for e in ENTITIES] == [None, None, None]
    assert (found["customer"]["DISTRICT"], found["customer"]["CUSTOMER_NAME"]) == (7, "1.5")


def test_rows_with_their_phone_lists_are_not_grouped(spark):
    phones = spark.range(1, 8).select(F.lit(5).cast("long").alias("address_id"), F.concat(F.lit("p"), "id").alias("ref"),
                                      F.col("id").cast("int").alias("phone_count"))
    rows = spark.createDataFrame([("a", 5, 7), ("a", 5, 7), ("b", 5, 3), ("c", 5, 0), ("d", 6, 0)], "ref string, address_id long, phone_count int")
    found = enrich.first_phones(rows, phones, F.col("ref"), "phone_refs", block=2).collect()
    want = {"a": 7, "b": 3, "c": 0, "d": 0}
    # Grouping rows to put their lists together would make one of the two equal rows.
    assert sorted(r["ref"] for r in found) == ["a", "a", "b", "c", "d"]
    assert all(r["phone_refs"] == [f"p{i + 1}" for i in range(want[r["ref"]])] for r in found)
    texts = enrich.first_phones(rows, phones, F.col("ref"), "phone_refs", block=2, separator=",").collect()
    assert sorted((r["ref"], r["phone_refs"]) for r in texts) == sorted((r["ref"], ",".join(r["phone_refs"])) for r in found)


def test_rows_of_a_busy_address_are_spread_over_tasks(spark):
    phones = spark.range(1, 513).select(F.lit(5).cast("long").alias("address_id"), F.col("id").cast("string").alias("ref"),
                                        F.col("id").cast("int").alias("phone_count"))
    # Joins as on tables that are too large to send to every task.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = enrich.first_phones(phones, phones, F.col("ref"), "phone_refs").select(
            F.spark_partition_id().alias("task"), F.size("phone_refs").alias("listed")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r["listed"] for r in found) == list(range(1, 513)) and len({r["task"] for r in found}) > 1


def write_archives(spark, base, updates=range(2, 14)):
    """An address, a phone and updates of one customer, twelve within a minute, at the given seconds."""
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    names = MESSAGE_SCHEMA.names
    for entity, times in (("address", [0]), ("phone", [1]), ("customer", updates)):
        rows = []
        for offset, t in enumerate(times):
            when = at + dt.timedelta(seconds=t)
            row = {"key": None, "value": json.dumps({"event_id": "e", "after": BODIES[entity]}).encode(), "topic": entity, "partition": 0,
                   "offset": offset, "timestamp": when, "timestampType": 0, "ingested_at": when}
            rows.append(tuple(row[n] for n in names))
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(archive_path(base, entity))


def test_rows_are_written_by_route_without_sorting_their_documents(spark, tmp_path):
    apply_job_conf(spark)
    spark.range(8).select("id", (F.col("id") % 2).alias("route")).createOrReplaceTempView("routed_rows")
    spark.sql(f"create table by_route (id bigint, route bigint) using parquet partitioned by (route) location '{tmp_path}/by_route'")
    plan = spark.sql("explain insert into by_route select * from routed_rows").first()[0]
    spark.sql("drop table by_route")
    assert "Sort" not in plan
