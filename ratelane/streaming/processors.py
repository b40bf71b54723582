"""Steps that turn micro-batches into facts and limiter rows, with their state in tables.

State is what the joins and the limiter need of earlier micro-batches: the latest
version of every address and customer, the phones of every address and the facts of
open windows. Each micro-batch adds rows to the state tables and never changes
earlier ones, so a repeated micro-batch starts from the same state. All steps are
joins, windows and aggregates over the new rows and the rows they build on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelane.operators import enrich
from ratelane.operators.limit import LimiterParams, window_starts

PHONE_LIST_SCHEMA = ("ref string, address_id bigint, seq bigint, event_ts timestamp, "
                     "phone_refs array<string>, phone_count int")
ADDRESS_PHONES_SCHEMA = ("ref string, address_id bigint, customer_number bigint, seq bigint, "
                         "event_ts timestamp, address_ref string, phone_refs array<string>")
FACT_SCHEMA = ("ref string, customer_number bigint, seq bigint, event_ts timestamp, customer_ref string, "
               "address_id bigint, address_ref string, phone_refs array<string>")
ALL_ADDRESS_FACT_SCHEMA = ("ref string, customer_number bigint, seq bigint, event_ts timestamp, customer_ref string, "
                           "addresses array<struct<address_id:bigint,address_ref:string,phone_refs:array<string>>>")
LIMITER_SCHEMA = ("ref string, customer_number bigint, seq bigint, event_ts timestamp, window_start timestamp, "
                  "window_end timestamp, firing int, rank int, route string, fired_at timestamp")

_ADDRESS_STATE = "address_id bigint, address struct<item:string,owner:bigint>, phones int, held int, latest boolean"
_CUSTOMER_STATE = ("customer_number bigint, customer string, address struct<address_id:bigint,item:string,phone_count:int>, "
                   "facts bigint, latest boolean")
_SEEN_FACTS = "ref string, customer_number bigint, seq bigint, event_us bigint, watermark bigint"


class StateTables:
    """Tables under ``folder`` to which every micro-batch adds a part of its own.

    A repeated micro-batch reads the parts of earlier ones and replaces its own.
    """

    def __init__(self, spark: SparkSession, folder: str, batch_id: int):
        self.spark, self.folder, self.batch_id = spark, folder, batch_id

    def earlier(self, name: str, schema: str) -> DataFrame:
        """Rows that earlier micro-batches added, with their number ``batch``."""
        schema = f"{schema}, batch bigint"
        if not self.batch_id:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}").filter(F.col("batch") < self.batch_id)

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the part of this micro-batch and return its rows."""
        part = f"{self.folder}/{name}/batch={self.batch_id}"
        rows.write.mode("overwrite").parquet(part)
        return self.spark.read.schema(rows.schema).parquet(part)


Step = Callable[[DataFrame, StateTables], DataFrame]


@dataclass(frozen=True)
class TableStream:
    """A stream whose rows come from ``step``, given each micro-batch of ``source`` and the state tables.

    ``complete`` adds what only the stream's own output carries (lists, documents); steps
    that follow get the slim rows.
    """

    source: DataFrame
    step: Step
    complete: Step | None = None

    def rows(self, batch: DataFrame, state: StateTables) -> DataFrame:
        found = self.step(batch, state)
        return self.complete(found, state) if self.complete else found

    def then(self, step: Step) -> TableStream:
        return TableStream(self.source, lambda batch, state: step(self.step(batch, state), state))


def _so_far(key: str):
    """Rows of a key in the order of micro-batches and arrival, and the same up to the current row."""
    in_order = Window.partitionBy(key).orderBy("batch", "seq")
    return in_order, in_order.rowsBetween(Window.unboundedPreceding, 0)


def join_phones(changes: DataFrame, state: StateTables) -> DataFrame:
    """Address and phone changes with the latest version of their address and the phones that the join holds.

    ``changes`` have ``ref, item, entity, seq, event_ts, customer_number, address_id``; ``item`` is what facts carry of a
    message. ``phones`` counts all phones of the address so far and ``held`` those shown with it (see ``enrich.address_phones``).
    """
    is_address = F.col("entity") == "address"
    new = changes.filter("entity != 'customer'").select(
        "ref", "seq", "event_ts", "address_id", F.lit(state.batch_id).cast("bigint").alias("batch"),
        F.when(is_address, F.struct("item", F.col("customer_number").alias("owner"))).alias("address"),
        F.when(~is_address, F.col("item")).alias("phone"))
    before = state.earlier("addresses", _ADDRESS_STATE).filter("latest").drop("latest")
    in_order, so_far = _so_far("address_id")

    def last(value: str | Column) -> Column:
        return F.last(value, ignorenulls=True).over(so_far)

    rows = new.unionByName(before, allowMissingColumns=True).select(
        "ref", "seq", "event_ts", "address_id", "batch", "phone", "held", last("address").alias("address"),
        (F.coalesce(last("phones"), F.lit(0)) + F.count("phone").over(so_far)).cast("int").alias("phones"))
    shown = F.when(F.col("phone").isNotNull() & F.col("address").isNotNull(), F.col("phones")).otherwise(F.col("held"))
    rows = rows.withColumn("held", F.coalesce(last(shown), F.lit(0))).withColumn("latest", F.lead("batch").over(in_order).isNull())
    return state.add("addresses", rows.filter(F.col("batch") == state.batch_id).drop("batch"))


def join_customers(changes: DataFrame, addresses: DataFrame, state: StateTables) -> DataFrame:
    """Facts: the latest customer version and address after every change once both are known.

    ``addresses`` are rows of ``join_phones``; ``facts`` numbers a customer's facts from 1.
    """
    customers = changes.filter("entity = 'customer'").select(
        "ref", "seq", "event_ts", "customer_number", F.col("item").alias("customer"))
    lists = addresses.filter("address is not null").select(
        "ref", "seq", "event_ts", F.col("address.owner").alias("customer_number"),
        F.struct("address_id", F.col("address.item").alias("item"), F.col("held").alias("phone_count")).alias("address"))
    new = customers.unionByName(lists, allowMissingColumns=True).withColumn("batch", F.lit(state.batch_id).cast("bigint"))
    before = state.earlier("facts", _CUSTOMER_STATE).filter("latest").drop("latest")
    in_order, so_far = _so_far("customer_number")

    def last(value: str) -> Column:
        return F.last(value, ignorenulls=True).over(so_far)

    is_new = F.col("batch") == state.batch_id
    rows = new.unionByName(before, allowMissingColumns=True).select(
        "ref", "seq", "event_ts", "customer_number", "batch", last("customer").alias("customer"), last("address").alias("address"),
        F.coalesce(last("facts"), F.lit(0)).alias("facts"), F.lead("batch").over(in_order).isNull().alias("latest"))
    complete = F.col("customer").isNotNull() & F.col("address").isNotNull()
    rows = rows.withColumn("facts", F.col("facts") + F.count(F.when(is_new & complete, True)).over(so_far))
    return state.add("facts", rows.filter(is_new).drop("batch")).filter(complete).select(
        "ref", "customer_number", "seq", "event_ts", "customer", "address.*", "facts")


def held_phones(spark: SparkSession, folder: str) -> DataFrame:
    """All phones in the state tables: ``address_id``, ``phone_count`` (the phone's number at its address) and ``phone``, its item.

    Later phones have higher numbers, so rows of an earlier micro-batch find the same phones at any time.
    """
    return spark.read.schema("address_id bigint, phone string, phones int").parquet(f"{folder}/addresses").filter(
        "phone is not null").select("address_id", F.col("phones").alias("phone_count"), "phone")


def with_phones(rows: DataFrame, phones: DataFrame, name: str = "phone_refs", separator: str | None = None) -> DataFrame:
    """Add ``name``: the items of the first ``phone_count`` of ``held_phones`` of the row's address, with a ``separator`` as one text."""
    phones = phones.join(rows.select("address_id").distinct(), "address_id", "left_semi")
    return enrich.first_phones(rows, phones, F.col("phone"), name, separator=separator)


def all_address_facts(changes: DataFrame, state: StateTables) -> DataFrame:
    """Facts of this micro-batch that list every address the customer owns (see ``enrich.customer_facts_all_addresses``)."""
    head = "ref string, seq bigint, event_ts timestamp, "
    earlier = state.earlier("addresses", head + _ADDRESS_STATE).filter("address is not null")
    known = state.earlier("customers", head + "customer_number bigint").groupBy("customer_number").agg(
        F.max_by(F.struct("ref", "event_ts"), "seq").alias("version"), F.max("seq").alias("seq")).select(
        "version.*", "customer_number", "seq")
    customers = state.add("customers", changes.filter("entity = 'customer'").select("ref", "seq", "event_ts", "customer_number"))
    rows = join_phones(changes, state).filter("address is not null")
    joined = rows.drop("phone").unionByName(earlier.filter("latest").drop("batch")).select(
        "ref", "address_id", F.col("address.owner").alias("customer_number"), "seq", "event_ts",
        F.col("address.item").alias("address_ref"), F.col("held").alias("phone_count"))
    return enrich.owned_address_facts(
        customers.unionByName(known), joined, held_phones(state.spark, state.folder).withColumnRenamed("phone", "ref"),
        since=changes.agg(F.min("seq")).first()[0], owners=earlier.select(F.col("address.owner").alias("customer_number")).distinct())


# ---------------------------------------------------------------- limiter


def _instant(us: int) -> dt.datetime:
    """The time of epoch microseconds, whatever the machine's time zone."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


@dataclass(frozen=True)
class DueWindows:
    """Pairs of facts and windows that this micro-batch can fire, and the watermark before and after it (microseconds)."""

    pairs: DataFrame
    new_facts: DataFrame
    before: int
    after: int

    def closes(self) -> Column:
        """The window's end is passed with this micro-batch."""
        return (F.col("end") > self.before) & (F.col("end") <= self.after)


def due_windows(facts: DataFrame, state: StateTables, params: LimiterParams) -> DueWindows:
    """Keep the new facts and find the windows that the watermark closes or that are within their lateness.

    The watermark is the highest event time of all earlier micro-batches minus the out-of-orderness bound. A fact keeps
    the watermark it met. Of the facts seen earlier, only those that may stand in such windows are read.
    """
    earlier = state.earlier("limited", _SEEN_FACTS)

    def watermark(*highest: int | None) -> int:
        known = [h // 1000 * 1000 - params.out_of_orderness * 1_000_000 for h in highest if h is not None]
        return max([0, *known])

    highest = earlier.agg(F.max("event_us")).first()[0]
    before = watermark(highest)
    new = state.add("limited", facts.select(
        "ref", "customer_number", "seq", F.unix_micros("event_ts").alias("event_us"), F.lit(before).cast("bigint").alias("watermark")))
    after = watermark(highest, new.agg(F.max("event_us")).first()[0])
    size, lateness = params.size * 1_000_000, params.lateness * 1_000_000
    new = new.withColumn("batch", F.lit(state.batch_id).cast("bigint"))
    pairs = earlier.filter(F.col("event_us") >= before - size - lateness).unionByName(new).select(
        "*", F.explode(window_starts(F.col("event_us"), params.size, params.slide)).alias("start")).withColumn("end", F.col("start") + size)
    due = pairs.filter((F.col("end") > before - lateness) & (F.col("end") <= after) & (F.col("watermark") < F.col("end") + lateness))
    return DueWindows(due.withColumn("on_time", F.col("watermark") < F.col("end")), new, before, after)


def limit_windows(facts: DataFrame, state: StateTables, params: LimiterParams, order: str = "arrival") -> DataFrame:
    """Rows of the windows that fire with this micro-batch: the first ``limit`` facts of each are accepted, the rest discarded.

    A window fires when the watermark passes its end. A fact that arrives within the allowed lateness fires the whole
    window again (firing 1, 2, ...). A fact whose last window is beyond that comes once with route 'late' and no window.
    """
    due = due_windows(facts, state, params)
    window = Window.partitionBy("customer_number", "start")
    late = F.when(~F.col("on_time"), True)
    # The first late fact of a window without others fires it for the first time.
    first_late = F.when(F.max("on_time").over(window), F.lit(1)).otherwise(F.lit(0))
    arrived = window.orderBy("batch", "seq").rowsBetween(Window.unboundedPreceding, 0)
    own = F.when(F.col("on_time"), F.lit(0)).otherwise(F.count(late).over(arrived) - 1 + first_late)
    pairs = due.pairs.withColumn("own", own.cast("int"))
    # Firings of this micro-batch: the first one of closing windows, and one for each late fact that is new.
    fires = F.when(due.closes(), F.lit(0)).when(~F.col("on_time") & (F.col("batch") == state.batch_id), F.col("own"))
    pairs = pairs.withColumn("_from", F.min(fires).over(window)).withColumn("_to", F.max(fires).over(window))
    fired = pairs.filter("_from is not null and own <= _to").withColumn("firing", F.explode(F.sequence(F.greatest("own", "_from"), "_to")))
    ranked = Window.partitionBy("customer_number", "start", "firing").orderBy(*(["event_us", "seq"] if order == "event_time" else ["seq"]))
    fired = fired.withColumn("rank", F.row_number().over(ranked)).select(
        "ref", "customer_number", "seq", F.timestamp_micros("event_us").alias("event_ts"), F.timestamp_micros("start").alias("window_start"),
        F.timestamp_micros("end").alias("window_end"), "firing", "rank",
        F.when(F.col("rank") <= params.limit, "accepted").otherwise("discarded").alias("route"),
        F.when(due.closes(), F.timestamp_micros("end")).otherwise(F.lit(_instant(due.before))).alias("fired_at"))
    last_end = F.array_max(window_starts(F.col("event_us"), params.size, params.slide)) + params.size * 1_000_000
    dropped = due.new_facts.filter(last_end + params.lateness * 1_000_000 <= due.before).select(
        "ref", "customer_number", "seq", F.timestamp_micros("event_us").alias("event_ts"), F.lit("late").alias("route"))
    return fired.unionByName(dropped, allowMissingColumns=True)


def count_windows(facts: DataFrame, state: StateTables, params: LimiterParams) -> DataFrame:
    """Facts of every customer and window that closes with this micro-batch; facts behind their window are left out."""
    due = due_windows(facts, state, params)
    return due.pairs.filter(due.closes()).groupBy("customer_number", "start", "end").agg(F.count(F.lit(1)).alias("total")).select(
        "customer_number", F.timestamp_micros("start").alias("window_start"), F.timestamp_micros("end").alias("window_end"), "total",
        F.least("total", F.lit(params.limit).cast("long")).alias("accepted")).withColumn("discarded", F.col("total") - F.col("accepted"))
