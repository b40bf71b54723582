"""Keyed current-state tables: latest versions per key, merged slice by slice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelane.functions.schemas import CUSTOMER_FIELDS
from ratelane.operators.ordering import running_last

CUSTOMER_SNAPSHOT_COLUMNS = ("customer_name", "customer_tier_code", "district", "sales_route", "delivery_instr")


def latest_customers(customers: DataFrame) -> DataFrame:
    """Latest valid version of each customer (highest seq) and its number of versions.

    One aggregation with map-side partial aggregation, so a hot customer is
    combined on every executor before the shuffle.
    """
    row = F.struct("ref", "seq", "event_ts", *CUSTOMER_SNAPSHOT_COLUMNS)
    return (
        customers.groupBy("customer_number")
        .agg(F.max_by(row, "seq").alias("_v"), F.count(F.lit(1)).alias("versions"))
        .select("customer_number", "_v.ref", "_v.seq", "_v.event_ts", "versions",
                *[f"_v.{c}" for c in CUSTOMER_SNAPSHOT_COLUMNS])
    )


def merge_customer_snapshot(snapshot: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge a slice of customer changes into a snapshot keyed by customer_number.

    A change replaces the stored row only if it is newer (higher seq), and is
    counted as a version only then, so merging a slice a second time leaves
    the snapshot unchanged.
    """
    incoming = latest_customers(changes)
    if snapshot is None:
        return incoming
    stored_seq = snapshot.select("customer_number", F.col("seq").alias("_stored_seq"))
    fresh = changes.join(stored_seq, "customer_number", "left").filter(
        F.col("_stored_seq").isNull() | (F.col("seq") > F.col("_stored_seq"))).drop("_stored_seq")
    incoming = latest_customers(fresh)
    cols = ["customer_number", "ref", "seq", "event_ts", "versions", *CUSTOMER_SNAPSHOT_COLUMNS]
    both = snapshot.select(*cols).unionByName(incoming.select(*cols))
    row = F.struct(*[c for c in cols if c not in ("customer_number", "versions")])
    return (
        both.groupBy("customer_number")
        .agg(F.max_by(row, "seq").alias("_v"), F.sum("versions").alias("versions"))
        .select("customer_number", "_v.ref", "_v.seq", "_v.event_ts", "versions",
                *[f"_v.{c}" for c in CUSTOMER_SNAPSHOT_COLUMNS])
    )


def customer_history(customers: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Periods during which a customer's attributes stayed the same, by event time.

    Of versions with one event time the last to arrive counts. A period ends
    where the next one begins; the last has a null ``valid_to``. A customer's
    versions are scanned in chunks of ``chunk_seconds`` of event time.
    """
    attributes = [f.lower() for f in CUSTOMER_FIELDS if f != "CUSTOMER_NUMBER"]
    chunk = chunk_seconds * 1_000_000
    versions = customers.groupBy("customer_number", "event_ts").agg(
        F.max_by(F.struct("ref", *attributes), "seq").alias("_v")).withColumn("_at", F.unix_micros("event_ts"))
    versions = versions.withColumn("_same", F.sha2(F.to_json(F.struct(*[F.col(f"_v.{a}") for a in attributes])), 256))
    periods = running_last(versions, ["customer_number"], "_at", ["_same"], chunk=chunk, include_current=False).filter(
        ~F.col("_same").eqNullSafe(F.col("_same_last"))).withColumn("_back", -F.col("_at"))
    return running_last(periods, ["customer_number"], "_back", ["event_ts"], chunk=chunk, include_current=False).select(
        "customer_number", F.col("event_ts").alias("valid_from"), F.col("event_ts_last").alias("valid_to"), "_v.*")


def latest_addresses(addresses: DataFrame) -> DataFrame:
    """Latest version of each address with its owner, versions and distinct owners."""
    row = F.struct("ref", "seq", "customer_number", "city")
    return (
        addresses.groupBy("address_id")
        .agg(F.max_by(row, "seq").alias("_v"), F.count(F.lit(1)).alias("versions"),
             F.countDistinct("customer_number").alias("owners"))
        .select("address_id", "_v.ref", "_v.seq", "_v.customer_number", "_v.city", "versions", "owners")
    )


def current_phone_lists(phones: DataFrame) -> DataFrame:
    """All valid phones of each address in arrival order, as the join state holds them at the end."""
    return (
        phones.groupBy("address_id")
        .agg(F.array_sort(F.collect_list(F.struct("seq", "ref"))).alias("_p"))
        .select("address_id", F.transform("_p", lambda p: p["ref"]).alias("phone_refs"))
        .withColumn("phone_count", F.size("phone_refs"))
    )


def current_customer_facts(facts: DataFrame) -> DataFrame:
    """The fact with the highest seq of every customer."""
    cols = [c for c in facts.columns if c != "customer_number"]
    return (
        facts.groupBy("customer_number").agg(F.max_by(F.struct(*cols), "seq").alias("_v"))
        .select("customer_number", *[f"_v.{c}" for c in cols])
    )


def merge_current_facts(table: DataFrame, facts: DataFrame) -> DataFrame:
    """Upsert newer facts into a table keyed by customer_number (highest seq wins)."""
    return current_customer_facts(table.unionByName(facts.select(*table.columns)))


def stale_address_facts(current_facts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Customers whose latest fact shows an address now owned by someone else."""
    owners = addresses.select("address_id", F.col("customer_number").alias("current_owner"))
    return (
        current_facts.join(owners, "address_id")
        .filter(F.col("current_owner") != F.col("customer_number"))
        .select("customer_number", "ref", "address_id", "current_owner")
    )
