"""Audits of what the sources send and of the typed backlog before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelane.functions.schemas import FIELDS, JOB_TOKEN_KEYS, PRODUCER_TOKEN_KEYS
from ratelane.operators.ordering import DEFAULT_CHUNK, running_last


def changes_by_op_type(valid: DataFrame) -> DataFrame:
    """Valid changes per topic and operation type (exact text; null is a group)."""
    key = F.when(F.col("entity") == "customer", F.col("CUSTOMER_NUMBER")).otherwise(F.col("ADDRESS_ID"))
    return valid.groupBy("topic", "op_type").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct(key).alias("customers_or_addresses"))


def quarantine_counts(rejected: DataFrame, messages: DataFrame) -> DataFrame:
    """Rejected messages per topic and reason, with their share of the topic's messages."""
    totals = messages.groupBy("topic").agg(F.count(F.lit(1)).alias("_all"))
    return (
        rejected.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))
        .join(totals, "topic")
        .select("topic", "reason", "messages", (F.col("messages") * 100.0 / F.col("_all")).alias("share_pct"))
    )


def token_spellings(valid: DataFrame) -> DataFrame:
    """Valid messages per topic by the spelling of their trail token keys."""
    keys = F.coalesce(F.col("token_keys"), F.array().cast("array<string>"))

    def has_any(names) -> F.Column:
        return F.exists(keys, lambda k: k.isin(*names))

    producer, job = has_any(PRODUCER_TOKEN_KEYS), has_any(JOB_TOKEN_KEYS)
    spelling = (F.when(producer & job, "both").when(producer, "producer").when(job, "job").otherwise("none"))
    return valid.groupBy("topic", spelling.alias("spelling")).agg(F.count(F.lit(1)).alias("messages"))


def producer_resends(valid: DataFrame) -> DataFrame:
    """Change ids published in two or more distinct messages of a topic."""
    return (
        valid.filter(F.col("event_id").isNotNull())
        .groupBy("topic", "event_id")
        .agg(F.count(F.lit(1)).alias("messages"), F.min_by("ref", "seq").alias("first_ref"),
             F.max_by("ref", "seq").alias("last_ref"))
        .filter(F.col("messages") >= 2)
    )


def field_changes(customers: DataFrame, addresses: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """One row per change and image field that differs from the previous version in arrival order.

    Values are compared as decoded; null equals null only. First versions give no rows.
    """
    versions = [
        rows.select("ref", F.lit(entity).alias("entity"), F.col(key).alias("entity_id"), "seq", F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f.lower()).cast("string").alias("value")) for f in FIELDS[entity]
        ]).alias("_image"))
        for rows, entity, key in ((customers, "customer", "customer_number"), (addresses, "address", "address_id"))]
    scanned = running_last(versions[0].unionByName(versions[1]), ["entity", "entity_id"], "seq", ["_image"],
                           chunk=chunk, include_current=False).filter(F.col("_image_last").isNotNull())
    pairs = F.zip_with("_image_last", "_image", lambda old, new: F.struct(
        new["field"].alias("field"), old["value"].alias("old_value"), new["value"].alias("new_value")))
    return scanned.select("ref", "entity", "entity_id", "seq", F.inline(
        F.filter(pairs, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))))


def trace_messages(messages: DataFrame, orphans: DataFrame, facts: DataFrame, emitted: DataFrame) -> DataFrame:
    """What became of each message: rejected, orphan, unjoined, late, accepted or discarded.

    ``messages`` has ``ref``, ``topic``, ``seq`` and ``reason``; ``emitted`` is the output of ``limit.emissions``.
    """
    marked = (messages.join(orphans.select("ref", F.lit(True).alias("_orphan")), "ref", "left")
              .join(facts.select("ref", F.lit(True).alias("_fact")), "ref", "left")
              .join(emitted, "ref", "left"))
    outcome = (F.when(F.col("reason").isNotNull(), "rejected").when(F.col("_orphan"), "orphan")
               .when(F.col("_fact").isNull(), "unjoined").when(F.col("accepted").isNull(), "late")
               .when(F.col("accepted") > 0, "accepted").otherwise("discarded"))
    return marked.select("ref", "topic", "seq", outcome.alias("outcome"), F.coalesce("accepted", F.lit(0)).alias("accepted"),
                         F.coalesce("discarded", F.lit(0)).alias("discarded"))


def suppressed_customers(facts: DataFrame, emitted: DataFrame) -> DataFrame:
    """The latest fact of every customer whose latest fact no window accepted.

    Adds ``cause``, ``delivered_ref`` (the last fact that was accepted) and
    ``missed``, the number of facts since then.
    """
    judged = facts.join(emitted, "ref", "left")
    passed = F.when(F.col("accepted") > 0, F.col("seq"))
    latest = F.struct(*[c for c in facts.columns if c != "customer_number"],
                      F.when(F.col("accepted").isNull(), "late").otherwise("discarded").alias("cause"))
    per = judged.groupBy("customer_number").agg(
        F.max_by(latest, "seq").alias("_latest"), F.max(passed).alias("_delivered"),
        F.max_by("ref", passed).alias("delivered_ref"))
    held = per.filter(F.col("_delivered").isNull() | (F.col("_delivered") < F.col("_latest.seq")))
    missed = (facts.select("customer_number", "seq").join(held.select("customer_number", "_delivered"), "customer_number")
              .filter(F.col("_delivered").isNull() | (F.col("seq") > F.col("_delivered")))
              .groupBy("customer_number").agg(F.count(F.lit(1)).alias("missed")))
    return held.join(missed, "customer_number").select("customer_number", "_latest.*", "delivered_ref", "missed")


def preview_backlog_facts(backlog: DataFrame, customers: DataFrame, joined: DataFrame) -> DataFrame:
    """The facts that publishing the backlog would add, with ``phone_count`` phones of their address.

    Every backlog row with a customer number meets the latest address list that
    names this customer as owner. ``joined`` is the output of ``enrich.address_phones``.
    """
    lists = joined.groupBy("customer_number").agg(
        F.max_by(F.struct("address_id", "address_ref", "phone_count"), "seq").alias("_list"))
    known = customers.select("customer_number").distinct().withColumn("_known", F.lit(True))
    return (
        backlog.select("event_id", F.col("after.CUSTOMER_NUMBER").alias("customer_number"))
        .join(lists.join(known, "customer_number", "left"), "customer_number")
        .select("event_id", "customer_number", F.col("_known").isNull().alias("new_customer"), "_list.*")
    )


def validate_backlog(backlog: DataFrame) -> DataFrame:
    """Backlog rows per problem: null_event_id, null_after, null_key, duplicate_event_id.

    A row counts under every problem it has; every row holding a repeated
    event id counts. Only aggregates are used: the first three are counts
    over the backlog and the last sums the per-id counts of repeated ids.
    """
    simple = backlog.agg(
        F.count_if(F.col("event_id").isNull()).alias("null_event_id"),
        F.count_if(F.col("after").isNull()).alias("null_after"),
        F.count_if(F.col("after").isNotNull() & F.col("after.CUSTOMER_NUMBER").isNull()).alias("null_key"),
    )
    dup = (
        backlog.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= 2)
        .agg(F.lit("duplicate_event_id").alias("reason"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"))
    )
    reasons = ["null_event_id", "null_after", "null_key"]
    stacked = simple.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).cast("long").alias("rows")) for r in reasons])).alias("_r")
    ).select("_r.reason", "_r.rows")
    return stacked.unionByName(dup).filter(F.col("rows") > 0)


def backlog_messages(backlog: DataFrame, topic: str) -> DataFrame:
    """Backlog rows as topic messages: key = event id bytes, value = the row as JSON."""
    return backlog.select(
        F.col("event_id").cast("binary").alias("key"),
        F.to_json(F.struct("event_id", "tokens", "op_table", "op_type", "op_ts", "after")).alias("value"),
        F.lit(topic).alias("topic"),
    )
