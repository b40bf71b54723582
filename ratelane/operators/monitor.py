"""Monitoring aggregates of the limiter, the joins and the topics.

Limiter rates are computed from ``limit.firings`` (one row per window
firing with its accepted and discarded counts) rather than from the emitted
rows: the sums are the same and the input is several times smaller. A
firing's time is the window end for the first firing and the late fact's
watermark for a re-firing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelane.operators.limit import window_starts

_US = 1_000_000


def _interval_start(ts: str, seconds: int) -> Column:
    us = F.unix_micros(F.col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * _US)))


def limiter_counters(firings: DataFrame) -> DataFrame:
    """Total emitted (accepted) and discarded rows over every window and firing."""
    return firings.agg(
        F.coalesce(F.sum("accepted"), F.lit(0)).cast("long").alias("records_emitted"),
        F.coalesce(F.sum("discarded"), F.lit(0)).cast("long").alias("records_discarded"),
    )


def update_rates(firings: DataFrame, interval: int = 60) -> DataFrame:
    """Accepted and discarded rows per second in each epoch-aligned interval of firing time."""
    return (
        firings.groupBy(_interval_start("fired_at", interval).alias("interval_start"))
        .agg(F.sum("accepted").alias("_a"), F.sum("discarded").alias("_d"))
        .select("interval_start", (F.col("_a") / interval).alias("accepted_per_s"),
                (F.col("_d") / interval).alias("discarded_per_s"))
    )


def discard_pct(firings: DataFrame, interval: int = 60, warn: float = 80.0, alert: float = 100.0
                ) -> DataFrame:
    """Discarded share of the limiter output per interval, with the alert band."""
    pct = F.try_divide(F.col("_d") * 100.0, (F.col("_a") + F.col("_d")).cast("double"))
    return (
        firings.groupBy(_interval_start("fired_at", interval).alias("interval_start"))
        .agg(F.sum("accepted").alias("_a"), F.sum("discarded").alias("_d"))
        .select("interval_start", pct.alias("discard_pct"))
        .withColumn("band", F.when(F.col("discard_pct") >= alert, "red")
                    .when(F.col("discard_pct") >= warn, "yellow").otherwise("green"))
    )


def partition_load(firings: DataFrame, buckets: int = 8, interval: int = 60) -> DataFrame:
    """Accepted rows per second per customer bucket (customer_number mod B) and interval."""
    return (
        firings.filter(F.col("accepted") > 0)
        .groupBy(_interval_start("fired_at", interval).alias("interval_start"),
                 F.pmod("customer_number", F.lit(buckets)).cast("int").alias("bucket"))
        .agg((F.sum("accepted") / interval).alias("accepted_per_s"))
    )


def trailing_discards(firings: DataFrame, size: int = 300, slide: int = 60) -> DataFrame:
    """Discarded rows with firing time in each sliding window of ``size`` seconds."""
    starts = F.explode(window_starts(F.unix_micros("fired_at"), size, slide)).alias("_ws")
    return (
        firings.filter(F.col("discarded") > 0)
        .select("discarded", starts)
        .groupBy("_ws").agg(F.sum("discarded").cast("long").alias("discarded"))
        .select(F.timestamp_micros("_ws").alias("window_start"),
                F.timestamp_micros(F.col("_ws") + F.lit(size * _US)).alias("window_end"), "discarded")
    )


def hot_customers(firings: DataFrame, top: int = 20) -> DataFrame:
    """The customers with the most discarded rows (a top-k report)."""
    per = (
        firings.groupBy("customer_number")
        .agg(F.sum("discarded").cast("long").alias("discarded"), F.sum("accepted").cast("long").alias("accepted"))
        .filter(F.col("discarded") > 0)
    )
    # The top-k keeps only ``top`` rows per partition before the single final sort.
    ordered = per.orderBy(F.col("discarded").desc(), F.col("customer_number").asc()).limit(top)
    w = Window.orderBy(F.col("discarded").desc(), F.col("customer_number").asc())
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "customer_number", "discarded",
                          "accepted")


def window_fill_histogram(counts: DataFrame) -> DataFrame:
    """Number of customer windows holding each number of facts."""
    return counts.groupBy("total").agg(F.count(F.lit(1)).alias("windows"))


def approx_active_customers(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers with facts per hour of event time (HyperLogLog++)."""
    return facts.groupBy(_interval_start("event_ts", 3600).alias("hour_start")).agg(
        F.approx_count_distinct("customer_number", rsd).alias("customers"))


def _lag_ms(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "lag_ms", ((F.unix_micros("ingested_at") - F.unix_micros("event_ts")) / 1000).cast("long"))


def lag_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 and the exact maximum of broker arrival delay per topic."""
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        _lag_ms(messages).groupBy("topic")
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"), F.max("lag_ms").alias("max_ms"))
        .select("topic", "messages", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
                F.col("_q")[2].alias("p99_ms"), "max_ms")
    )


def ingest_lag(messages: DataFrame, out_of_orderness: int = 30) -> DataFrame:
    """Per topic and hour of arrival: messages, how many arrived later than the bound, worst delay."""
    return (
        _lag_ms(messages)
        .groupBy("topic", _interval_start("ingested_at", 3600).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("messages"),
             F.count_if(F.col("lag_ms") > out_of_orderness * 1000).alias("late"),
             F.max("lag_ms").alias("max_lag_ms"))
    )


def enrichment_sizes(joined: DataFrame) -> DataFrame:
    """Address count and total phone count of every emitted address list (one address each)."""
    return joined.select("ref", "customer_number", F.lit(1).alias("address_count"), "phone_count")
