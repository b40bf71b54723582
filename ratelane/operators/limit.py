"""Per-customer rate limiting of facts in sliding event-time windows.

Each fact belongs to every epoch-aligned window ``[start, start + size)``
that contains its event time (``size / slide`` windows with the defaults).
Within each customer and window the first ``limit`` facts are accepted and
the rest discarded. Windows decide independently, so one fact may be
accepted in one window and discarded in another.

Lateness follows an event-time watermark: for each fact, the highest event
time among all earlier facts minus the out-of-orderness bound. A pair of fact
and window is on time while the watermark is before the window end, late
within the allowed lateness after it (it re-fires the whole window) and
expired beyond that. Ranks are computed with ``ordering.group_rank`` so a hot
customer's windows are split into parallel chunks of arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.operators.ordering import DEFAULT_CHUNK, chunk_of, group_rank, running_max_before

_US = 1_000_000


@dataclass(frozen=True)
class LimiterParams:
    """Window size and slide, the limit N and the lateness bounds, in seconds."""

    size: int = 300
    slide: int = 60
    limit: int = 10
    out_of_orderness: int = 30
    lateness: int = 60

    def check(self) -> "LimiterParams":
        if self.size <= 0 or self.slide <= 0:
            raise ValueError("window size and slide must be positive")
        if self.limit < 0:
            raise ValueError("the limit N must not be negative")
        if self.out_of_orderness < 0 or self.lateness < 0:
            raise ValueError("out-of-orderness and allowed lateness must not be negative")
        return self


def _micros(col: str) -> Column:
    return F.unix_micros(F.col(col))


def window_starts(ts_us: Column, size: int, slide: int) -> Column:
    """Array of the epoch-aligned window starts (micros) whose window holds ``ts_us``."""
    size_us, slide_us = size * _US, slide * _US
    last = ts_us - F.pmod(ts_us, F.lit(slide_us))
    lowest = ts_us - F.lit(size_us - 1)
    first = lowest + F.pmod(-lowest, F.lit(slide_us))
    return F.when(first <= last, F.sequence(first, last, F.lit(slide_us))).otherwise(
        F.array().cast("array<bigint>"))


def sliding_windows(facts: DataFrame, size: int = 300, slide: int = 60) -> DataFrame:
    """One row per fact and window that contains it: adds window_start and window_end."""
    start = F.explode(window_starts(_micros("event_ts"), size, slide)).alias("_ws")
    return facts.select("*", start).select(
        *facts.columns,
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(size * _US)).alias("window_end"),
    )


def rank_in_windows(windows: DataFrame, order: str = "arrival", chunk: int = DEFAULT_CHUNK,
                    time_chunk_seconds: int = 1, totals: dict[str, Column] | None = None) -> DataFrame:
    """Rank facts within each customer and window: by ``seq`` or by (event_ts, seq)."""
    keys = ["customer_number", "window_start"]
    if order == "arrival":
        return group_rank(windows, keys, ["seq"], chunk_of("seq", chunk), totals=totals)
    if order == "event_time":
        chunk_col = F.floor(_micros("event_ts") / F.lit(time_chunk_seconds * _US)).cast("long")
        return group_rank(windows, keys, ["event_ts", "seq"], chunk_col, totals=totals)
    raise ValueError(f"unknown order {order!r}; use 'arrival' or 'event_time'")


def route(ranked: DataFrame, limit: int) -> DataFrame:
    return ranked.withColumn(
        "route", F.when(F.col("rank") <= limit, F.lit("accepted")).otherwise(F.lit("discarded")))


def route_facts(facts: DataFrame, params: LimiterParams = LimiterParams(), order: str = "arrival",
                chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every fact and window pair with its rank and route, lateness ignored."""
    params.check()
    windows = sliding_windows(facts, params.size, params.slide)
    return route(rank_in_windows(windows, order, chunk), params.limit)


def window_counts(facts: DataFrame, params: LimiterParams = LimiterParams()) -> DataFrame:
    """Per customer and window: total facts, accepted = min(N, total), discarded = the rest."""
    params.check()
    return (
        sliding_windows(facts, params.size, params.slide)
        .groupBy("customer_number", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("total"))
        .withColumn("accepted", F.least(F.col("total"), F.lit(params.limit).cast("long")))
        .withColumn("discarded", F.col("total") - F.col("accepted"))
    )


def with_watermark(facts: DataFrame, out_of_orderness: int = 30, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``watermark``: the highest event time of all earlier facts minus the bound."""
    scanned = running_max_before(facts, "seq", "event_ts", "_max_before", chunk=chunk)
    return scanned.withColumn(
        "watermark",
        F.timestamp_micros(F.unix_micros("_max_before") - F.lit(out_of_orderness * _US)),
    ).drop("_max_before")


def classify_pairs(facts_wm: DataFrame, params: LimiterParams) -> DataFrame:
    """Fact and window pairs with ``lateness`` 'on_time', 'late' or 'expired'."""
    windows = sliding_windows(facts_wm, params.size, params.slide)
    w, end = F.col("watermark"), F.col("window_end")
    late_until = F.timestamp_micros(F.unix_micros("window_end") + F.lit(params.lateness * _US))
    cls = (F.when(w.isNull() | (w < end), "on_time").when(w < late_until, "late").otherwise("expired"))
    return windows.withColumn("lateness", cls)


def kept_pairs(facts_wm: DataFrame, params: LimiterParams, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Non-expired pairs ranked by arrival within their window, with the window's
    number of on-time and late pairs (``n_on_time``, ``n_late``)."""
    kept = classify_pairs(facts_wm, params).filter(F.col("lateness") != "expired")
    return rank_in_windows(kept, "arrival", chunk, totals={
        "n_on_time": F.col("lateness") == "on_time",
        "n_late": F.col("lateness") == "late",
    })


def late_refire(facts_wm: DataFrame, params: LimiterParams = LimiterParams(),
                chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Limiter output with re-firings: one row per fact, window and firing.

    On-time pairs precede late ones in arrival order (the watermark never goes
    back), so firing k holds exactly the kept pairs ranked up to
    ``n_on_time + k`` and a pair keeps its rank in every firing it joins.
    """
    params.check()
    ranked = kept_pairs(facts_wm, params, chunk)
    first_firing = F.when(F.col("lateness") == "on_time", F.lit(0)).otherwise(
        F.col("rank") - F.col("n_on_time"))
    out = ranked.select(
        "*", F.explode(F.sequence(first_firing.cast("int"), F.col("n_late").cast("int"))).alias("firing"))
    return route(out, params.limit)


def firings(facts_wm: DataFrame, params: LimiterParams = LimiterParams(),
            chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """One row per window firing: when it fired and how many facts it accepted and discarded.

    Firing 0 fires at the window end and holds the on-time pairs; firing k is
    started by the k-th late pair, fires at that pair's watermark and holds
    ``n_on_time + k`` pairs. Summing these equals counting ``late_refire`` rows.
    """
    params.check()
    ranked = kept_pairs(facts_wm, params, chunk)
    on_time = F.col("lateness") == "on_time"
    size = F.when(on_time, F.col("n_on_time")).otherwise(F.col("rank"))
    return (
        ranked.filter((on_time & (F.col("rank") == 1)) | ~on_time)
        .select(
            "customer_number", "window_start", "window_end",
            F.when(on_time, F.lit(0)).otherwise(F.col("rank") - F.col("n_on_time")).cast("int").alias("firing"),
            F.when(on_time, F.col("window_end")).otherwise(F.col("watermark")).alias("fired_at"),
            size.cast("long").alias("size"),
        )
        .withColumn("accepted", F.least(F.col("size"), F.lit(params.limit).cast("long")))
        .withColumn("discarded", F.col("size") - F.col("accepted"))
    )


def emissions(facts_wm: DataFrame, params: LimiterParams = LimiterParams(),
              chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Per fact how many ``late_refire`` rows accept and discard it; facts without such rows are absent.

    A pair is in every firing from its own on, so the rows are counted without listing them.
    """
    params.check()
    own_firing = F.when(F.col("lateness") == "on_time", F.lit(0)).otherwise(F.col("rank") - F.col("n_on_time"))
    times, passes = F.col("n_late") - own_firing + 1, F.col("rank") <= params.limit
    return kept_pairs(facts_wm, params, chunk).groupBy("ref").agg(
        F.sum(F.when(passes, times).otherwise(0)).cast("long").alias("accepted"),
        F.sum(F.when(passes, 0).otherwise(times)).cast("long").alias("discarded"))


def late_dropped(facts_wm: DataFrame, params: LimiterParams = LimiterParams()) -> DataFrame:
    """Facts whose every window has expired: watermark at or past the last
    window's end plus the allowed lateness."""
    params.check()
    ts = _micros("event_ts")
    starts = window_starts(ts, params.size, params.slide)
    last_end = F.try_element_at(starts, F.lit(-1)) + F.lit(params.size * _US)
    return facts_wm.filter(
        (F.size(starts) > 0) & F.col("watermark").isNotNull()
        & (F.unix_micros("watermark") >= last_end + F.lit(params.lateness * _US))
    ).select("ref", "customer_number", "seq", "event_ts", "watermark")
