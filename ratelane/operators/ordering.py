"""Order-dependent building blocks that stay parallel under skew.

The joins and the limiter depend on arrival order, and one customer may hold
a large share of all changes. A plain ``Window.partitionBy(key).orderBy(seq)``
would put every change of such a key into one task. The helpers here split
each key's rows into chunks of at most ``chunk`` consecutive arrival positions
(``seq`` is dense, so a chunk holds at most ``chunk`` rows), run the window
inside each chunk, and stitch the chunks together with a small per-chunk
summary. The summary has one row per key and chunk present in the data, so a
key's summary rows number at most ``max_seq / chunk + 1``; only the summary
is windowed per key.

``dense_positions`` numbers rows 1..n in a total order without a
single-partition window, the same way: number inside chunks, then add the
prefix sums of the chunk counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default chunk width in arrival positions: a window task holds at most this many rows.
DEFAULT_CHUNK = 1 << 22
# Chunks under one branch of the tree that adds up chunk counts.
FANOUT = 4096


def dense_positions(df: DataFrame, order: Sequence[str], chunk_col: Column, name: str = "seq",
                    distinct_on: Sequence[str] = (), counts_from: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``.

    ``chunk_col`` must be a pure function of the row that is non-decreasing in
    ``order`` (for example the arrival second). Rows are numbered inside each
    chunk and offset by the row counts of all earlier chunks, so no task ever
    holds more than one chunk and nothing depends on sampling: a recomputed
    stage yields the same numbers.

    With ``distinct_on``, rows equal in those columns (which must be adjacent
    in ``order``, as exact copies are) count once.

    ``counts_from`` is an optional narrower frame with the same rows (at least
    the ``order`` columns) used to count the chunks, so that expensive columns
    of ``df`` are computed only once.
    """
    sub = "_chunk"
    w = Window.partitionBy(sub).orderBy(*order)

    def distinct(frame: DataFrame) -> DataFrame:
        staged = frame.withColumn(sub, chunk_col)
        if not distinct_on:
            return staged
        same = F.lit(True)
        for c in distinct_on:
            same = same & (F.lag(c).over(w) == F.col(c))
        return staged.withColumn("_copy", F.coalesce(same, F.lit(False))).filter(~F.col("_copy")).drop("_copy")

    staged = distinct(df).withColumn("_local", F.row_number().over(w))
    source = distinct(counts_from.select(*order)) if counts_from is not None else staged
    counts = source.groupBy(sub).agg(F.count(F.lit(1)).alias("_n"))
    return (
        staged.join(sums_before(counts, sub), sub)
        .withColumn(name, (F.col("_base") + F.col("_local")).cast("long"))
        .drop(sub, "_local", "_base")
    )


def sums_before(counts: DataFrame, chunk: str) -> DataFrame:
    """``chunk`` and ``_base``, the sum of ``_n`` over all smaller chunks (integers, one row each).

    A tree of sums: chunks within a branch of FANOUT, branches within a limb of FANOUT, then
    limbs. Only limbs, each of FANOUT * FANOUT chunks, share one window.
    """
    branch, limb = F.floor(F.col(chunk) / FANOUT).alias("_branch"), F.floor(F.col("_branch") / FANOUT).alias("_limb")
    branches = counts.groupBy(branch).agg(F.sum("_n").alias("_n")).select("*", limb)
    limbs = branches.groupBy("_limb").agg(F.sum("_n").alias("_n"))

    def earlier(within: list[str], order: str) -> Column:
        window = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(window), F.lit(0))

    limbs = limbs.select("_limb", earlier([], "_limb").alias("_of_limbs"))
    branches = branches.select("_branch", "_limb", earlier(["_limb"], "_branch").alias("_of_branches")).join(limbs, "_limb")
    return counts.select(chunk, "_n", branch).select(chunk, "_branch", earlier(["_branch"], chunk).alias("_of_chunks")).join(
        branches, "_branch").select(chunk, (F.col("_of_chunks") + F.col("_of_branches") + F.col("_of_limbs")).alias("_base"))


def chunk_of(order_col: str, chunk: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(chunk)).cast("long")


def running_last(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                 chunk: int = DEFAULT_CHUNK, suffix: str = "_last", include_current: bool = True) -> DataFrame:
    """For each row, the last non-null value of each ``values`` column among the
    rows of the same ``keys`` with ``order`` up to and including its own (or,
    with ``include_current=False``, strictly before it).

    Adds ``<value><suffix>`` columns. ``order`` must be a dense-ish unique
    position (such as ``seq``); rows are split into chunks of ``chunk`` positions.
    """
    keys = list(keys)
    sub = "_chunk"
    local_w = (Window.partitionBy(*keys, sub).orderBy(order)
               .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1))
    staged = df.withColumn(sub, chunk_of(order, chunk))
    for v in values:
        staged = staged.withColumn(f"_loc_{v}", F.last(v, ignorenulls=True).over(local_w))

    # Per key and chunk: the chunk's last non-null value of each column.
    summary = staged.groupBy(*keys, sub).agg(*[
        F.max_by(F.col(v), F.when(F.col(v).isNotNull(), F.col(order))).alias(f"_end_{v}") for v in values
    ])
    prev = Window.partitionBy(*keys).orderBy(sub).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, sub,
        *[F.last(f"_end_{v}", ignorenulls=True).over(prev).alias(f"_carry_{v}") for v in values],
    )
    out = staged.join(carry, [*keys, sub], "left")
    for v in values:
        out = out.withColumn(f"{v}{suffix}", F.coalesce(F.col(f"_loc_{v}"), F.col(f"_carry_{v}")))
    return out.drop(sub, *[f"_loc_{v}" for v in values], *[f"_carry_{v}" for v in values])


def group_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk_col: Column,
               name: str = "rank", totals: dict[str, Column] | None = None) -> DataFrame:
    """Row number of each row within its ``keys`` group in ``order``.

    ``chunk_col`` must be non-decreasing in ``order`` (for example the arrival
    position divided by a chunk width); it splits hot groups into parallel
    pieces. ``totals`` maps output column names to boolean conditions: each
    becomes the number of rows of the whole group meeting it.
    """
    keys = list(keys)
    totals = totals or {}
    sub = "_chunk"
    staged = df.withColumn(sub, chunk_col)
    for t, cond in totals.items():
        staged = staged.withColumn(f"_flag_{t}", cond.cast("long"))
    local_w = Window.partitionBy(*keys, sub).orderBy(*order)
    staged = staged.withColumn("_local_rank", F.row_number().over(local_w))
    summary = staged.groupBy(*keys, sub).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_flag_{t}").alias(f"_sum_{t}") for t in totals],
    )
    prev = Window.partitionBy(*keys).orderBy(sub).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    carry = summary.select(
        *keys, sub,
        F.coalesce(F.sum("_n").over(prev), F.lit(0)).alias("_before"),
        *[F.sum(f"_sum_{t}").over(whole).alias(t) for t in totals],
    )
    return (
        staged.join(carry, [*keys, sub], "left")
        .withColumn(name, (F.col("_local_rank") + F.col("_before")).cast("int"))
        .drop(sub, "_local_rank", "_before", *[f"_flag_{t}" for t in totals])
    )


def running_max_before(df: DataFrame, order: str, value: str, name: str,
                       chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """The maximum of ``value`` over all rows with a smaller ``order``; null for the first.

    A global prefix maximum computed in chunks of ``chunk`` positions. The
    chunk summary has one row per chunk, bounded by ``max(order) / chunk + 1``,
    and is broadcast.
    """
    sub = "_chunk"
    staged = df.withColumn(sub, chunk_of(order, chunk))
    local_w = Window.partitionBy(sub).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_local_max", F.max(value).over(local_w))
    summary = staged.groupBy(sub).agg(F.max(value).alias("_chunk_max"))
    prev = Window.orderBy(sub).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(sub, F.max("_chunk_max").over(prev).alias("_carry_max"))
    return (
        staged.join(carry, sub, "left")
        .withColumn(name, F.greatest(F.col("_local_max"), F.col("_carry_max")))
        .drop(sub, "_local_max", "_carry_max")
    )
