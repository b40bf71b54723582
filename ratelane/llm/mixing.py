"""Interleaving sources by target weights with proportionally fair (Pfair) scheduling.

Each source's documents form blocks of ``block`` documents. Of the ``total`` =
sum of all shares, source s has ``share`` s. Its block j (from 0) is released at
slot floor(j * total / share) and is due by slot ceil((j + 1) * total / share);
in each slot the released block with the earliest deadline runs. Every block
meets its window, so after any number of slots each source has had less than
one block more or less than its target. After ``total`` slots all sources are
exactly on target and the schedule repeats, which lets one cycle of ``total``
slots, built once, place any number of blocks in parallel.

A source that runs out leaves its slots empty; ``on_target`` marks the slots
before the first source runs out. No document is dropped or repeated.
A null source is a source of its own. Documents of a source are dealt by the
hash of all their columns; repeated rows are each placed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratelane.llm.tables import packed, saved, unpacked

BLOCK = 16
RESOLUTION = 1000
# A source is numbered in so many parts, or in more if the documents would otherwise fill more than PART_ROWS rows a part.
PARTS = 256
PART_ROWS = 1 << 17


def root_shares(docs: DataFrame, source: str = "source", resolution: int = RESOLUTION) -> DataFrame:
    """Shares (``source``, ``share``) that follow the square root of a source's documents, so that
    small sources count more than by size; about ``resolution`` in all and 1 at least."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sqrt(F.count("*")).alias("size"))
    total = sizes.agg(F.sum("size").alias("total"))
    return sizes.crossJoin(F.broadcast(total)).select(
        "source", F.greatest(F.lit(1), F.round(resolution * F.col("size") / F.col("total"))).cast("long").alias("share"))


def cycle(shares: DataFrame) -> DataFrame:
    """One cycle of the schedule: ``source``, ``nth`` (block of that source in the cycle), ``share``, ``total``, ``slot``.

    The schedule is one fold over the slots. Its size is the sum of the shares,
    a parameter of the mix that does not grow with the documents.
    """
    return (shares.agg(F.array_sort(F.collect_list(F.struct("source", "share"))).alias("s"), F.sum("share").alias("total"))
            .selectExpr("s", "total", """
                aggregate(sequence(0L, total - 1),
                    struct(transform(s, x -> 0L) as done, cast(array() as array<int>) as picks),
                    (state, t) -> transform(array(array_min(filter(
                            transform(s, (x, i) -> struct(
                                if(state.done[i] < x.share and (state.done[i] * total) div x.share <= t,
                                   ((state.done[i] + 1) * total + x.share - 1) div x.share, null) as due, i as i)),
                            c -> c.due is not null)).i),
                        p -> struct(transform(state.done, (d, i) -> if(i = p, d + 1, d)) as done,
                                    concat(state.picks, array(p)) as picks))[0]).picks as picks""")
            .selectExpr("s", "total", "posexplode(picks) as (slot, pick)")
            .selectExpr("s[pick].source as source", "s[pick].share as share", "total", "cast(slot as long) as slot",
                        "row_number() over (partition by pick order by slot) - 1 as nth"))


def interleave(docs: DataFrame, shares: DataFrame, source: str = "source", block: int = BLOCK) -> DataFrame:
    """``docs`` in mixed order with ``slot``, ``place`` (in the slot's block) and ``on_target``, which replace columns of these names.

    Sources without a share are an error of the caller; their documents come last, with a null slot.
    """
    # Numbers within a source, counted in parts by hash so that a large source is spread over many tasks.
    # The small tables are written first: the planner then knows that the documents needn't be dealt out again to meet them.
    parts = max(PARTS, docs.count() // PART_ROWS)
    key = F.xxhash64(*docs.columns)
    rows = packed(docs, source=F.col(source), key=key, part=F.pmod(key, F.lit(parts)))
    by_source = Window.partitionBy("of")
    counts = rows.groupBy(F.col("source").alias("of"), F.col("part").alias("of_part")).agg(F.count("*").alias("n"))
    counts = saved(counts.select("of", "of_part", F.sum("n").over(by_source).alias("size"), (F.sum("n").over(
        by_source.orderBy("of_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before")), "mix-parts")
    plan = saved(cycle(shares).withColumnRenamed("source", "planned").withColumnRenamed("slot", "in_cycle"), "mix-plan")
    lengths = plan.select(F.col("planned").alias("named"), F.col("share").alias("length"), F.col("total").alias("slots")).distinct()
    limits = lengths.join(counts.select("of", "size").distinct(), F.col("named").eqNullSafe(F.col("of"))).agg(
        F.min(F.expr(f"(size div {block}) * slots div length")).alias("until"))
    within = F.row_number().over(Window.partitionBy("source", "part").orderBy("key")) - 1
    numbered = (rows.withColumn("within", within)
                .join(counts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
                .withColumn("number", F.col("within") + F.col("before"))
                .withColumn("block", F.expr(f"number div {block}")))
    placed = (numbered.join(lengths, F.col("source").eqNullSafe(F.col("named")), "left")
              .join(plan, F.col("source").eqNullSafe(F.col("planned")) & (F.expr("block % length") == F.col("nth")), "left"))
    slots = placed.crossJoin(F.broadcast(limits)).select(
        "row", F.expr("(block div length) * slots + in_cycle").alias("slot"), F.expr(f"cast(number % {block} as int)").alias("place"),
        F.expr("(block div length) * slots + in_cycle < until").alias("on_target"))
    return unpacked(slots, docs.columns, "slot", "place", "on_target").orderBy(F.col("slot").asc_nulls_last(), "place")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in the order in which training reads them, sources mixed by the square root of their sizes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return interleave(docs, root_shares(docs))
