"""Removal of a site's boilerplate lines.

A line is boilerplate on a host when it stands on more than ``ratio`` of the
host's pages, and on ``min_hits`` of them at least, because a share of a few
pages says nothing. Exact copies of a page are one page here: pages with equal
texts count once, so that an article's own lines stay when the site holds many
copies of it. Pages that merely share lines are pages of their own.

Lines are compared without outer blanks; blank lines always stay. A line that
a page repeats counts once for that page. Pages with a null host form one host.
A null text stays null, and a page that loses every line keeps its row with an
empty text. The columns ``dropped_lines`` and ``text`` of the input are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ratelane.llm.tables import saved

RATIO = 0.01
MIN_HITS = 5


def line_keys(text: str) -> Column:
    """A hash for each distinct line that isn't blank."""
    lines = F.filter(F.transform(F.split(text, "\n"), lambda x: F.trim(x)), lambda x: x != "")
    return F.array_distinct(F.transform(lines, lambda x: F.xxhash64(x)))


def boilerplate(docs: DataFrame, host: str = "source", ratio: float = RATIO, min_hits: int = MIN_HITS) -> DataFrame:
    """One row per host that has boilerplate: ``host`` and ``lines``, the hashes of such lines.

    A host has at most 1 / ratio times the lines of an average page of them.
    """
    pages = docs.select(F.col(host).alias("host"), F.xxhash64("text").alias("page"), line_keys("text").alias("lines"))
    pages = pages.filter(F.size("lines") > 0)
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    hits = (pages.select("host", "page", F.explode("lines").alias("line")).distinct()
            .groupBy("host", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= min_hits))
    return (hits.join(totals.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
            .filter(F.col("n") > ratio * F.col("pages"))
            .groupBy("host").agg(F.sort_array(F.collect_list("line")).alias("lines")))


def drop_boilerplate(docs: DataFrame, host: str = "source", ratio: float = RATIO, min_hits: int = MIN_HITS) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``, and their number in ``dropped_lines``."""
    found = saved(boilerplate(docs, host, ratio, min_hits), "boilerplate").select(
        F.col("host").alias("_host"), F.col("lines").alias("_lines"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("_lines", F.xxhash64(F.trim(x))))
    return (docs.join(found, docs[host].eqNullSafe(F.col("_host")), "left")
            .withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept))
            .withColumn("dropped_lines", F.when(F.col("_kept").isNull(), 0).otherwise(F.size(lines) - F.size("_kept")))
            .withColumn("text", F.when(F.col("dropped_lines") > 0, F.array_join("_kept", "\n")).otherwise(F.col("text")))
            .drop("_host", "_lines", "_kept"))


def site_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines."""
    return drop_boilerplate(spark.read.parquet(f"{sf_dir}/documents.parquet"))
