"""From raw documents to a training mix: language, boilerplate, near-duplicates, benchmark passages, order.

``run`` applies all stages to the documents of a folder. Each stage takes the
documents that the one before kept. Empty tables pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratelane.llm import decontaminate, languages, lines, mixing, near_duplicates
from ratelane.llm.labelled import training_rows
from ratelane.llm.tables import saved

SIMILAR_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; texts without letters and ambiguous ones go."""
    rows = training_rows(docs, docs, "lang")
    found = languages.identify(docs, rows)
    return found.filter((F.col("lang_pred") != "und") & ~F.col("ambiguous")).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return lines.drop_boilerplate(docs).withColumn(
        "n_chars", F.when(F.col("dropped_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, linked from ``SIMILAR_PERCENT`` percent of common word runs."""
    return near_duplicates.drop_near_duplicates(docs, SIMILAR_PERCENT)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the order in which training reads them, sources by target weights."""
    return mixing.interleave(docs, mixing.root_shares(docs))


STAGES = [
    ("language", known_language),
    ("boilerplate", without_boilerplate),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
