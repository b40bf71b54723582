"""Stage boundaries: tables in the folder that the driver and all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ratelane.session import scratch_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later passes read the table instead of repeating the work, also after an
    executor is lost, and the planner knows its true size.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, **named: Column) -> DataFrame:
    """``docs`` as one struct column ``row``, beside columns of the operator's own that can't clash with it."""
    return docs.select(F.struct(*docs.columns).alias("row"), *(c.alias(n) for n, c in named.items()))


def unpacked(rows: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """The columns of the packed documents, then ``added``; a document's column of an added name is replaced."""
    return rows.select(*(F.col("row")[c].alias(c) for c in columns if c not in added), *added)
