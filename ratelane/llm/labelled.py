"""Bounded samples of labelled texts for fitting classifiers, and the rows kept apart to judge them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ratelane.llm import textblocks as tb
from ratelane.llm.tables import saved

TRAIN_ROWS = 4000
TRAIN_CHARS = 16_000_000
LONGEST_PART = 20


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether the checksum of the id as text leaves the given remainder; a null id is never held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAIN_ROWS, chars: int = TRAIN_CHARS,
                  key: str = "doc_id") -> list[tuple[str, object]]:
    """(text, label) of up to ``rows`` labelled ids; the same ones on every run.

    Texts are whole. Ids are taken in the order of their hash as long as their texts
    have ``chars`` characters together; a text that alone takes more than one part in
    ``LONGEST_PART`` of that is left out. Of a repeated id the greatest text counts.
    The ids are chosen before any text is read, so only the chosen texts move.
    """
    order = (F.xxhash64(key), F.col(key), F.col("label"))
    chosen = (labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).alias("label")).distinct()
              .orderBy(*order).limit(rows))
    texts = saved(docs.filter(F.col("text").isNotNull()).select(key, "text").join(F.broadcast(chosen), key)
                  .groupBy(key, "label").agg(F.max("text").alias("text")), "labelled")
    # At most ``rows`` sizes, without their texts.
    sizes = texts.select(key, "label", F.length("text").alias("size")).filter(F.col("size") <= chars // LONGEST_PART)
    fitting = sizes.withColumn("total", F.sum("size").over(Window.orderBy(*order))).filter(F.col("total") <= chars)
    found = texts.join(F.broadcast(fitting.select(key, "label")), [key, "label"]).collect()
    return [(r["text"], r["label"]) for r in sorted(found, key=lambda r: (r[key], r["label"]))]


def text_blocks(rows: list[tuple[str, object]]) -> Iterator[tb.Block]:
    """The rows' texts in order, in blocks of bounded size."""
    texts = pa.RecordBatch.from_arrays([pa.array([text for text, _ in rows], pa.string())], names=["text"])
    return (block for _, block in tb.blocks(iter([texts])))
