"""Text quality with supervised subword embeddings.

A document is the average of learned vectors of its words, of the 1 to 3 byte
pieces inside them and of one token for words that repeat the word before; a
softmax layer on the average gives the class. Vectors and layer are learned
together by stochastic gradient descent. Words keep their case and punctuation,
which tell junk from prose.

A bounded sample of whole labelled texts is learned from
(``labelled.training_rows``); every text is scored whole. Null and empty texts count as one
text without words. Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ratelane.llm import textblocks as tb
from ratelane.llm.labelled import held_out, text_blocks, training_rows
from ratelane.llm.tables import packed, unpacked

BITS = 12
SIZE = 16
GOOD = 0.7
CASED = np.arange(256, dtype=np.uint8)
CASED[[0x20, *range(0x09, 0x0E)]] = 0


def features(block: tb.Block) -> np.ndarray:
    """Per row the share of each hashed piece and word, and of repeated words."""
    words = tb.Words(block, CASED)
    out = np.zeros((block.rows, (2 << BITS) + 1), np.float32)
    tb.add_gram_shares(out[:, : 1 << BITS], words.low, block.offsets, 3, BITS)
    slots = words.hashes >> np.uint64(64 - BITS)
    again = np.zeros(len(slots), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.first[:-1][words.first[:-1] < len(again)]] = False
    for row in range(block.rows):
        own = slice(words.first[row], words.first[row + 1])
        if own.stop > own.start:
            out[row, 1 << BITS: -1] = np.bincount(slots[own], minlength=1 << BITS) / (own.stop - own.start)
            out[row, -1] = again[own].mean()
    return np.sqrt(out)


class Embeddings:
    def __init__(self, rows: list[tuple[str, int]], epochs: int = 30, batch: int = 32, rate: float = 2.0):
        random = np.random.default_rng(11)
        self.fitted = bool(rows)
        if not rows:
            return
        x = np.concatenate([features(block.part(i, i + 200)) for block in text_blocks(rows) for i in range(0, block.rows, 200)])
        y = np.eye(2, dtype=np.float32)[np.array([int(bool(label)) for _, label in rows])]
        self.vectors = random.normal(0, 0.1, (x.shape[1], SIZE)).astype(np.float32)
        self.layer, self.bias = random.normal(0, 0.1, (SIZE, 2)).astype(np.float32), np.zeros(2, np.float32)
        for epoch in range(epochs):
            step = np.float32(rate * (1 - epoch / epochs))
            order = random.permutation(len(rows))
            for at in range(0, len(rows), batch):
                own = order[at: at + batch]
                mean = x[own] @ self.vectors
                pull = (y[own] - self._softmax(mean)) / len(own)
                self.vectors += step * (x[own].T @ (pull @ self.layer.T))
                self.layer += step * (mean.T @ pull)
                self.bias += step * pull.sum(0)

    def _softmax(self, mean: np.ndarray) -> np.ndarray:
        z = mean @ self.layer + self.bias
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def score(self, x: np.ndarray) -> np.ndarray:
        return self._softmax(x @ self.vectors)[:, 1].astype(np.float64) if self.fitted else np.full(len(x), 0.5)


def _score(model, passed: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in tb.blocks(batches, "_text"):
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in passed), pa.array(model.value.score(features(block)))],
                                             names=[*passed, "score"])
    return run


def score_quality(docs: DataFrame, rows: list[tuple[str, int]], text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality (replaced if present); ``rows`` are labelled texts."""
    model = docs.sparkSession.sparkContext.broadcast(Embeddings(rows))
    texts = packed(docs, _text=F.col(text))
    schema = StructType([texts.schema["row"], StructField("score", DoubleType())])
    return unpacked(texts.mapInArrow(_score(model, ["row"]), schema), docs.columns, "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document; a quarter of the documents is never learned from."""
    docs, labels = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = training_rows(docs, labels.filter(~held_out("doc_id", 4, 2)), "quality")
    found = score_quality(docs.select("doc_id", "text"), rows)
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                        (F.col("score") >= GOOD).cast("int").alias("predicted"))
