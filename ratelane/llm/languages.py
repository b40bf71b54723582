"""Language identification with error-correcting output codes.

Each language has a codeword of bits. A binary classifier on hashed byte
n-grams (1 to 4 bytes inside words) predicts each bit from the whole text, and
the language whose codeword has the lowest logistic loss wins, so that single
wrong bits are corrected. ``score`` is the winner's share of exp(-loss);
``ambiguous`` marks texts whose score is below ``CLEAR``.

The classifiers learn from a bounded sample of whole labelled texts
(``labelled.training_rows``); every text is classified whole. Texts without a letter, and null texts, are ``und``
with score 0. With no labelled row at all every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ratelane.llm import textblocks as tb
from ratelane.llm.labelled import held_out, text_blocks, training_rows
from ratelane.llm.tables import packed, unpacked

BITS = 13
CODE_LENGTH = 15
CLEAR = 0.5
LETTER = regex.compile(r"\p{L}")


def gram_counts(block: tb.Block) -> np.ndarray:
    """Per row the (square-rooted) share of each hashed n-gram of letters."""
    low = tb.ALNUM_WORDS[block.data]
    low[(low >= 48) & (low < 58)] = 0
    out = np.zeros((block.rows, 1 << BITS), np.float32)
    tb.add_gram_shares(out, low, block.offsets, 4, BITS)
    return np.sqrt(out, out=out)


def codewords(languages: int) -> np.ndarray:
    """Rows of +1 and -1, far apart and with no constant column, the same on every run."""
    random = np.random.default_rng(7)
    best, distance = np.ones((languages, CODE_LENGTH)), -1
    for _ in range(300 if languages > 1 else 0):
        code = random.choice([-1.0, 1.0], (languages, CODE_LENGTH))
        same = np.flatnonzero(np.abs(code.sum(0)) == languages)
        code[random.integers(0, languages, len(same)), same] *= -1
        least = min((code[i] != code[j]).sum() for i in range(languages) for j in range(i))
        if least > distance:
            best, distance = code, least
    return best


class Codebook:
    def __init__(self, rows: list[tuple[str, str]]):
        self.languages = sorted({label for _, label in rows})
        if not self.languages:
            return
        self.code = codewords(len(self.languages))
        # Filled in place: the driver holds these features once.
        x = np.empty((len(rows), 1 << BITS), np.float32)
        done = 0
        for block in text_blocks(rows):
            for i in range(0, block.rows, 100):
                part = block.part(i, i + 100)
                x[done: done + part.rows] = gram_counts(part)
                done += part.rows
        y = self.code[np.searchsorted(self.languages, [label for _, label in rows])]
        counts = np.bincount(np.searchsorted(self.languages, [label for _, label in rows]))
        weight = (len(rows) / len(counts) / counts)[np.searchsorted(self.languages, [label for _, label in rows])][:, None]
        self.weights, self.bias = np.zeros((x.shape[1], CODE_LENGTH), np.float32), np.zeros(CODE_LENGTH, np.float32)
        moment = np.zeros_like(self.weights)
        for _ in range(150):
            pull = (y / (1 + np.exp(np.clip(y * (x @ self.weights + self.bias), -30, 30))) * weight / len(rows)).astype(np.float32)
            moment = 0.9 * moment + x.T @ pull - 1e-5 * self.weights
            self.weights += 8 * moment
            self.bias += 4 * pull.sum(0)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and its score, for each row."""
        bits = x @ self.weights + self.bias
        loss = np.stack([np.logaddexp(0, -bits * word).sum(1) for word in self.code], 1)
        share = np.exp(loss.min(1, keepdims=True) - loss)
        share /= share.sum(1, keepdims=True)
        return share.argmax(1), share.max(1)


def _identify(model, passed: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = model.value
        for batch, block in tb.blocks(batches, "_text"):
            names, scores = ["und"] * block.rows, np.zeros(block.rows)
            if book.languages:
                best, score = book.predict(gram_counts(block))
                for row in range(block.rows):
                    if LETTER.search(block.text(row).decode()):
                        names[row], scores[row] = book.languages[best[row]], score[row]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in passed), pa.array(names, pa.string()), pa.array(scores)],
                                             names=[*passed, "lang_pred", "score"])
    return run


def identify(docs: DataFrame, rows: list[tuple[str, str]], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous`` (replaced if present); ``rows`` are labelled texts."""
    model = docs.sparkSession.sparkContext.broadcast(Codebook(rows))
    texts = packed(docs, _text=F.col(text))
    schema = StructType([texts.schema["row"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    found = texts.mapInArrow(_identify(model, ["row"]), schema).withColumn(
        "ambiguous", (F.col("lang_pred") != "und") & (F.col("score") < CLEAR))
    return unpacked(found, docs.columns, "lang_pred", "score", "ambiguous")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents is never learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = training_rows(docs, docs.filter(~held_out("doc_id", 5, 0)), "lang")
    found = identify(docs.select("doc_id", "text"), rows)
    return found.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score", "ambiguous")
