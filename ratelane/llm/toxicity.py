"""Toxic spans with a linear-chain conditional random field.

Words are tagged clean or toxic. A word's features are the word itself and its
first 4, 5 and 6 bytes, so that inflected forms are recognised. Training tokens
are labelled from the documents' labels: a word in a toxic document is toxic if
one of its features stands almost only in toxic documents (``SHARE``, in at
least ``SUPPORT`` of them). Forward and backward messages give each word's
marginal probability. A document's score is a logistic function of the largest
marginal and of the sum of those from 0.5 on, fitted on the same rows; smaller
ones don't add up, so that a text isn't toxic for being long.

A bounded sample of whole labelled texts is learned from
(``labelled.training_rows``); every text is tagged whole, in stretches of
``STRETCH`` words.
Null and empty texts have no toxic words and get the score of such a text.
Without labelled rows of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, ArrayType, IntegerType

from ratelane.llm import textblocks as tb
from ratelane.llm.labelled import held_out, text_blocks, training_rows
from ratelane.llm.tables import packed, unpacked

STRETCH = 64
SLOTS = 20
SHARE = 0.9
SUPPORT = 4
PREFIXES = (4, 5, 6)
TOXIC = 0.7
SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))


def word_features(words: tb.Words) -> list[np.ndarray]:
    """Slots of each word's features, one array for each kind."""
    sums = tb.running_sums(words.low)
    hashes = [words.hashes] + [tb.span_hashes(words.low, words.starts, np.minimum(words.ends, words.starts + n), sums) for n in PREFIXES]
    return [((h + np.uint64(i)) >> np.uint64(64 - SLOTS)).astype(np.int32) for i, h in enumerate(hashes)]


class Chains:
    """Words in rows of ``STRETCH``, given the number of words of each document; stretches don't cross documents."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.row = np.repeat(np.arange(len(counts)), counts)
        stretches = -(-counts // STRETCH)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        self.chain = np.repeat(np.cumsum(stretches) - stretches, counts) + place // STRETCH
        self.place = place % STRETCH
        self.count = int(stretches.sum())

    def spread(self, values: np.ndarray, fill: float) -> np.ndarray:
        out = np.full((STRETCH, self.count), fill, np.float64)
        out[self.place, self.chain] = values
        return out

    def marginals(self, odds: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, given its own odds and the weights ``move[from, to]``.

        Messages are kept as toxic : clean ratios, so nothing under- or overflows.
        """
        own = self.spread(odds, 1.0)
        used = self.spread(np.ones(len(odds)), 0.0) > 0
        ahead, back = np.empty_like(own), np.ones_like(own)
        ahead[0] = own[0]
        for t in range(1, STRETCH):
            ahead[t] = own[t] * (move[0, 1] + ahead[t - 1] * move[1, 1]) / (move[0, 0] + ahead[t - 1] * move[1, 0])
        for t in range(STRETCH - 2, -1, -1):
            later = own[t + 1] * back[t + 1]
            back[t] = np.where(used[t + 1], (move[1, 0] + move[1, 1] * later) / (move[0, 0] + move[0, 1] * later), 1.0)
        total = ahead * back
        return (total / (1 + total))[self.place, self.chain], ahead, own * back


class Tagger:
    def __init__(self, rows: list[tuple[str, int]]):
        self.weights, self.bias, self.move = np.zeros(1 << SLOTS, np.float32), -4.0, np.ones((2, 2))
        self.document = np.zeros(3)
        toxic = np.array([bool(label) for _, label in rows], bool)
        self.fitted = toxic.any() and not toxic.all()
        if not self.fitted:
            return
        parts = [(word_features(words), np.diff(words.first)) for words in (tb.Words(b, tb.ALNUM_WORDS) for b in text_blocks(rows))]
        features = [np.concatenate(kind) for kind in zip(*(slots for slots, _ in parts))]
        chains = Chains(np.concatenate([counts for _, counts in parts]))
        self._fit(features, self._labels(features, chains.row, toxic), chains)
        self.document = self._calibrate(self.summary(self.tag(features, chains), chains), toxic)

    @staticmethod
    def _labels(features: list[np.ndarray], row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        labels = np.zeros(len(row), bool)
        for slots in features:
            seen = np.unique(slots.astype(np.int64) * len(toxic) + row)
            slot, of = seen // len(toxic), toxic[seen % len(toxic)]
            bad, all_ = np.bincount(slot[of], minlength=1 << SLOTS), np.bincount(slot, minlength=1 << SLOTS)
            labels |= ((bad >= SUPPORT) & (bad >= SHARE * all_))[slots]
        return labels & toxic[row]

    def _fit(self, features: list[np.ndarray], labels: np.ndarray, chains: Chains, steps: int = 25) -> None:
        """Climb the conditional likelihood; each weight's step follows the size of its past gradients."""
        past, logs, target = np.full(1 << SLOTS, 1e-3), np.zeros((2, 2)), np.zeros((2, 2))
        following = chains.place[1:] > 0
        before, after = labels[:-1][following].astype(int), labels[1:][following].astype(int)
        np.add.at(target, (before, after), 1)
        for _ in range(steps):
            p, ahead, behind = chains.marginals(self.odds(features), self.move)
            for slots in features:
                pull = np.bincount(slots, labels - p, 1 << SLOTS)
                past += pull ** 2
                self.weights += pull / np.sqrt(past)
            f = ahead[chains.place[:-1], chains.chain[:-1]][following]
            b = behind[chains.place[1:], chains.chain[1:]][following]
            move, both = self.move, f * b
            share = 1 / (move[0, 0] + move[0, 1] * b + move[1, 0] * f + move[1, 1] * both)
            expected = move * np.array([[share.sum(), share @ b], [share @ f, share @ both]])
            logs += 0.5 * (target - expected) / np.maximum(target, 10)
            self.move = np.exp(np.clip(logs, -3, 3))

    def odds(self, features: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(features[0]), self.bias, np.float32)
        for slots in features:
            total += self.weights[slots]
        return np.exp(np.clip(total, -30, 30))

    def tag(self, features: list[np.ndarray], chains: Chains) -> np.ndarray:
        return chains.marginals(self.odds(features), self.move)[0]

    @staticmethod
    def summary(p: np.ndarray, chains: Chains) -> np.ndarray:
        """Per document: 1, the sum of marginals from 0.5 on (3 say all) and the largest marginal."""
        rows = len(chains.counts)
        most = np.zeros(rows)
        np.maximum.at(most, chains.row, p)
        return np.stack([np.ones(rows), np.minimum(np.bincount(chains.row, p * (p >= 0.5), rows), 3), most], 1)

    @staticmethod
    def _calibrate(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        w = np.zeros(3)
        for _ in range(20):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3), x.T @ (toxic - p) - 0.1 * w)
        return w

    def score(self, summary: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(summary @ self.document, -30, 30))) if self.fitted else np.zeros(len(summary))


def _tag(model, passed: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = model.value
        for batch, block in tb.blocks(batches, "_text"):
            words = tb.Words(block, tb.ALNUM_WORDS)
            chains = Chains(np.diff(words.first))
            p = tagger.tag(word_features(words), chains)
            spans: list[list] = [[] for _ in range(block.rows)]
            bad, row_of = np.flatnonzero(p >= 0.5), chains.row
            if len(bad):
                chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                for run_ in np.split(bad, np.flatnonzero((np.diff(bad) > 1) | (np.diff(row_of[bad]) > 0)) + 1):
                    row, zero = row_of[run_[0]], chars[block.offsets[row_of[run_[0]]]]
                    spans[row].append({"start": chars[words.starts[run_[0]]] - zero, "end": chars[words.ends[run_[-1]]] - zero})
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in passed), pa.array(tagger.score(tagger.summary(p, chains))),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=[*passed, "score", "toxic_spans"])
    return run


def tag_toxicity(docs: DataFrame, rows: list[tuple[str, int]], text: str = "text") -> DataFrame:
    """``docs`` with ``score`` and ``toxic_spans`` (character offsets, end exclusive), replaced if present; ``rows`` are labelled texts."""
    model = docs.sparkSession.sparkContext.broadcast(Tagger(rows))
    texts = packed(docs, _text=F.col(text))
    schema = StructType([texts.schema["row"], StructField("score", DoubleType()), StructField("toxic_spans", SPANS)])
    return unpacked(texts.mapInArrow(_tag(model, ["row"]), schema), docs.columns, "score", "toxic_spans")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document; a third of the documents is never learned from."""
    docs, labels = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = training_rows(docs, labels.filter(~held_out("doc_id", 3, 1)), "toxic")
    found = tag_toxicity(docs.select("doc_id", "text"), rows)
    return found.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score",
                        (F.col("score") >= TOXIC).cast("int").alias("predicted"), "toxic_spans")
