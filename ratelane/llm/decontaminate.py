"""Benchmark decontamination: which words of each document stand in a benchmark item's window.

A window is ``WINDOW`` consecutive words of an item; a shorter item is one
window. A window occurs where a document has the same words in a row. To
contain a window, a document must hold all of its shingles (runs of up to
``SHINGLE`` words), so the window's rarest shingle in the corpus is a
sufficient prefix: documents are joined on that shingle alone. Its place in
the window gives the only possible place of the whole window, the document's
bounds are checked there, and then every word is compared.

The benchmark is the stated query set. It is searched in blocks of
``BLOCK_ITEMS`` items, each small enough to send to all tasks; each block is
compared with all documents, so a larger benchmark means more passes.

Null and empty texts have no words and no hits. Items without words are never
found; a repeated item_id counts once, a null item_id is left out of the list
of items but its words are still hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ratelane.llm import textblocks as tb
from ratelane.llm.tables import packed, saved, unpacked

WINDOW = 10
SHINGLE = 3
BLOCK_ITEMS = 20_000


class Windows:
    """Windows of one block of items, and a lookup from their rarest shingles."""

    def __init__(self, ids: list, texts: list[str | None]):
        block = tb.Block(pa.array([t or "" for t in texts], pa.string()))
        words = tb.Words(block, tb.ALNUM_WORDS)
        windows, owners = [], []
        for i in range(block.rows):
            own = words.hashes[words.first[i]: words.first[i + 1]]
            for start in range(max(len(own) - WINDOW, 0) + 1 if len(own) else 0):
                windows.append(own[start: start + WINDOW])
                owners.append(i)
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.words = np.zeros((len(windows), WINDOW), np.uint64)
        for i, w in enumerate(windows):
            self.words[i, : len(w)] = w
        self.owners = np.array(owners, np.int64)
        self.ids = [None if x is None else str(x) for x in ids]
        self.sizes = np.minimum(self.lengths, SHINGLE)
        self.by_size = {}

    def shingles(self) -> dict[int, np.ndarray]:
        """All shingles of the windows by their number of words."""
        return {int(n): np.unique(np.concatenate([self._grams(i) for i in np.flatnonzero(self.sizes == n)]))
                for n in np.unique(self.sizes)}

    def _grams(self, i: int) -> np.ndarray:
        return tb.grams(self.words[i, : self.lengths[i]], int(self.sizes[i]))

    def choose(self, counts: dict[int, int]) -> None:
        """Look each window up by the shingle that the corpus has least often."""
        picks = []
        for i in range(len(self.lengths)):
            own = self._grams(i)
            at = min(range(len(own)), key=lambda k: (counts.get(int(own[k]), 0), k))
            picks.append((int(own[at]), at))
        keys, places = (np.array([p[k] for p in picks], t) for k, t in ((0, np.uint64), (1, np.int64)))
        for n in np.unique(self.sizes):
            chosen = np.flatnonzero(self.sizes == n)
            chosen = chosen[np.argsort(keys[chosen], kind="stable")]
            self.by_size[int(n)] = (tb.Lookup(keys[chosen]), chosen, places)


def _count(windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {n: tb.Lookup(keys) for n, keys in windows.value.items()}
        totals = {n: np.zeros(len(x.keys), np.int64) for n, x in lookups.items()}
        for _, block in tb.blocks(batches, "_text"):
            hashes = tb.Words(block, tb.ALNUM_WORDS).hashes
            for n, lookup in lookups.items():
                found = tb.grams(hashes, n)
                found = found[lookup.find(found)]
                np.add.at(totals[n], np.searchsorted(lookup.keys, found), 1)
        for n, lookup in lookups.items():
            used = np.flatnonzero(totals[n])
            yield pa.RecordBatch.from_arrays([pa.array(lookup.keys[used].view(np.int64)), pa.array(totals[n][used])],
                                             names=["shingle", "n"])
    return run


def _matches(w: Windows, words: tb.Words, row_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (word index in the block) and numbers of all windows that occur."""
    starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for n, (lookup, order, places) in w.by_size.items():
        hashes = tb.grams(words.hashes, n)
        at = lookup.find(hashes)
        low = np.searchsorted(lookup.keys, hashes[at], "left")
        many = np.searchsorted(lookup.keys, hashes[at], "right") - low
        which = order[np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
        start = np.repeat(at, many) - places[which]
        fits = (start >= 0) & (start + w.lengths[which] <= len(row_of))
        start, which = start[fits], which[fits]
        fits = row_of[start] == row_of[start + w.lengths[which] - 1]
        start, which = start[fits], which[fits]
        for k in range(WINDOW):
            same = (k >= w.lengths[which]) | (words.hashes[np.minimum(start + k, len(row_of) - 1)] == w.words[which, k])
            start, which = start[same], which[same]
        starts.append(start)
        found.append(which)
    return np.concatenate(starts), np.concatenate(found)


def _search(windows, passed: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = windows.value
        for batch, block in tb.blocks(batches, "_text"):
            words = tb.Words(block, tb.ALNUM_WORDS)
            row_of = words.rows()
            start, which = _matches(w, words, row_of)
            hits, items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            marks = np.zeros(len(row_of) + 1, np.int64)
            np.add.at(marks, start, 1)
            np.add.at(marks, start + w.lengths[which], -1)
            covered = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
            rows = row_of[start]
            for r in np.unique(rows):
                ends = np.searchsorted(covered, words.first[r: r + 2])
                hits[r] = np.union1d(hits[r], covered[ends[0]: ends[1]] - words.first[r]).astype(np.int32)
                items[r] = sorted({*items[r], *(w.ids[i] for i in w.owners[which[rows == r]])} - {None})
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in passed), pa.array(np.diff(words.first).astype(np.int64)), pa.array(hits, pa.list_(pa.int32())),
                pa.array(items, pa.list_(pa.string()))], names=[*passed, "n_words", "hits", "items"])
    return run


def contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text",
                  block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The columns ``keep`` of each document with ``n_words``, ``hits`` (places of hit words, from 0) and ``items``."""
    spark = docs.sparkSession
    state = docs.select(*keep, F.col(text).alias("_text"), F.expr("cast(array() as array<int>) as hits"),
                        F.expr("cast(array() as array<string>) as items"))
    kept = [f for f in state.schema.fields if f.name not in ("_text", "hits", "items")]
    added = StructType.fromDDL("n_words long, hits array<int>, items array<string>").fields
    texts = docs.select(F.col(text).alias("_text"))
    items = benchmark.select("item_id", "text").toLocalIterator()
    block = list(islice(items, block_items))
    while True:
        following = list(islice(items, block_items))
        windows = Windows([r[0] for r in block], [r[1] for r in block])
        shingles = spark.sparkContext.broadcast(windows.shingles())
        counts = texts.mapInArrow(_count(shingles), "shingle long, n long").groupBy("shingle").agg(F.sum("n"))
        # One row for each shingle of this block at most.
        windows.choose({k % (1 << 64): n for k, n in counts.collect()} if len(windows.lengths) else {})
        passed = kept + [state.schema["_text"]] * bool(following)
        state = state.mapInArrow(_search(spark.sparkContext.broadcast(windows), [f.name for f in passed]), StructType(passed + added))
        if not following:
            return state
        state, block = saved(state, "contamination").drop("n_words"), following


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a window of a benchmark item."""
    found = contamination(packed(docs, text=F.col("text")), benchmark, ["row"])
    return unpacked(found.filter(F.size("hits") == 0), docs.columns)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in windows of benchmark items, and in how many items' windows."""
    found = contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
