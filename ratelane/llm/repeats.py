"""Removal of long passages that repeat, within and across documents.

A byte goes if a run of ``LENGTH`` bytes that covers it also starts earlier: in
a document with a smaller id, or earlier in the same one. Texts are compared as
UTF-8, matches never cross documents, and all runs are judged on the input.

1. Every run of LENGTH bytes belongs to its minimizer, the piece of ``PIECE``
   bytes with the smallest hash in it. Consecutive runs with the same minimizer
   form a segment of less than 2 * LENGTH bytes. Equal runs have equal
   minimizers, so only segments with the same minimizer are compared.
2. Of equal segments the first stays; the others are covered whole. Most copies
   end here, by hash, without any text being moved.
3. Different segments with a common minimizer are indexed together by their
   run-length compressed Burrows-Wheeler transform (``RunIndex``). Its sampled
   run ends give the matching statistics of all positions, and positions that
   match over LENGTH bytes or more are marked where an earlier one exists.
4. The covered ranges go back to their documents.

Null texts are empty. Rows that repeat both id and text count as one document;
rows that share an id only are ordered by a hash of the text. A null id is the
smallest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratelane.llm import textblocks as tb
from ratelane.llm.tables import saved

LENGTH = 100
PIECE = 24
INDEX_BYTES = 1 << 18
LEAST = -(1 << 63)
SEGMENT = "doc long, part int, start int, runs int"


class RunIndex:
    """Burrows-Wheeler transform of several strings, kept as runs of equal bytes.

    ``heads`` are the places in suffix order where a run begins, and ``samples``
    the text positions of the suffixes on both sides of these places. The longest
    match of a position with the suffix before it in order is computed at heads
    only: inside a run the match is that of the position before, less one byte.
    """

    def __init__(self, strings: list[bytes]):
        sizes = np.array([len(s) for s in strings], np.int64)
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64) + len(strings)
        # Every string ends with a mark of its own, so no match passes an end.
        text[self.starts + sizes] = np.arange(len(strings))
        # Equal numbers say that the next 1, 2, 4, ... bytes are equal. While they fit into 63 bits they
        # are written side by side; from then on sorting replaces them by their ranks.
        self.ranks, self.size, reach = [text], len(text), 1
        bits = int(text.max()).bit_length()
        while 2 * reach * bits <= 63:
            wide = self.ranks[-1] << (reach * bits)
            wide[:-reach] |= self.ranks[-1][reach:]
            self.ranks.append(wide)
            reach *= 2
        self.ranks[-1] = self._ranked(self.ranks[-1], np.argsort(self.ranks[-1]))
        while self.ranks[-1].max() < self.size - 1:
            last = self.ranks[-1]
            pair = last * np.int64(self.size + 1)
            pair[:-reach] += last[reach:] + 1
            self.ranks.append(self._ranked(pair, np.argsort(pair)))
            reach *= 2
        self.order = np.empty(self.size, np.int64)
        self.order[self.ranks[-1]] = np.arange(self.size)
        before = text[self.order - 1]
        self.heads = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        self.samples = self.order[self.heads], self.order[self.heads - 1]

    @staticmethod
    def _ranked(values: np.ndarray, order: np.ndarray) -> np.ndarray:
        ranks, ordered = np.empty(len(values), np.int64), values[order]
        ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        return ranks

    def matching_statistics(self) -> np.ndarray:
        """For each text position the length of its match with the suffix before it in order."""
        a, b = (x.copy() for x in self.samples)
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            rank, step = self.ranks[level], 1 << level
            same = (rank[np.minimum(a, self.size - 1)] == rank[np.minimum(b, self.size - 1)]) & (a != b)
            for x in (a, b, length):
                x[same] += step
        if len(length):
            length[self.heads == 0] = 0
        sampled, at = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        sampled[self.samples[0]], at[self.samples[0]] = length, self.samples[0]
        at = np.maximum.accumulate(at)
        return sampled[at] - (np.arange(self.size) - at)

    def repeated(self, length: int) -> np.ndarray:
        """Text positions whose next ``length`` bytes also stand at an earlier position."""
        match = self.matching_statistics()[self.order]
        groups = np.flatnonzero(match < length)
        first = np.minimum.reduceat(self.order, groups)
        later = np.ones(self.size, bool)
        later[first] = False
        return np.flatnonzero(later)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments with their minimizer and a hash of their bytes; those that repeat one of the same block are covered already."""
    width = LENGTH - PIECE + 1
    for batch, block in tb.blocks(batches):
        n = len(block.data)
        if n < LENGTH:
            continue
        sums = tb.running_sums(block.data)
        places = np.arange(n - PIECE + 1)
        pieces = tb.span_hashes(block.data, places, places + PIECE, sums)
        # The hash in the upper bits and the place in the lower ones: of equal pieces the first wins.
        least, reach = (pieces >> np.uint64(31) << np.uint64(31)) | places.astype(np.uint64), 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[: reach - width], least[width - reach:])
        winner = (least & np.uint64((1 << 31) - 1)).astype(np.int64)
        sizes = np.diff(block.offsets)
        runs = np.maximum(sizes - LENGTH + 1, 0)
        row = np.repeat(np.arange(block.rows), runs)
        at = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(block.offsets[:-1], runs)
        if not len(at):
            continue
        new = np.flatnonzero(np.concatenate([[True], (winner[at[1:]] != winner[at[:-1]]) | (row[1:] != row[:-1])]))
        count = np.diff(np.append(new, len(at)))
        start, row = at[new], row[new]
        whole = tb.span_hashes(block.data, start, start + count + LENGTH - 1, sums).view(np.int64)
        key = pieces[winner[start]].view(np.int64).copy()
        doc, part = (batch.column(c).to_numpy(zero_copy_only=False)[row] for c in ("doc", "part"))
        local = start - block.offsets[row]
        order = np.lexsort((local, part, doc, whole))
        head = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])
        first = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
        covered = np.zeros(len(order), bool)
        covered[order] = (doc[order] != doc[first]) | (part[order] != part[first]) | (local[order] != local[first])
        key[covered] = tb.mix((doc * 31 + local).view(np.uint64)).view(np.int64)[covered]
        yield pa.RecordBatch.from_arrays([
            pa.array(key), pa.array(whole), pa.array(covered), pa.array(doc), pa.array(part),
            pa.array(local.astype(np.int32)), pa.array(count.astype(np.int32))],
            names=["minimizer", "segment", "covered", "doc", "part", "start", "runs"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each open segment."""
    for batch, block in tb.blocks(batches):
        docs, parts = batch.column("doc").to_pylist(), batch.column("part").to_pylist()
        out = []
        for row, segments in enumerate(batch.column("segments").to_pylist()):
            text = block.text(row)
            out += [(s["minimizer"], docs[row], parts[row], s["start"], text[s["start"]: s["start"] + s["runs"] + LENGTH - 1]) for s in segments]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
            zip(*out) if out else [[]] * 5, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
            names=["minimizer", "doc", "part", "start", "bytes"])


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated runs, from rows in order of minimizer, doc, part and start."""
    def found(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by([(c, "ascending") for c in ("doc", "part", "start")])
        places = np.stack([rows[c].to_numpy() for c in ("doc", "part", "start")])
        rows = rows.filter(pa.array(np.append(True, (places[:, 1:] != places[:, :-1]).any(0))))  # a repeated row is one document
        index = RunIndex(rows["bytes"].to_pylist())
        places = index.repeated(LENGTH)
        owner = np.searchsorted(index.starts, places, "right") - 1
        new = np.flatnonzero(np.concatenate([[True], (np.diff(places) != 1) | (np.diff(owner) != 0)])) if len(places) else places
        owner, offset = owner[new], (places - index.starts[owner])[new]
        return pa.RecordBatch.from_arrays([
            pa.array(rows["doc"].to_numpy()[owner]), pa.array(rows["part"].to_numpy()[owner]),
            pa.array((rows["start"].to_numpy()[owner] + offset).astype(np.int32)),
            pa.array(np.diff(np.append(new, len(places))).astype(np.int32))], names=["doc", "part", "start", "runs"])

    kept, size = [], 0
    for batch in batches:
        keys = batch.column("minimizer").to_numpy()
        table = pa.Table.from_batches([batch])
        bounds = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        lengths = np.concatenate([[0], np.cumsum(pa.compute.binary_length(batch.column("bytes")).to_numpy())])
        for first, last in zip(bounds[:-1], bounds[1:]):
            if size >= INDEX_BYTES and keys[first] != kept[-1]["minimizer"][-1].as_py():
                yield found(pa.concat_tables(kept))
                kept, size = [], 0
            kept.append(table.slice(first, last - first))
            size += int(lengths[last] - lengths[first])
    if kept:
        yield found(pa.concat_tables(kept))


def _remove(passed: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in tb.blocks(batches):
            removed, spans, hashes, texts = [], [], [], []
            for row, ranges in enumerate(batch.column("ranges").to_pylist()):
                text = block.text(row)
                marks = np.zeros(len(text) + 1, np.int64)
                if ranges:
                    starts = np.array([r["start"] for r in ranges])
                    np.add.at(marks, starts, 1)
                    np.add.at(marks, starts + np.array([r["runs"] for r in ranges]) + LENGTH - 1, -1)
                gone = np.cumsum(marks)[:-1] > 0
                rest = np.frombuffer(text, np.uint8)[~gone].tobytes() if ranges else text
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                hashes.append(hashlib.sha256(rest).hexdigest())
                texts.append(rest)
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in passed), pa.array(np.diff(block.offsets)), pa.array(removed, pa.int64()),
                pa.array(spans, pa.int64()), pa.array(hashes, pa.string()), pa.array(texts, pa.binary())],
                names=[*passed, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return run


def covered_ranges(texts: DataFrame) -> DataFrame:
    """``doc``, ``part``, ``start`` and ``runs``: from start on, so many runs of LENGTH bytes also stand earlier."""
    rows = texts.mapInArrow(_segments, f"minimizer long, segment long, covered boolean, {SEGMENT}")
    same = Window.partitionBy("minimizer", "segment").orderBy("doc", "part", "start")
    judged = rows.repartition("minimizer").withColumn("rank", F.when(F.col("covered"), 2).otherwise(F.rank().over(same)))
    kinds = F.count(F.when(F.col("rank") == 1, 1)).over(Window.partitionBy("minimizer"))
    judged = saved(judged.withColumn("kinds", kinds).filter("rank > 1 or kinds > 1").select(
        "doc", "part", "start", "runs", F.when(F.col("rank") == 1, F.col("minimizer")).alias("minimizer")), "segments")
    open_ = judged.filter("minimizer is not null").distinct().groupBy("doc", "part").agg(
        F.collect_list(F.struct("minimizer", "start", "runs")).alias("segments"))
    cut = texts.join(open_, ["doc", "part"]).mapInArrow(_cut, "minimizer long, doc long, part int, start int, bytes binary")
    matched = (cut.repartition("minimizer").sortWithinPartitions("minimizer", "doc", "part", "start")
               .mapInArrow(_indexed, SEGMENT))
    return judged.filter("minimizer is null").select("doc", "part", "start", "runs").unionAll(matched)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``, the bytes that stay."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LEAST)).alias("doc"), F.hash("text").alias("part"), "doc_id", "text")
    ranges = covered_ranges(texts.select("doc", "part", "text")).groupBy("doc", "part").agg(
        F.collect_list(F.struct("start", "runs")).alias("ranges"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(ranges, ["doc", "part"], "left").mapInArrow(
        _remove(["doc_id"]), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats passages that stand earlier, and a hash of the rest."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept")
