"""Periodic runs: stretches of words that repeat one phrase over and over, as loops of generated or scraped text do.

A run is a stretch with smallest period q (words q apart are the same) of at
least ``TIMES`` q and ``SHORTEST`` words that no neighbouring word extends. Words are
what stands between blanks, tabs and line ends.

In a run of four periods, words q apart agree over three periods, so one
of every 3 q-th places lies in it, whatever q is. These places, n log n over all
periods, are tested on two pairs of words; what passes is extended in both directions
by queries to run-length grammars of the words and of the reversed words
(``grammar``). Of equal stretches the one with the smallest period is the run.

A null or empty text has no words and no runs. Texts are independent of each
other, so repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from ratelane.llm import textblocks as tb
from ratelane.llm.grammar import Grammar
from ratelane.llm.tables import packed, unpacked

TIMES, SHORTEST = 4, 6
# Places that are tested at once.
PLACES = 1 << 21
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _counted(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... sizes[i] - 1 for every i."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _places(words: np.ndarray, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places x and periods q for which words x and x + q may lie in a run."""
    periods = np.where(counts >= SHORTEST, counts // TIMES, 0)
    q, begin = _counted(periods) + 1, np.repeat(first, periods)
    end = begin + np.repeat(counts, periods)
    tests = (end - begin - 1 - q) // ((TIMES - 1) * q) + 1
    cuts = np.searchsorted(np.cumsum(tests), np.arange(PLACES, tests.sum() + PLACES, PLACES), "right")
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for low, high in zip([0, *cuts[:-1] + 1], cuts + 1):
        t = tests[low:high]
        step = np.repeat(q[low:high], t)
        x = np.repeat(begin[low:high], t) + _counted(t) * (TIMES - 1) * step
        owner = np.repeat(np.arange(low, low + len(t)), t)
        same = words[x] == words[x + step]
        x, step, owner = x[same], step[same], owner[same]
        # A run that holds x reaches a whole period further on one side.
        later, earlier = x + 2 * step, x - step
        same = (later < end[owner]) & (words[x + step] == words[np.minimum(later, len(words) - 1)])
        same |= (earlier >= begin[owner]) & (words[np.maximum(earlier, 0)] == words[x])
        found.append((x[same], step[same]))
    return tuple(np.concatenate(c) for c in zip(*found))


def find_runs(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in texts of ``counts`` words each, by start and then period.

    ``words`` numbers the words of all texts one after the other; a start counts from the first text's first word.
    """
    first = np.cumsum(counts) - counts
    x, q = _places(words, first, counts)
    text = np.searchsorted(first, x, "right") - 1
    # Grammars are built for texts with any such place; separators stand around each of them.
    used = np.unique(text)
    sizes = counts[used] + 1
    begins = np.cumsum(sizes) - sizes + 1
    parts = np.full(int(sizes.sum()) + 1, -1, np.int64)
    inside = np.repeat(begins, counts[used]) + _counted(counts[used])
    parts[inside] = words[np.repeat(first[used], counts[used]) + _counted(counts[used])]
    parts[parts < 0] = -1 - np.arange((parts < 0).sum())
    shift = np.zeros(len(counts), np.int64)
    shift[used] = begins - first[used]
    at = x + shift[text]
    after = Grammar(parts).common(at, at + q)
    before = Grammar(parts[::-1].copy()).common(len(parts) - at, len(parts) - at - q)
    start, length = x - before, before + q + after
    kept = length >= np.maximum(SHORTEST, TIMES * q)
    start, length, q = start[kept], length[kept], q[kept]
    order = np.lexsort((q, length, start))
    start, length, q = start[order], length[order], q[order]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    start, length, q = start[new], length[new], q[new]
    order = np.lexsort((q, start))
    return start[order], length[order], q[order]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, block in tb.blocks(batches):
        texts = [block.text(row).split() for row in range(block.rows)]
        counts = np.array([len(t) for t in texts], np.int64)
        spoken = pa.array([w for t in texts for w in t], pa.binary())
        start, length, period = find_runs(spoken.dictionary_encode().indices.to_numpy().astype(np.int64), counts)
        first = np.cumsum(counts) - counts
        marks = np.zeros(len(spoken) + 1, np.int64)
        np.add.at(marks, start + period, 1)
        np.add.at(marks, start + length, -1)
        gone = np.cumsum(marks) > 0
        row = np.searchsorted(first, start, "right") - 1
        bounds = np.searchsorted(row, np.arange(block.rows + 1))
        kept = []
        for i, words in enumerate(texts):
            if bounds[i] < bounds[i + 1]:
                words = [w for w, dropped in zip(words, gone[first[i]: first[i] + counts[i]].tolist()) if not dropped]
            kept.append(b" ".join(words))
        runs = pa.StructArray.from_arrays([pa.array(start - first[row]), pa.array(length), pa.array(period)], fields=list(RUN))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(counts), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
             pa.array(kept, pa.binary()).cast(pa.string())], names=["row", "n_words", "runs", "collapsed"])


def mark_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` (start and length in words, period) and ``collapsed``.

    ``collapsed`` has the words joined by single blanks, without those that a
    run repeats after its first period. Columns of these names are replaced.
    """
    rows = packed(docs, text=F.col(text))
    added = StructType.fromDDL("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return unpacked(rows.mapInArrow(_search, StructType([rows.schema["row"], *added.fields])), docs.columns, *added.names)
