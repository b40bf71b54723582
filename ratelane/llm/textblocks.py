"""Whole texts as flat byte blocks, so that numpy scans many documents at once inside a task.

A block holds consecutive rows of an Arrow batch up to ``BLOCK_BYTES`` of text
(one longer text makes a block of its own), which bounds a task's memory
without cutting any text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# Byte -> byte of the word text, 0 where a word ends. ASCII capitals count as small letters.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACED_WORDS = _LOWER.copy()
SPACED_WORDS[[0x20, *range(0x09, 0x0E)]] = 0
ALNUM_WORDS = _LOWER.copy()
ALNUM_WORDS[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Block:
    """Rows of text as one byte array: row i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
        whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = whole[bounds[0]: bounds[-1]]
        self.offsets = bounds - bounds[0]
        self.rows = len(texts)

    def part(self, start: int, stop: int) -> Block:
        """Rows ``start`` to ``stop``, which may lie beyond the last, over the same bytes."""
        out, stop = Block.__new__(Block), min(stop, self.rows)
        out.data = self.data[self.offsets[start]: self.offsets[stop]]
        out.offsets, out.rows = self.offsets[start: stop + 1] - self.offsets[start], stop - start
        return out

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]: self.offsets[row + 1]].tobytes()


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Each batch in slices of at most ``size`` bytes of text; a null text is an empty one."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text)).fill_null("")
        ends = np.cumsum(pa.compute.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(row, stop - row), Block(column.slice(row, stop - row))
            row = stop


class Words:
    """Words of a block with a 64-bit hash each; words of row i are ``first[i]:first[i + 1]``."""

    def __init__(self, block: Block, table: np.ndarray):
        n = len(block.data)
        low = table[block.data]
        edge = np.zeros(n + 2, np.int8)
        edge[1:-1] = low != 0
        inside = edge[1:-1].astype(bool)
        begins = inside & (edge[:-2] == 0)
        cuts = block.offsets[1:-1]
        cuts = cuts[cuts < n]
        begins[cuts] = inside[cuts]
        ends = inside & (edge[2:] == 0)
        ends[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, block.offsets)
        self.low = low
        self.hashes = span_hashes(low, self.starts, self.ends)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
        np.multiply.accumulate(out, out=out)
    return out


_POWERS = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; kept up to the usual block size."""
    if n > 2 * BLOCK_BYTES:
        return _powers(base, n)
    if int(base) not in _POWERS:
        _POWERS[int(base)] = _powers(base, 2 * BLOCK_BYTES)
    return _POWERS[int(base)][:n]


def running_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any span of bytes follows in a few operations."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each ``data[starts[i]:ends[i]]``, the same wherever the bytes stand."""
    sums = running_sums(data) if sums is None else sums
    raw = (sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n consecutive word hashes, by the index of the first."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * _BASE + hashes[i: i + count]
    return mix(out)


def add_gram_shares(out: np.ndarray, data: np.ndarray, offsets: np.ndarray, longest: int, bits: int) -> None:
    """Add to each row of ``out`` the share of every hashed run of 1 to ``longest`` bytes, in ``2**bits`` slots."""
    data = data.astype(np.uint32)
    value = data
    for n in range(1, longest + 1):
        if n > 1:
            value = value[:-1] * np.uint32(0x01000193) ^ data[n - 1:]
        slots = (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
        for row in range(len(offsets) - 1):
            own = slots[offsets[row]: max(offsets[row], offsets[row + 1] - n + 1)]
            if len(own):
                out[row] += np.bincount(own, minlength=1 << bits).astype(np.float32) / len(own)


class Lookup:
    """Finds the members of a sorted set of hashes in long arrays; most others fail on one small table."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = max(16, int(np.ceil(np.log2(len(keys) + 1))) + 5)
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[keys >> self.shift] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Indexes of the hashes that are in the set."""
        maybe = np.flatnonzero(self.seen[hashes >> self.shift])
        if not len(maybe) or not len(self.keys):
            return maybe[:0]
        at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
        return maybe[self.keys[at] == hashes[maybe]]
