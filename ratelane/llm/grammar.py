"""Run-length grammars of integer sequences by recompression, and how far two places in them agree.

A sequence is shortened in turns: repeats of one symbol become a new symbol
(block compression), then neighbours whose symbols fall into opposite halves of a
random split do (pair compression). Equal stretches are thereby named alike at every level, except near their ends, so
two places are compared by climbing while both stand at the beginning of a
symbol, and by descending to the first difference: a few steps for each level,
of which there are logarithmically many. All queries step together.
"""

from __future__ import annotations

import numpy as np

from ratelane.llm.textblocks import mix

# Recompression ends when no part between separators has more symbols than this.
SHORT = 8


class Grammar:
    """Levels of a sequence whose negative numbers are separators; each separator must occur once."""

    def __init__(self, sequence: np.ndarray):
        # Of each level: its symbols, the parent of each symbol, the first child of each parent (and the end), and whether children repeat.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, bool]] = []
        symbols, turn = sequence, 1
        while len(symbols) and np.diff(np.flatnonzero(symbols < 0)).max(initial=0) > SHORT + 1:
            same = symbols[1:] == symbols[:-1]
            if same.any():
                symbols = self._shorten(symbols, same, True)
            side = (mix(symbols.astype(np.uint64) ^ mix(np.full(1, turn, np.uint64))) & np.uint64(1)).astype(bool)
            part = symbols >= 0
            joined = part[:-1] & part[1:] & side[:-1] & ~side[1:]
            if joined.any():
                symbols = self._shorten(symbols, joined, False)
            turn += 1
        self.top = symbols

    def _shorten(self, symbols: np.ndarray, joined: np.ndarray, repeats: bool) -> np.ndarray:
        """The next level, in which every symbol is one with those before it where ``joined`` says so."""
        begins = np.append(True, ~joined)
        parent = np.cumsum(begins) - 1
        first = np.append(np.flatnonzero(begins), len(symbols))
        self.levels.append((symbols, parent, first, repeats))
        head, size = symbols[first[:-1]], np.diff(first)
        other = size if repeats else np.where(size > 1, symbols[np.minimum(first[:-1] + 1, len(symbols) - 1)] + 1, 0)
        names = np.where(head < 0, head, 0)
        own = head >= 0
        names[own] = np.unique(head[own] * (int(other.max()) + 1) + other[own], return_inverse=True)[1]
        return names

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from places ``a`` and ``b`` on are the same; the two must differ."""
        start, found, level = a, np.zeros(len(a), np.int64), 0
        which, parted = np.arange(len(a)), []
        for symbols, parent, first, repeats in self.levels:
            ready = []
            while len(which):
                both = (first[parent[a]] == a) & (first[parent[b]] == b)
                ready.append((which[both], parent[a[both]], parent[b[both]]))
                which, a, b, equal = which[~both], a[~both], b[~both], None
                equal = symbols[a] == symbols[b]
                parted.append((level, which[~equal], a[~equal], b[~equal]))
                which, a, b = self._step(which[equal], a[equal], b[equal], parent, first, repeats)
            which, a, b = (np.concatenate(x) for x in zip(*ready)) if ready else (which, a, b)
            level += 1
        while len(which):
            equal = self.top[a] == self.top[b]
            parted.append((level, which[~equal], a[~equal], b[~equal]))
            which, a, b = which[equal], a[equal] + 1, b[equal] + 1
        by_level: dict[int, list] = {}
        for at, *rows in parted:
            by_level.setdefault(at, []).append(rows)
        which, a, b = (np.concatenate(x) for x in zip(*by_level.get(level, [(which, a, b)])))
        for level in range(len(self.levels) - 1, -1, -1):
            symbols, parent, first, repeats = self.levels[level]
            done = [*by_level.get(level, [])]
            a, b = first[a], first[b]
            while len(which):
                equal = symbols[a] == symbols[b]
                done.append((which[~equal], a[~equal], b[~equal]))
                which, a, b = self._step(which[equal], a[equal], b[equal], parent, first, repeats)
            which, a, b = (np.concatenate(x) for x in zip(*done)) if done else (which, a, b)
        found[which] = a - start[which]
        return found

    @staticmethod
    def _step(which, a, b, parent, first, repeats):
        """Past equal symbols: one, or as many as both places still have of a repeated one."""
        step = np.minimum(first[parent[a] + 1] - a, first[parent[b] + 1] - b) if repeats else 1
        return which, a + step, b + step
