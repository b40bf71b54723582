"""A word lexicon as a minimal acyclic transducer that processes map into memory.

Words that end alike share states. Every arc carries a number; along a word they
add up to its rank among all words, which finds the word's output, a run of
token ids. States, arcs and outputs are 32-bit integers in one file.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SECTIONS = ("keys", "targets", "numbers", "final", "first", "ids")
# An arc's key is its state and its byte, in 32 bits together.
MOST_STATES = 1 << 24


def compiled(entries: Iterable[tuple[bytes, list[int]]]) -> dict[str, np.ndarray]:
    """The arrays of the transducer of (word, ids) ``entries``, which must be distinct words in byte order."""
    register: dict[tuple, int] = {}
    arcs: list[tuple] = []
    accepted: list[int] = []

    def settled(node: list) -> int:
        """The state equal to a finished node; equal endings were registered before."""
        signature = (node[0], *node[1])
        if signature not in register:
            register[signature] = len(arcs)
            arcs.append(tuple(node[1]))
            accepted.append(node[0] + sum(accepted[target] for _, target in node[1]))
        return register[signature]

    # Nodes of the current word that may still get arcs: [accepts, arcs, byte that leads here].
    path, before, first, ids = [[0, [], None]], b"", [0], []

    def shorten(length: int) -> None:
        while len(path) > length + 1:
            node = path.pop()
            path[-1][1].append((node[2], settled(node)))

    for word, output in entries:
        if word <= before and first != [0]:
            raise ValueError("words must be distinct and in order")
        shared = next((i for i, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
        shorten(shared)
        path.extend([0, [], byte] for byte in word[shared:])
        path[-1][0] = 1
        ids.extend(output)
        first.append(len(ids))
        before = word
    shorten(0)
    start = settled(path[0])
    if len(arcs) > MOST_STATES:
        raise ValueError(f"more than {MOST_STATES} states; compile fewer words")
    # The start becomes state 0.
    order = [start, *(s for s in range(len(arcs)) if s != start)]
    place = {s: i for i, s in enumerate(order)}
    final = np.array([accepted[s] - sum(accepted[t] for _, t in arcs[s]) for s in order], np.uint32)
    keys, targets, numbers = [], [], []
    for i, state in enumerate(order):
        number = int(final[i])
        for byte, target in arcs[state]:
            keys.append(i << 8 | byte)
            targets.append(place[target])
            numbers.append(number)
            number += accepted[target]
    return {name: np.array(a, np.uint32) for name, a in zip(SECTIONS, (keys, targets, numbers, final, first, ids))}


class Lexicon:
    """The compiled arrays, in memory or mapped from a file."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.keys, self.targets, self.numbers, self.final, self.first, self.ids = (arrays[s] for s in SECTIONS)

    @staticmethod
    def write(arrays: dict[str, np.ndarray], path: str) -> list[int]:
        """Write the arrays one after the other; returns their lengths, which ``mapped`` needs."""
        np.concatenate([arrays[s] for s in SECTIONS]).tofile(path)
        return [len(arrays[s]) for s in SECTIONS]

    @classmethod
    def mapped(cls, path: str, lengths: list[int]) -> Lexicon:
        whole = np.asarray(np.memmap(path, np.uint32, "r")) if sum(lengths) else np.zeros(0, np.uint32)
        return cls(dict(zip(SECTIONS, np.split(whole, np.cumsum(lengths)[:-1]))))

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The rank of each word ``data[starts[i]:ends[i]]``, or -1; all words step through the automaton together."""
        ranks = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return ranks
        live, state, rank, at = np.arange(len(starts)), np.zeros(len(starts), np.uint32), np.zeros(len(starts), np.int64), starts
        while len(live):
            done = at == ends[live]
            accepted = done & (self.final[state] == 1)
            ranks[live[accepted]] = rank[accepted]
            live, state, rank, at = live[~done], state[~done], rank[~done], at[~done]
            wanted = state << np.uint32(8) | data[at]
            arc = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = self.keys[arc] == wanted
            arc = arc[known]
            live, state, rank, at = live[known], self.targets[arc], rank[known] + self.numbers[arc], at[known] + 1
        return ranks
