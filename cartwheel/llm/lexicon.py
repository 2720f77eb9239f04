"""A word lexicon as a minimal acyclic transducer that tasks memory-map.

Words that end alike share the states of their endings.  Every edge knows how
many words come before those it leads to, so the sum along a path is the number
of the word, and the number finds the word's token ids.  The whole transducer
is one array in one file.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> np.ndarray:
    """The transducer for distinct, non-empty words in byte order, each with its token ids."""
    known: dict[tuple, int] = {}  # the content of every finished state
    states: list[tuple] = []
    path: list[list] = [[False, []]]  # the states of the latest word: whether one ends here, and (byte, target) edges
    previous, outputs, ends = b"", [], [0]

    def close(length: int) -> None:
        """Finish the states of the latest word beyond a common prefix, reusing equal ones."""
        while len(path) > length + 1:
            last, edges = path.pop()
            state = (last, tuple(edges))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            path[-1][1][-1] = (path[-1][1][-1][0], known[state])

    for word, ids in entries:
        common = next((i for i, (a, b) in enumerate(zip(previous, word)) if a != b), min(len(previous), len(word)))
        close(common)
        for byte in word[common:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        outputs.extend(ids)
        ends.append(len(outputs))
        previous = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))

    words_below = np.zeros(len(states), np.int64)
    keys, targets, skips = [], [], []
    for number, (last, edges) in enumerate(states):
        below = int(last)
        for byte, target in edges:
            keys.append(number << 8 | byte)
            targets.append(target)
            skips.append(below)
            below += int(words_below[target])
        words_below[number] = below
    parts = [keys, targets, skips, [last for last, _ in states], ends, outputs]
    return np.concatenate([[len(part) for part in parts], *parts]).astype(np.int64)


class Lexicon:
    """Looks words up in a compiled transducer, many at a time."""

    def __init__(self, array: np.ndarray):
        bounds = np.cumsum([6, *array[:6]])
        self.keys, self.targets, self.skips, self.last, self.ends, self.outputs = (
            array[a:b] for a, b in zip(bounds[:-1], bounds[1:])
        )

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1 if the lexicon lacks it."""
        found = np.full(len(words), -1, np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        if not len(self.keys) or not len(data):
            return found
        starts = np.cumsum(lengths) - lengths
        rows = np.flatnonzero(lengths)
        state, number = np.full(len(rows), len(self.last) - 1), np.zeros(len(rows), np.int64)
        depth = 0
        while len(rows):
            key = state << 8 | data[starts[rows] + depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[edge] == key
            rows, edge = rows[there], edge[there]
            state, number = self.targets[edge], number[there] + self.skips[edge]
            depth += 1
            done = lengths[rows] == depth
            hits = done & (self.last[state] == 1)
            found[rows[hits]] = number[hits]
            rows, state, number = rows[~done], state[~done], number[~done]
        return found
