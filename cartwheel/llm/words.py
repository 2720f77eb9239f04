"""Words of many texts at once, as 64-bit hashes computed in NumPy.

Texts stay in their Arrow buffers: one pass over the bytes lower-cases A-Z,
finds the words and hashes them, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: White space and ASCII punctuation: what separates words when marks do not count.
NOT_WORD = WHITE_SPACE.copy()
NOT_WORD[[b for b in range(33, 127) if not chr(b).isalnum()]] = True

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def text_slices(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, UTF-8 bytes, offsets) of runs of texts of about max_bytes; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def word_starts(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and where each word starts."""
    inside = ~gaps[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[heads] = inside[heads]
    return inside, np.flatnonzero(opens)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITE_SPACE, first: int | None = None, alike: np.ndarray = LOWER
) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in text order, or of its ``first`` bytes, and the offsets of each text's words.

    ``alike`` says as what each byte counts; by default A-Z count as a-z.
    """
    inside, starts = word_starts(data, offsets, gaps)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    letters = alike[data[inside]]
    begins = np.cumsum(inside)[starts] - 1
    lengths = np.diff(np.append(begins, len(letters)))
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    powers[first:] = 0 if first else powers[first:]
    within = np.arange(len(letters)) - np.repeat(begins, lengths)
    return mixed(np.add.reduceat(_BYTE_VALUES[letters] * powers[within], begins)), bounds
