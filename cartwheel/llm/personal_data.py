"""Finds personal data in texts: mail addresses, IP addresses, payment cards and phone numbers.

Fixed patterns find what is written in the usual way.  A linear-chain conditional
random field over the shapes of words adds what is written otherwise, such as
phone numbers without a country code.  It learns from a small table of labelled
lines and reads the surroundings of every digit and at sign of a text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.labelled_lines import LINES

KINDS = ("email", "ip", "card", "phone")
#: Characters around digits and at signs that the field reads.
MARGIN = 48

Span = tuple[int, int, int]  # number of the kind, start, end

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CLUE, _WORD, _LABEL = re.compile("[0-9@]+"), re.compile(r"[0-9]+|[^\W\d_]+|\S"), re.compile(r"\[(\w+) ([^\]]*)\]")


def passes_luhn(digits: str) -> bool:
    numbers = np.array([int(d) for d in digits[::-1]])
    doubled = 2 * numbers[1::2]
    return int(numbers[::2].sum() + (doubled - 9 * (doubled > 9)).sum()) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _in_range(address: str) -> bool:
    return all(len(part) < 3 or len(part) == 3 and part <= "255" for part in (p.lstrip("0") for p in address.split(".")))


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and start."""
    found: list[Span] = []
    end = 0
    at = text.find("@")
    while at >= 0:
        # The name goes back to the last other character, or to the address before.
        start = at
        while start > end and not _LOCAL_END.match(text, start - 1):
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    if not _CLUE.search(text):
        return found
    found += [(1, *m.span()) for m in _ADDRESS.finditer(text) if _in_range(m[0])]
    for match in _DIGITS.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    return found + [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


# Shapes of words: 0 outside the text, then letters by case and length, numbers by length, and single signs.
_SIGNS = ".-()+@_/:,%#=\"'$"
_LETTERS, _NUMBERS = 1, 13
_OTHER = _NUMBERS + 14
SHAPES = 2 * (_OTHER + len(_SIGNS) + 1)
_NUMBER_SHAPES = np.searchsorted([1, 2, 3, 4, 5, 6, 9, 10, 12, 15, 16, 19], np.arange(21))
#: Neighbours whose shapes count, and pairs of them.
_NEAR, _PAIRS = range(-3, 4), ((-2, -1), (-1, 0), (0, 1), (1, 2))
STATES = 1 + 2 * len(KINDS)  # outside, then the begin and the inside of each kind


def _shape(word: str, after_space: bool) -> int:
    if "0" <= word[0] <= "9":
        shape = _NUMBERS + int(_NUMBER_SHAPES[min(len(word), 20)])
        if len(word) == 3 and word > "255":
            shape = _NUMBERS + 13
    elif word[0].isalpha():
        case = 0 if word.islower() else 1 if word.istitle() else 2 if word.isupper() else 3
        shape = _LETTERS + 3 * case + (len(word) > 1) + (len(word) > 3)
    else:
        shape = _OTHER + _SIGNS.find(word) + 1
    return 2 * shape + after_space


def _read(text: str) -> tuple[list[int], list[tuple[int, int]]]:
    """Shape and place of every word."""
    places = [m.span() for m in _WORD.finditer(text)]
    return [_shape(text[a:b], a > 0 and text[a - 1].isspace()) for a, b in places], places


def _features(lines: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the features of all words, one line after another, and the length of each line."""
    gap = [0] * 3
    flat = np.array([*gap, *(s for line in lines for s in (*line, *gap))], np.int64)
    at = np.flatnonzero(flat)
    near = [i * SHAPES + flat[at + shift] for i, shift in enumerate(_NEAR)]
    pairs = [len(_NEAR) * SHAPES + (i * SHAPES + flat[at + a]) * SHAPES + flat[at + b] for i, (a, b) in enumerate(_PAIRS)]
    return np.stack([*near, *pairs], 1), np.array(list(map(len, lines)), np.int64)


def _laid_out(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One row for each line, filled up with zeros."""
    inside = np.arange(lengths.max(initial=0)) < lengths[:, None]
    out = np.zeros((*inside.shape, *values.shape[1:]), values.dtype)
    out[inside] = values
    return out


def _shares(values: np.ndarray) -> np.ndarray:
    return values / values.sum(-1, keepdims=True)


def _barred() -> np.ndarray:
    """A penalty for steps that cannot be: into the inside of a kind from anything but that kind."""
    out = np.zeros((STATES, STATES))
    out[:, 2::2] = -1e4
    for inside in range(2, STATES, 2):
        out[inside - 1 : inside + 1, inside] = 0
    return out


def labelled(line: str) -> tuple[str, list[Span]]:
    """The text of a line and the spans that its marks, as in ``call [phone 555 0100]``, name."""
    text, spans, last = "", [], 0
    for mark in _LABEL.finditer(line):
        text += line[last : mark.start()]
        spans.append((KINDS.index(mark[1]), len(text), len(text) + len(mark[2])))
        text, last = text + mark[2], mark.end()
    return text + line[last:], spans


def train(lines: Sequence[str] = LINES, steps: int = 150, rate: float = 0.3, decay: float = 0.002) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and of steps between states that make the labels of ``lines`` likeliest, by Adagrad."""
    shapes, states = [], []
    for text, spans in map(labelled, lines):
        line, words = _read(text)
        shapes.append(line)
        state = np.zeros(len(line), np.int64)
        for kind, start, end in spans:
            inside = [i for i, (a, b) in enumerate(words) if start <= a and b <= end]
            state[inside] = 2 * kind + 2
            state[inside[0]] -= 1
        states.append(state)
    features, lengths = _features(shapes)
    used, places = np.unique(features, return_inverse=True)
    places = places.reshape(features.shape)
    gold, inside = _laid_out(np.concatenate(states), lengths), np.arange(lengths.max()) < lengths[:, None]
    barred = _barred()
    weights = np.zeros((len(used), STATES))
    links = np.zeros((STATES, STATES))
    squares = np.full_like(weights, 1e-6), np.full_like(links, 1e-6)
    for _ in range(steps):
        scores, step = _laid_out(weights[places].sum(1), lengths), np.exp(links + barred)
        scores = np.exp(scores - scores.max(2, keepdims=True))
        # Forward and backward weights, scaled to 1 at every word.
        ahead, behind = scores * np.exp(barred[0]), np.ones_like(scores)
        for t in range(1, scores.shape[1]):
            ahead[:, t] = _shares(ahead[:, t - 1] @ step * scores[:, t])
            back = -t
            behind[:, back - 1] = np.where(inside[:, back, None], _shares((behind[:, back] * scores[:, back]) @ step.T), 1)
        chance = _shares(ahead * behind)[inside]
        chance[np.arange(len(chance)), gold[inside]] -= 1
        slope = np.zeros_like(weights)
        for column in places.T:
            np.add.at(slope, column, chance)
        first, second = ahead[:, :-1][inside[:, 1:]], (behind * scores)[:, 1:][inside[:, 1:]]
        pairs = step * (first.T @ (second / ((first @ step) * second).sum(1, keepdims=True)))
        np.add.at(pairs, (gold[:, :-1][inside[:, 1:]], gold[:, 1:][inside[:, 1:]]), -1)
        for values, gradient, square in ((weights, slope, squares[0]), (links, pairs, squares[1])):
            gradient += decay * values
            square += gradient**2
            values -= rate * gradient / np.sqrt(square)
    everything = np.zeros((len(_NEAR) * SHAPES + len(_PAIRS) * SHAPES**2, STATES))
    everything[used] = weights
    return everything, links


def decode(lines: list[list[int]], weights: np.ndarray, links: np.ndarray) -> list[np.ndarray]:
    """The likeliest states of each line of shapes, by Viterbi's algorithm for many lines at once."""
    out: list[np.ndarray] = [np.empty(0, np.int64)] * len(lines)
    order, between = sorted((i for i in range(len(lines)) if lines[i]), key=lambda i: len(lines[i])), links + _barred()
    while order:
        # Lines of similar length go together, so that little is filled up.
        longest = len(lines[order[-1]])
        count = max(1, min(len(order), 200_000 // longest))
        part, order = order[-count:], order[:-count]
        features, lengths = _features([lines[i] for i in part])
        scores = _laid_out(weights[features].sum(1), lengths)
        best, came = scores[:, 0] + _barred()[0], np.zeros(scores.shape, np.int8)
        for t in range(1, longest):
            steps = best[:, :, None] + between
            came[:, t] = steps.argmax(1)
            going = t < lengths
            best[going] = (steps.max(1) + scores[:, t])[going]
        state, path = best.argmax(1), np.zeros(scores.shape[:2], np.int64)
        for t in range(longest - 1, -1, -1):
            path[:, t] = state
            going = t < lengths
            state = np.where(going, came[np.arange(len(part)), t, state], state)
        for i, states, length in zip(part, path, lengths):
            out[i] = states[:length]
    return out


def _plausible(kind: int, text: str) -> bool:
    """Whether a span that the field found can be what it says."""
    digits = _digits(text)
    if kind == KINDS.index("email"):
        return 0 < text.find("@") < len(text) - 1
    if kind == KINDS.index("ip"):
        return text.count(":") > 1 or bool(_ADDRESS.fullmatch(text)) and _in_range(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == KINDS.index("card") else 7 <= len(digits) <= 15


def _windows(text: str) -> list[tuple[int, int]]:
    found: list[tuple[int, int]] = []
    for clue in _CLUE.finditer(text):
        start, end = max(0, clue.start() - MARGIN), clue.end() + MARGIN
        if found and start <= found[-1][1]:
            start = found.pop()[0]
        found.append((start, end))
    return found


def find_spans(texts: list[str], weights: np.ndarray, links: np.ndarray) -> list[tuple[list[Span], list[Span]]]:
    """For each text what the patterns find, and that together with what the field adds beside it."""
    found, lines, origins = [], [], []
    for number, text in enumerate(texts):
        found.append((pattern_spans(text), []))
        for start, end in _windows(text):
            shapes, places = _read(text[start:end])
            lines.append(shapes)
            origins.append((number, start, places))
    for (number, origin, places), states in zip(origins, decode(lines, weights, links)):
        base, more = found[number]
        for first in np.flatnonzero(states % 2).tolist():
            last = first
            while last + 1 < len(states) and states[last + 1] == states[first] + 1:
                last += 1
            kind, start, end = int(states[first]) // 2, origin + places[first][0], origin + places[last][1]
            if _plausible(kind, texts[number][start:end]) and not any(a < end and start < b for _, a, b in base):
                more.append((kind, start, end))
    return [(base, sorted(base + more)) for base, more in found]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, lines: Sequence[str] = LINES) -> DataFrame:
    """Find personal data in every whole text of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id; n_email, n_ip, n_card and n_phone, how often each fixed
    pattern matches; base_sha256, the digest of these matches; and spans, these
    and what the field adds, as ``kind:start:end`` in code points, by kind and
    start.  A null text counts as empty and has none; repeated rows give
    repeated results.  ``lines`` are the labelled lines to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(lines))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_spans([text.as_py() or "" for text in batch.column("text")], *shared.value)
            counts = np.array([np.bincount([s[0] for s in base], minlength=len(KINDS)) for base, _ in found], np.int64).reshape(-1, len(KINDS))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    **{f"n_{kind}": pa.array(counts[:, i]) for i, kind in enumerate(KINDS)},
                    "base_sha256": pa.array([hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found], pa.string()),
                    "spans": pa.array([_written(spans) for _, spans in found], pa.string()),
                }
            )

    columns = "doc_id bigint, " + ", ".join(f"n_{kind} bigint" for kind in KINDS) + ", base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(run, columns)
