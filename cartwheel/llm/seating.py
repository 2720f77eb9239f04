"""Chinese-restaurant seating of a two-level Pitman-Yor language model.

Every context is a restaurant whose tables serve words; a new table sends one
customer to the restaurant that all contexts share, and a new table there draws
from a uniform base.  Only the number of tables per context and word matters,
and Gibbs sampling draws it from its exact distribution given all others.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Discount and strength of the contexts' restaurants and of the shared one.
DISCOUNT, STRENGTH = (0.75, 0.8), (2.0, 10.0)
#: Sweeps before the first kept sample, and samples kept.
BURN_IN, SAMPLES = 3, 3
#: Customers of a dish up to which tables are drawn exactly; later ones sit down in blocks.
EXACT = 64


class Cells(NamedTuple):
    """Training customers by word and context; ``word`` counts from 0."""

    word: np.ndarray
    context: np.ndarray
    customers: np.ndarray


class Seats(NamedTuple):
    """One sample: tables per cell, and customers and tables of each word in the shared restaurant."""

    tables: np.ndarray
    shared: np.ndarray
    shared_tables: np.ndarray


def _ways(discount: float) -> np.ndarray:
    """Logarithm of the generalised Stirling numbers: ways to seat c customers at t tables."""
    ways = np.full((EXACT + 1, EXACT + 2), -np.inf)
    ways[1, 1] = 0.0
    for c in range(1, EXACT):
        t = np.arange(1, c + 2)
        ways[c + 1, t] = np.logaddexp(ways[c, t - 1], np.log(np.maximum(c - t * discount, 1e-300)) + ways[c, t])
    return ways


_WAYS = [_ways(d) for d in DISCOUNT]


def draw_tables(customers: np.ndarray, attraction: np.ndarray, level: int, random: np.random.Generator) -> np.ndarray:
    """Tables of each dish, given how strongly a new table attracts (strength times the parent's probability)."""
    tables = np.minimum(customers, 1)
    exact = np.minimum(customers, EXACT)
    order = np.argsort(exact, kind="stable")
    bounds = np.searchsorted(exact[order], np.arange(2, EXACT + 2))
    for c in range(2, EXACT + 1):
        rows = order[bounds[c - 2] : bounds[c - 1]]
        if len(rows):
            weights = _WAYS[level][c, 1 : c + 1] + np.log(attraction[rows])[:, None] * np.arange(1, c + 1)
            chances = np.cumsum(np.exp(weights - weights.max(1, keepdims=True)), 1)
            tables[rows] = 1 + (chances < random.random(len(rows))[:, None] * chances[:, -1:]).sum(1)
    rows, seated = np.flatnonzero(customers > EXACT), EXACT
    while len(rows):
        block = np.minimum(max(1, seated // 8), customers[rows] - seated)
        chance = attraction[rows] / (attraction[rows] + seated - DISCOUNT[level] * tables[rows])
        tables[rows] += random.binomial(block, chance)
        seated += max(1, seated // 8)
        rows = rows[customers[rows] > seated]
    return tables


def shared_probability(seats: Seats, totals: np.ndarray, vocabulary: float) -> np.ndarray:
    """Probability of each word in the shared restaurant; totals are all its customers and tables."""
    new = (STRENGTH[1] + DISCOUNT[1] * totals[1]) / (vocabulary + 1)
    return (seats.shared - DISCOUNT[1] * seats.shared_tables + new) / (STRENGTH[1] + totals[0])


def sample_seats(cells: Cells, words: int, rest: np.ndarray, known: np.ndarray, seed: int) -> list[Seats]:
    """Samples of the seating of some words, the same ones for the same cells and seed.

    ``rest`` has the customers of all words outside ``known`` by context, and
    ``known`` the tables by context, shared customers and shared tables of the
    frequent words, seated before.  What the words seated elsewhere add to the
    totals is taken to be in proportion to these here.
    """
    random = np.random.default_rng(seed)
    size = len(rest)
    own = np.bincount(cells.context, cells.customers, size)
    scale, share = rest / np.maximum(own, 1), rest.sum() / max(1, own.sum())
    tables = np.minimum(cells.customers, 1)
    shared = np.bincount(cells.word, tables, words).astype(np.int64)
    seats, kept = Seats(tables, shared, np.minimum(shared, 1)), []
    vocabulary = share * (shared > 0).sum()
    for sweep in range(BURN_IN + SAMPLES):
        by_context = known[:size] + scale * np.bincount(cells.context, seats.tables, size)
        totals = known[size:] + share * np.array([seats.shared.sum(), seats.shared_tables.sum()])
        parent = shared_probability(seats, totals, vocabulary)
        attraction = (STRENGTH[0] + DISCOUNT[0] * by_context[cells.context]) * parent[cells.word]
        tables = draw_tables(cells.customers, attraction, 0, random)
        shared = np.bincount(cells.word, tables, words).astype(np.int64)
        base = np.full(words, (STRENGTH[1] + DISCOUNT[1] * totals[1]) / (vocabulary + 1))
        seats = Seats(tables, shared, draw_tables(shared, base, 1, random))
        if sweep >= BURN_IN:
            kept.append(seats)
    return kept


def totals_of(cells: Cells, samples: list[Seats], size: int) -> np.ndarray:
    """Per sample: tables by context, then shared customers and shared tables."""
    return np.array([[*np.bincount(cells.context, s.tables, size), s.shared.sum(), s.shared_tables.sum()] for s in samples])


def predictive(cells: Cells, samples: list[Seats], totals: np.ndarray, by_context: np.ndarray, vocabulary: int) -> np.ndarray:
    """Probability of the word of each cell in its context, averaged over the samples."""
    size, found = len(by_context), np.zeros(len(cells.word))
    for seats, total in zip(samples, totals):
        parent = shared_probability(seats, total[size:], vocabulary)
        new = STRENGTH[0] + DISCOUNT[0] * total[cells.context]
        found += (cells.customers - DISCOUNT[0] * seats.tables + new * parent[cells.word]) / (STRENGTH[0] + by_context[cells.context])
    return found / len(samples)
