"""Repairs the turns of conversations: finds faults and the cheapest edits that restore the order of speakers.

Speakers of a sound conversation alternate: an optional system turn, then pairs
of a user's and an assistant's turn.  Wagner and Fischer's table aligns the turns
to such targets of every length that can still win: all targets end alike, so one
table of costs, filled from the end, serves them all.  The cost of a simple repair
bounds how far turns and targets can drift apart, and with it the table's width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Costs of edits; a turn that stays with a cut-off text costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NAMES = {"u": "user", "a": "assistant"}

_FAR = 1 << 40
_WHITE_SPACE = " \t\n\v\f\r"
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _simple_repair(roles: str, extra: list[int]) -> int:
    """The cost of reading on and inserting whoever is missing, an upper bound of the least cost."""
    cost, last = 0, "a"
    for i, role in enumerate(roles):
        if role in "ua":
            cost += INSERT * (role == last) + extra[i]
            last = role
        elif role == "s" and i == 0:
            cost += extra[i]
        else:
            cost += DELETE
    if roles[:1] == "s" and not set(roles) & {"u", "a"}:
        return cost + 2 * INSERT
    return cost + INSERT * (last == "u")


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """The least cost of a repair, and its edits by their initials: Keep, Rerole, Delete, Insert.

    ``roles`` has the first letter of each turn's role, ``faults`` an x for turns
    that must go, a t for cut-off ones and a dot for others.  Of equally cheap
    edits those win whose initials come first in the alphabet.
    """
    left = [i for i, fault in enumerate(faults) if fault != "x"]
    n, forced = len(left), len(faults) - len(left)
    # Turns that must go are deleted as soon as the turn before them is done.
    gone = ["D" * (b - a - 1) for a, b in zip([-1, *left], [*left, len(faults)])]
    roles = "".join(roles[i] for i in left)
    extra = [TRUNCATED * (faults[i] == "t") for i in left]
    bound = _simple_repair(roles, extra)
    # Column k of row i: turns i and on become a target of r = n - i + k - low turns.
    low, width = bound // DELETE, bound // DELETE + bound // INSERT + 1
    table = [[_FAR] * (width + 1) for _ in range(n + 1)]
    for i in range(n, -1, -1):
        row = table[i]
        for k in range(max(0, low - n + i), width):
            r = n - i + k - low
            best = 0 if i == n and r == 0 else _FAR
            if i < n:
                best = table[i + 1][k + 1] + DELETE
                if r:
                    best = min(best, table[i + 1][k] + extra[i] + (0 if roles[i] == "ua"[r % 2] else REROLE))
            if r and k:
                best = min(best, row[k - 1] + INSERT)
            row[k] = best

    def edits(i: int, k: int) -> str:
        out = [gone[i]]
        while i < n or k > low:
            cost, r = table[i][k], n - i + k - low
            if i < n and table[i + 1][k + 1] + DELETE == cost:
                edit, i, k = "D", i + 1, k + 1
            elif r and k and table[i][k - 1] + INSERT == cost:
                out.append("I")
                k -= 1
                continue
            else:
                edit, i = "K" if roles[i] == "ua"[r % 2] else "R", i + 1
            out.append(edit + gone[i])
        return "".join(out)

    # A target has an even number of turns, or begins with a system turn that stays.
    ends = [(table[0][k], "", 0, k) for k in range(width) if (n + k - low) % 2 == 0]
    for i in (i for i, role in enumerate(roles) if role == "s" and DELETE * i <= bound):
        before = "".join(gone[j] + "D" for j in range(i)) + gone[i] + "K"
        ends += [(DELETE * i + extra[i] + table[i + 1][k], before, i + 1, k) for k in range(width) if (r := n - i - 1 + k - low) > 0 and r % 2 == 0]
    cost = min(end[0] for end in ends)
    return cost + DELETE * forced, min(before + edits(i, k) for c, before, i, k in ends if c == cost)


def find_faults(turns: list[tuple[str, str]]) -> str:
    """For each (role, text) its first fault: b for blank, d for a repeated turn, t for a cut-off text; else a dot."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(_WHITE_SPACE)
        faults.append("b" if not text else "d" if turn in seen else "." if text[-1] in ".!?" else "t")
        seen.add(turn)
    return "".join(faults)


def repaired_turns(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of ``audit``."""
    out, rest, after = [], iter(turns), "u"
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        out.append((role if edit == "K" else NAMES[after], text))
        after = "a" if out[-1][0][0] == "u" else "u"
    return out


def _describe(numbers: list[int | None], turns: list[tuple[str, str]], find: Callable[[str, str], tuple[int, str]]) -> tuple[tuple[int, ...], str, list[tuple[str, str]]]:
    faults = find_faults(turns)
    roles = "".join(role[:1] or " " for role, _ in turns)
    cost, audit = find(roles, faults.replace("b", "x").replace("d", "x"))
    known = {n for n in numbers if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
    return (gaps, *map(faults.count, "bdt"), illegal, cost), audit, repaired_turns(turns, audit)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    remembered = lru_cache(50_000)(cheapest_edits)

    def batch(found: list) -> pa.RecordBatch:
        ids = [f[0] for f in found]
        facts = [_describe(numbers, turns, remembered if len(turns) < 50 else cheapest_edits) for _, numbers, turns in found]
        columns = {"conv_id": pa.array(ids, pa.int64())}
        columns |= {name: pa.array([f[0][i] for f in facts], pa.int64()) for i, name in enumerate(_COUNTS)}
        turns = [[{"role": role, "text": text} for role, text in f[2]] for f in facts]
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.record_batch({**columns, "audit": pa.array([f[1] for f in facts], pa.string()), "repaired": pa.array(turns, kind)})

    found: list[tuple[int, list, list]] = []
    for rows in batches:
        for conversation, number, role, text, present in zip(*(column.to_pylist() for column in rows.columns)):
            if not found or found[-1][0] != conversation:
                found.append((conversation, [], []))
            if present:
                found[-1][1].append(number)
                found[-1][2].append((role or "", text or ""))
        if len(found) > 1:
            yield batch(found[:-1])
            found = found[-1:]  # it may go on in the next batch
    if found:
        yield batch(found)


def repair_conversations(turns: DataFrame, present: Column | None = None) -> DataFrame:
    """Find the faults of every conversation in ``turns`` (conv_id, turn, role, text; other columns are ignored) and repair it.

    Turns are taken by number, null first, and by role and text where numbers
    repeat; a null role or text counts as empty.  A row for which ``present`` is
    not true only says that its conversation exists.  Returns per conv_id:

    - gaps: numbers missing between the least and the greatest one;
    - blank, duplicate, truncated: turns whose first fault is a text without any
      mark, a role and text seen before, a text that no ``.``, ``!`` or ``?`` ends;
    - illegal: neighbouring turns that do not go from system or assistant to user or from user to assistant;
    - cost, audit: the cheapest edits (see ``cheapest_edits``); blank and repeated turns are always deleted;
    - repaired: the turns after these edits; inserted ones have an empty text.

    A conversation without turns has zeros and is empty.  One task holds the
    turns of one conversation at a time, since each edit depends on all turns.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", (F.lit(True) if present is None else present).alias("present"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    counts = ", ".join(f"{name} bigint" for name in _COUNTS)
    return rows.mapInArrow(_repair, f"conv_id bigint, {counts}, audit string, repaired array<struct<role string, text string>>")
