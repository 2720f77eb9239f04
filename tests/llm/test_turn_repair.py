"""Repair of conversations against a search of all edits; the turns are made up for the test."""

import heapq
import random
import re

from pyspark.sql import functions as F

from cartwheel.llm.turn_repair import cheapest_edits, repair_conversations


def search(roles, faults):
    """The cheapest edits, least initials first, by trying edits in the order of their cost."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, made = heapq.heappop(queue)
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", made):
            return cost, audit
        state = (i, made[-1:])
        if state in done:
            continue
        done.add(state)
        steps = [(2, "I", 0, c) for c in "ua"]
        if i < len(roles):
            steps.append((3, "D", 1, ""))
            if faults[i] != "x":
                steps += [((faults[i] == "t"), "K", 1, roles[i]), *((2 + (faults[i] == "t"), "R", 1, c) for c in "ua")]
        for price, edit, used, role in steps:
            if re.fullmatch("s?(ua)*u?", made[-1:].replace("a", "ua") + role) and not (made and role == "s"):
                heapq.heappush(queue, (cost + price, audit + edit, i + used, made + role))


def test_edits_equal_a_search_of_all():
    draw = random.Random(3)
    for _ in range(3000):
        n = draw.randrange(9)
        roles, faults = "".join(draw.choices("sua ", (2, 5, 5, 1), k=n)), "".join(draw.choices(".tx", (6, 2, 2), k=n))
        assert cheapest_edits(roles, faults) == search(roles, faults), (roles, faults)


def test_long_conversation():
    roles = "s" + "ua" * 150 + "u" + "ua" * 50 + "aa" + "ua" * 20
    cost, audit = cheapest_edits(roles, "." * len(roles))
    assert (cost, audit.count("I"), audit.count("R")) == (4, 1, 1)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi there"), (1, 2, "user", "Hi there"), (1, 5, "assistant", "Hello! \n"), (1, 6, "user", " \t"),
        (2, None, None, None), (2, None, "user", "Why?"), (3, 4, "user", "x."), (4, 7, "assistant", "No."), (4, 7, "assistant", "No."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("cost", F.lit("x"))
    found = {r.conv_id: r for r in repair_conversations(turns, F.col("conv_id") != 3).collect()}
    assert tuple(found[1])[1:8] == (2, 1, 1, 1, 1, 7, "KKDKD")
    assert [tuple(t) for t in found[1].repaired] == [("system", "Be kind."), ("user", "Hi there"), ("assistant", "Hello! \n")]
    assert tuple(found[2])[1:8] == (0, 1, 0, 0, 1, 5, "DKI") and tuple(found[2].repaired[1]) == ("assistant", "")
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert tuple(found[4])[1:8] == (0, 0, 1, 0, 1, 5, "IKD")
    assert repair_conversations(turns.limit(0)).count() == 0
