"""Personal data: fixed patterns against plain regular expressions, and lines the field has not seen.

All names, addresses and numbers are made up for the test.
"""

import hashlib
import random
import re

import pytest

from cartwheel.llm.labelled_lines import LINES
from cartwheel.llm.personal_data import KINDS, decode, find_personal_data, find_spans, labelled, pattern_spans, train


def plain(text):
    """The fixed patterns as one would write them first."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])

    def luhn(number):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    tests = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    )
    return [(kind, *m.span()) for kind, (pattern, holds) in enumerate(tests) for m in re.finditer(pattern, text) if holds(m)]


def test_patterns_equal_plain_expressions():
    draw = random.Random(8)
    parts = ["@", ".", "-", " ", "+", "(", "a", "é", "x.y", "1", "25", "255", "0300", "4111111111111111", "+1 555", "a@b.c", "٣", "\n"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 12)))
        assert pattern_spans(text) == plain(text), text


def test_long_runs_take_little_time():
    for text in ("1" * 300_000, "1." * 200_000, "a" * 300_000 + "@", "a@" * 100_000, "+" * 300_000, "0" * 9000 + ".0.0.0"):
        assert len(pattern_spans(text)) < 60_000


@pytest.fixture(scope="module")
def field():
    return train()


def test_lines_not_seen_in_training(field):
    lines = [
        "ring her at [phone 0172 5550199] or so", "Our desk: [phone (617) 555-0111].", "[phone +1 (503) 555-0123] [card 4012888888881881] the of",
        "in [card 5555555555554444] [card 4111111111111111] and", "Mail [email mia@office] soon.", "It holds 24 rooms and 3 halls.", "since 2019-11-05 at 7:30",
        "Version 2.0.1, licence CC BY 4.0.", "order 9807915762804490 left", "@mia wrote 12 lines", "[phone +1 (215) 555-0142] [ip 198.51.100.77] ou la",
    ]
    found = wanted = both = 0
    for line in lines:
        text, marks = labelled(line)
        spans = find_spans([text], *field)[0][1]
        found, wanted, both = found + len(spans), wanted + len(marks), both + len(set(spans) & set(marks))
    assert both >= 0.8 * wanted and both >= 0.9 * found
    assert len(LINES) > 100


def test_lines_are_decoded_alike_alone_and_together(field):
    shapes = [[5, 40, 3], [30], [], [27, 33, 61, 8, 9, 12] * 9]
    together = decode(shapes, *field)
    assert [x.tolist() for x in together] == [decode([s], *field)[0].tolist() for s in shapes]


def test_table(spark):
    rows = [(1, None, 1), (2, "", 1), (3, "é a.b@c.de 10.0.0.1", 1), (3, "é a.b@c.de 10.0.0.1", 1), (4, "word " * 50_000 + "ring 0172 5550199", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = {r.doc_id: tuple(r)[1:] for r in find_personal_data(docs).collect()}
    written = "email:2:10,ip:11:19"
    assert found[1] == found[2] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert found[3] == (1, 1, 0, 0, hashlib.sha256(written.encode()).hexdigest(), written)
    assert found[4][:4] == (0, 0, 0, 0) and found[4][5] in ("", f"{KINDS[3]}:250005:250017")
    assert find_personal_data(docs).count() == 5 and find_personal_data(docs.limit(0)).count() == 0
