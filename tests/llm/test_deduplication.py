"""Copies, near copies and shared passages, against brute-force versions on made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.llm.exact_dedup import exact_duplicates
from cartwheel.llm.ngram_join import _may_link, similar_documents
from cartwheel.llm.passage_dedup import LEAST_WORDS, remove_repeated_passages

SCHEMA = "doc_id bigint, text string, digest string, node int"  # the last two clash with internal names


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts():
    """Made-up texts: long ones, edited copies, exact copies in another case, short, empty and missing ones."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdeéß", k=draw.randint(1, 6)))
    texts = [None, "", "  \n", "one", "ONE", "two words", "Ärger", "ärger"]
    for _ in range(12):
        base = [word() for _ in range(draw.choice([5, 40, 120]))]
        for copy in range(draw.choice([1, 2, 9])):
            edited = list(base)
            for _ in range(copy % 4):
                edited[draw.randrange(len(edited))] = word()
            texts.append(" ".join(edited) if copy % 3 else " ".join(edited).upper())
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in _texts()], SCHEMA)


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, text in _texts():
        groups[_lower(text)].append(i)
    wanted = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert set(map(tuple, exact_duplicates(docs).collect())) == wanted


def test_similar_documents_match_all_pairs(docs):
    sets = {}
    for i, text in _texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[i] = {tuple(words[j : j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:  # spread the smallest id over all links
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    assert {tuple(r) for r in similar_documents(docs).collect()} == {(i, len(x), root[i]) for i, x in sets.items()}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_sketches_of_very_different_sizes_do_not_rule_out_a_link(spark):
    """Made-up sketches: the four parts of the first add up to the second."""
    bits = (1 << 40) - 1
    nodes = spark.createDataFrame([(1, 1, 40, [0, 0, 0, bits]), (2, 2, 40, [bits])], "node long, doc_id long, n_grams long, parity array<long>")
    assert _may_link(spark.createDataFrame([(1, 2), (2, 1)], "a long, b long"), nodes, 40).count() == 2


def test_shared_passage_stays_once_and_clean_texts_stay_whole(spark):
    passage = " ".join(f"Sentence {i} of the shared passage has a few words." for i in range(8))
    rows = [
        (1, f"First text.\n{passage}\nIts end.", "a"),
        (2, f"Another one.\n{passage}\nBye.", "b"),
        (3, "A short common line.\nOwn text.", "c"),
        (4, "A short common line.\nMore.", "d"),
        (5, passage, "e"),
        (6, None, None),
        (7, "", None),
    ]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, row string").withColumn("removed_chars", F.lit("old")).withColumn("a.b", F.lit(1))).collect()}
    assert {i: r.text for i, r in found.items()} == {1: rows[0][1], 2: "Another one.\nBye.", 3: rows[2][1], 4: rows[3][1], 5: "", 6: None, 7: ""}
    assert found[2].removed_chars == len(passage) + 1 and found[2].row == "b"


def test_a_text_travels_once(spark, capsys):
    table = spark.createDataFrame([(1, "a text"), (2, "another")], "doc_id long, text string")
    remove_repeated_passages(table).explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if re.search(r"struct\(.*\) AS doc#", line)]
    assert moved and not any(re.search(r"AS doc#\d+, text#", line) for line in moved)


def test_passages_inside_paragraphs_go_from_their_first_to_their_last_word(spark):
    """Made-up texts that share runs of words around the least length, against a comparison of all runs."""
    draw = random.Random(5)
    words = lambda n: ["".join(draw.choices("abcdeéß", k=7)) + draw.choice(["", "", "", ".", ","]) for _ in range(n)]
    shared = [words(n) for n in (29, 30, 31, 50, 50, 75)]
    texts = [[w for p in draw.sample(shared, 3) for w in words(draw.randint(1, 20)) + p] + words(draw.randint(0, 9)) for _ in range(40)]
    texts += [["ha"] * 100, shared[3] * 3, shared[4] + ["ha"] * 40]
    seen, wanted = {}, {}
    for i, text in enumerate(texts):
        cut = set()
        for at in range(len(text) - LEAST_WORDS + 1):
            first = seen.setdefault(tuple(text[at : at + LEAST_WORDS]), (i, at))
            if first[0] < i or first[1] + LEAST_WORDS <= at:
                cut.update(range(at, at + LEAST_WORDS))
        wanted[i] = [w for at, w in enumerate(text) if at not in cut]
    rows = [(i, draw.choice([" ", "\n"]).join(text)) for i, text in enumerate(texts)]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert {i: r.text.split() for i, r in found.items()} == wanted
    assert all(r.removed_chars == len(rows[i][1]) - len(r.text) for i, r in found.items())


@pytest.mark.parametrize("operator", [exact_duplicates, similar_documents, remove_repeated_passages])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0
