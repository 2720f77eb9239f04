"""Encoding and packing against the tokenizers library, on made-up texts with odd characters."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwheel.llm.bpe import frequent_words, token_digests
from cartwheel.llm.lexicon import Lexicon, compile_lexicon
from cartwheel.llm.packing import choose_cuts, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", "  ", "aaaa aaaaaaa", "It's THE we'll don't x'S", "a<|endoftext|>b <|ENDOFTEXT|>", "ΑΣ ΣΑΣ İstanbul", "é \x1cb \x1f c\x1d",
    "日本語 テスト १२३ 12ab34", "a b　c\x85d", "😀👍🏽 x", "...!!!??? &&&the%%%", "x" * 3000, "The end. " * 900, "The end. " * 900,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def encoded():
    library = Tokenizer.from_file(PATH)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    return ids, [library.decode(i, skip_special_tokens=False) for i in ids]


def test_digests_equal_the_library(docs, encoded):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = {(i, len(ids), digest(" ".join(map(str, ids))), digest(text)) for i, (ids, text) in enumerate(zip(*encoded))}
    assert {tuple(r) for r in token_digests(docs, PATH).collect()} == wanted


def test_the_most_frequent_words_are_chosen(spark):
    words = [f"w{i}" for i in range(40) for _ in range(2**(i // 10))] + ["x" * 100] * 9
    table = spark.createDataFrame([(" ".join(words[i::7]),) for i in range(7)], "text string")
    for most, first in ((1000, 10), (30, 10), (29, 20), (10, 30), (9, 40)):
        assert frequent_words(table, most) == [f"w{i}" for i in range(first, 40)]


def test_packing_keeps_every_token_once(docs, encoded):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, PATH, size=256).collect():
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in enumerate(encoded[0]):
        assert [x for _, part in sorted(pieces[i]) for x in part] == [*ids, 1]
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_cuts_cost_as_little_as_the_best_of_all():
    draw = np.random.default_rng(1)
    for _ in range(30):
        places = np.unique(np.append(0, np.cumsum(draw.integers(1, 9, 25))))
        penalties = draw.integers(0, 4, len(places))
        pad = lambda n: 0 if n & (n - 1) == 0 else 20 - n
        cost = [0] + [10**9] * (len(places) - 1)
        for i in range(1, len(places)):
            cost[i] = min(cost[j] + pad(int(places[i] - places[j])) for j in range(i) if places[i] - places[j] <= 20) + penalties[i]
        cuts = choose_cuts(places, penalties, 20)
        spent = sum(pad(int(b - a)) for a, b in zip(cuts, cuts[1:])) + penalties[np.isin(places, cuts[1:])].sum()
        assert spent == cost[-1]


def test_lexicon_finds_its_words_only():
    words = sorted({f"{a}{b}ing".encode() for a in "abc" for b in "xyz"} | {b"a", b"ax"})
    lexicon = Lexicon(compile_lexicon((w, [i, i + 1]) for i, w in enumerate(words)))
    assert lexicon.numbers([*words, b"", b"axi", b"axings", b"zz"]).tolist() == [*range(len(words)), -1, -1, -1, -1]
    assert len(lexicon.last) < 12  # endings are shared


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_digests(empty, PATH).count() == pack_documents(empty, PATH).count() == 0
