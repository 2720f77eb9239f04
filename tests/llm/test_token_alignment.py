"""Token alignment against a plain version that compares all byte ranges, on made-up texts with odd characters."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cartwheel.llm import token_alignment
from cartwheel.llm.token_alignment import Aligner, align_tokens, byte_level_tokens, piece_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "   ", "The end.", "The end.", "The end.  ", "  two  spaces\n \n and lines\r\nhere \r", "marked ▁ text", "日本𠮷é 👍🏽 テスト",
    "<s> </s><unk> <0x0A> <|endoftext|>", "a\x00b \x1c c\x85d　e\xa0 f", "ﬁ ́e ﻿​", "it's we'll  's", "x" * 3000, "if (a) {\r\n  b();\r\n}", "naïve Ελλάδα 12345 " * 50,
]


def plain(texts):
    """The result for every text, from the definition."""
    first = Tokenizer.from_file(PATHS[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a_bytes, b_bytes = byte_level_tokens(first), piece_tokens(second)
    found, counts = [], Counter()
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        data = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes[i] for i in a) != data or b"".join(b_bytes[i] for i in b) != data:
            found.append(([], [], [], []))
            continue
        ranges = []
        for ids, tokens in ((a, a_bytes), (b, b_bytes)):
            at, spans = 0, []
            for i in ids:
                spans.append((at, at + len(tokens[i]), i))
                at += len(tokens[i])
            ranges.append(spans)
        links = [(i, j) for s, e, i in ranges[0] for t, f, j in ranges[1] if s < f and t < e]
        counts.update(links)
        groups, start = [], 0
        for end in sorted({e for _, e, _ in ranges[0]} & {e for _, e, _ in ranges[1]}):
            groups.append("|".join(",".join(str(i) for s, e, i in spans if start <= s and e <= end) for spans in ranges))
            start = end
        found.append((a, b, groups, links))
    top = Counter()
    for (_, j), n in counts.items():
        top[j] = max(top[j], n)
    for a, b, groups, links in found:
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield len(a), len(b), len(groups), len(links), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links), digest


@pytest.mark.parametrize("frequent", [0, 40, 1 << 20])
def test_alignment_equals_the_plain_version(spark, frequent):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *PATHS, frequent=frequent).collect()}
    assert [found[i] for i in range(len(TEXTS))] == list(plain(TEXTS))


def test_no_texts(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0
    rows = align_tokens(spark.createDataFrame([(1, None), (1, None)], "doc_id long, text string"), *PATHS).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2


def test_common_words_stay_when_others_are_forgotten(monkeypatch):
    monkeypatch.setattr(token_alignment, "KEPT", 60)
    with open(PATHS[0], encoding="utf-8") as vocabulary, open(PATHS[1], "rb") as model:
        aligner = Aligner(vocabulary.read(), model.read())
    groups = lambda text: [aligner.groups[i] for i in aligner.words_of([text])[0]]
    first = groups("often often often " + " ".join(f"rare{i}" for i in range(20)))
    aligner.forget()
    assert " often" in aligner.numbers and aligner.size <= 30
    again = groups("rare19 often rare0 often")
    assert again == [first[22], first[0], first[3], first[0]]
