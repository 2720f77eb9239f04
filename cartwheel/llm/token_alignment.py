"""Aligns the tokens that two tokenizers give to the same texts.

Both libraries tell which part of the text each token covers.  These spans are
the coarse cuts; where several tokens share a character, the bytes that they
decode to place the cuts inside it.  Neither tokenizer joins a word to the space
after it, so every distinct word is aligned once and its result kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartwheel.plans.workspace import work_dir

#: Linked id pairs whose counts every task has at hand; the counts of all others come by a join.
FREQUENT_LINKS = 1 << 20
#: Characters of text that are looked at together, that one call encodes, and of words that a task keeps.
CHUNK, CALL, KEPT = 1 << 20, 1 << 13, 2 << 20
#: Texts that a task reads together, and stored parts, each of about CHUNK characters.
TEXTS_AT_ONCE, PARTS_AT_ONCE = 1000, 4

_WORD_END = re.compile(r"(?<=\S)(?= \s*\S)")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
#: One row holds many texts: what is known of each, its words, and the links of every distinct word.
_PART = "doc_id array<bigint>, " + ", ".join(f"{c} array<bigint>" for c in _COUNTS) + (
    ", groups_sha256 array<string>, words array<int>, n_words array<int>, links array<bigint>, n_word_links array<int>"
)
_RESULT = "doc_id bigint, " + ", ".join(f"{c} bigint" for c in (*_COUNTS, "n_best", "count_sum")) + ", groups_sha256 string, rare array<bigint>"


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary."""
    # Bytes stand as printable characters: themselves, or the next free ones from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    byte_of = {chr(b) if b in printable else chr(next(others)): b for b in range(256)}
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(byte_of[c] for c in token) for token in tokens]


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece: a mark stands for a space, and byte pieces for their byte."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]


def token_ends(starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes, from the spans that a library gives and the lengths of the decoded tokens.

    A span's end is taken as it is unless the span is empty or the next token
    covers some of the same character; decoded lengths then lead on from the
    last certain end.
    """
    certain = ends > starts
    certain[:-1] &= starts[1:] >= ends[:-1]
    after = np.cumsum(lengths)
    last = np.maximum.accumulate(np.where(certain, np.arange(len(ends)), -1))
    return np.where(certain, ends, after + np.where(last >= 0, ends[last] - after[last], 0))


def _spans(offsets: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    flat = np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets))
    return flat[::2], flat[1::2]


class Aligner:
    """Aligned words, numbered in the order in which they were first seen."""

    def __init__(self, tokenizer: str, pieces: bytes):
        self.first = Tokenizer.from_str(tokenizer)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=pieces)
        self.tokens = byte_level_tokens(self.first), piece_tokens(self.second)
        self.lengths = tuple(np.array(list(map(len, tokens))) for tokens in self.tokens)
        names = list(map(str, range(max(map(len, self.tokens)))))
        # Every id followed by what can stand after it in the text of a word's groups.
        self.names = {mark: np.array([name + mark for name in names], object) for mark in ",|;"}
        self.numbers: dict[str, int] = {}
        self.size = 0
        self.facts = np.empty((0, len(_COUNTS) + 1), np.int64)  # the counts, then whether the bytes differ from the text
        self.links, self.ends = np.empty(0, np.int64), np.zeros(1, np.int64)
        self.groups: list[str] = []
        self.uses = np.empty(0, np.int64)

    def forget(self) -> None:
        """Keep the words that were used most often, in half the room."""
        words, order = list(self.numbers), np.argsort(-self.uses, kind="stable")
        sizes = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))[order])
        kept = np.sort(order[: np.searchsorted(sizes, KEPT // 2, "right")])
        self.links = self.links[_slices(self.ends[kept], self.facts[kept, 3])]
        self.facts, self.uses = self.facts[kept], self.uses[kept]
        self.ends = np.append(0, np.cumsum(self.facts[:, 3]))
        self.groups = [self.groups[i] for i in kept]
        self.numbers = {words[i]: number for number, i in enumerate(kept)}
        self.size = sum(map(len, self.numbers))

    def _written(self, a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The groups of every word as text; the stops count the tokens up to each group's end, the bounds the groups up to each word's."""
        out = np.empty(len(a) + len(b), object)
        for ids, stops, others, mark in ((a, a_stops, np.append(0, b_stops[:-1]), "|"), (b, b_stops, a_stops, ";")):
            names = self.names[","][ids]
            names[stops - 1] = self.names[mark][ids[stops - 1]]
            out[np.arange(len(ids)) + np.repeat(others, np.diff(stops, prepend=0))] = names
        text, ends = out.tolist(), (a_stops + b_stops)[bounds - 1].tolist()
        return ["".join(text[i:j])[:-1] for i, j in zip([0, *ends], ends)]

    def _align(self, words: list[str], first, second: dict) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
        """Facts, links and groups of words that were encoded as one text."""
        data, ids = "".join(words).encode(), (first.ids, second["ids"])
        if any(b"".join(map(tokens.__getitem__, i)) != data for tokens, i in zip(self.tokens, ids)):
            if len(words) > 1:
                for word in words:
                    yield from self._aligned([[word]])
            else:
                yield np.array([[0] * len(_COUNTS) + [1]]), np.empty(0, np.int64), [""]
            return
        a, b = (np.array(i, np.int64) for i in ids)
        characters = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
        starts, ends = _spans(first.offsets)
        a_ends = np.zeros(len(data) + 1, bool)
        a_ends[token_ends(characters[starts], characters[ends], self.lengths[0][a])] = True
        starts, ends = _spans(second["offsets"])
        b_ends = np.zeros(len(data) + 1, bool)
        b_ends[token_ends(starts + 1, ends + 1, self.lengths[1][b])] = True  # that text lacks the first space
        # Between two neighbouring ends, of either tokenizer, lies what one pair of tokens shares.
        passed = [np.cumsum(x) for x in (a_ends, b_ends, a_ends & b_ends, a_ends | b_ends)]
        ends = np.flatnonzero(a_ends | b_ends) - 1
        links = a[passed[0][ends]] << 32 | b[passed[1][ends]]
        word_ends = np.cumsum([len(w) for w in words] if len(characters) > len(data) else [len(w.encode()) for w in words])
        facts = np.zeros((len(words), len(_COUNTS) + 1), np.int64)
        for i, count in enumerate(passed):
            facts[:, i] = np.diff(count[word_ends], prepend=0)
        groups = np.flatnonzero(a_ends & b_ends)
        yield facts, links, self._written(a, b, passed[0][groups], passed[1][groups], np.cumsum(facts[:, 2]))

    def _aligned(self, calls: list[list[str]]) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
        for words in calls:
            text = "".join(words)
            second = self.second.encode(text[1:].encode(), return_type="offset_mapping")
            yield from self._align(words, self.first.encode(text, add_special_tokens=False), second)

    def learn(self, words: set[str]) -> None:
        """Align the words that are not at hand."""
        if self.size > KEPT:
            self.forget()
        calls, alone, size = [[]], [], 0
        for word in words - self.numbers.keys():
            if word[-1].isspace() or "▁" in word:
                alone.append([word])  # what follows it would change its tokens, or its bytes get lost
                continue
            calls[-1].append(word)
            size += len(word)
            if size > CALL:
                calls.append([])
                size = 0
        calls = [c for c in calls + alone if c]
        new = [word for call in calls for word in call]
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        self.size += sum(map(len, new))
        if calls:
            facts, links, groups = zip(*self._aligned(calls))
            self.facts = np.concatenate([self.facts, *facts])
            self.links = np.concatenate([self.links, *links])
            self.ends = np.append(0, np.cumsum(self.facts[:, 3]))
            self.groups.extend(chain.from_iterable(groups))
            self.uses = np.append(self.uses, np.zeros(len(new), np.int64))

    def words_of(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of the words of each text; none where there are no tokens."""
        split = [_WORD_END.split(" " + text) if text else [] for text in texts]
        self.learn(set().union(*split))
        numbers = [np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)) for words in split]
        self.uses += np.bincount(_joined(numbers), minlength=len(self.uses))
        return [n[:0] if self.facts[n, -1].any() else n for n in numbers]


def _joined(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.empty(0, np.int64)


def _slices(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of slices that begin at ``first``, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)


def _align_texts(shared):
    def part(aligner: Aligner, doc_ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        words = aligner.words_of(texts)
        flat, sizes = _joined(words), np.array(list(map(len, words)))
        used = np.bincount(flat, minlength=len(aligner.facts)) > 0
        distinct = np.flatnonzero(used)
        facts = np.zeros((len(words), len(_COUNTS)), np.int64)
        np.add.at(facts, np.repeat(np.arange(len(words)), sizes), aligner.facts[flat, :-1])
        groups = (";".join(map(aligner.groups.__getitem__, w.tolist())) for w in words)
        links = aligner.facts[distinct, 3]
        columns = {
            "doc_id": doc_ids,
            **{name: pa.array(facts[:, i]) for i, name in enumerate(_COUNTS)},
            "groups_sha256": pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups], pa.string()),
            "words": pa.array((np.cumsum(used) - 1)[flat].astype(np.int32)),
            "n_words": pa.array(sizes.astype(np.int32)),
            "links": pa.array(aligner.links[_slices(aligner.ends[distinct], links)]),
            "n_word_links": pa.array(links.astype(np.int32)),
        }
        return pa.record_batch({name: pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for name, c in columns.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < len(texts):
                stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CHUNK, "right")))
                yield part(aligner, batch.column("doc_id").slice(start, stop - start), texts.slice(start, stop - start).to_pylist())
                start = stop

    return run


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            words, links, sizes = (batch.column(c)[row].values.to_numpy() for c in ("words", "links", "n_word_links"))
            times = np.repeat(np.bincount(words, minlength=len(sizes)), sizes)
            pairs, place = np.unique(links, return_inverse=True)
            counts = np.zeros(len(pairs), np.int64)
            np.add.at(counts, place, times)
            yield pa.record_batch({"pair": pa.array(pairs), "n": pa.array(counts)})


def _look_up(known):
    """Add to every text what the counts of its links say; links without a known count are listed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = known.value
        for batch in batches:
            for row in range(len(batch)):
                values = {name: batch.column(name)[row].values for name in batch.schema.names}
                words, sizes, links, per_word = (values.pop(c).to_numpy() for c in ("words", "n_words", "links", "n_word_links"))
                at = np.minimum(np.searchsorted(pairs, links), max(len(pairs) - 1, 0))
                hit = pairs[at] == links if len(pairs) else np.zeros(len(links), bool)
                owner, text = np.repeat(np.arange(len(per_word)), per_word), np.repeat(np.arange(len(sizes)), sizes)
                for name, facts in (("n_best", best), ("count_sum", counts)):
                    of_word, of_text = np.zeros(len(per_word), np.int64), np.zeros(len(sizes), np.int64)
                    np.add.at(of_word, owner[hit], facts[at[hit]])
                    np.add.at(of_text, text, of_word[words])
                    values[name] = pa.array(of_text)
                missing = np.bincount(owner[~hit], minlength=len(per_word))
                rare = links[~hit][_slices((np.cumsum(missing) - missing)[words], missing[words])]
                per_text = np.zeros(len(sizes), np.int64)
                np.add.at(per_text, text, missing[words])
                values["rare"] = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_text)), pa.int32()), pa.array(rare))
                yield pa.record_batch({field.split()[0]: values[field.split()[0]] for field in _RESULT.split(", ")})

    return run


@contextmanager
def _small_batches(spark: SparkSession, rows: int = PARTS_AT_ONCE) -> Iterator[None]:
    """Hand Python a few rows at a time, as each row of the stored parts holds megabytes."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def align_tokens(docs: DataFrame, tokenizer_path: str, pieces_path: str, frequent: int = FREQUENT_LINKS) -> DataFrame:
    """Align the tokens of every whole text of ``docs`` (doc_id, text; other columns are ignored).

    ``tokenizer_path`` is a byte-level vocabulary of the tokenizers library (A),
    which encodes a space and the text; ``pieces_path`` a sentencepiece model
    (B), which adds that space itself.  Returns per row doc_id; n_a and n_b
    tokens; n_groups, parts of the text at whose ends both have a token's end;
    n_links, pairs of tokens that share bytes; n_best, links whose id pair is
    the commonest of its B id in all texts; count_sum, over the links, of how
    many links in all texts hold the same id pair; and groups_sha256, the digest
    of the token ids of all groups.

    Texts that are null, empty, or changed by a tokenizer have no tokens: zeros
    and an empty digest.  Each row counts, repeated ones too.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as vocabulary, open(pieces_path, "rb") as model:
        shared = spark.sparkContext.broadcast((vocabulary.read(), model.read()))
    folder = work_dir(spark, "token-alignment")
    aligned = docs.select("doc_id", "text").mapInArrow(_align_texts(shared), _PART)
    with _small_batches(spark, TEXTS_AT_ONCE):
        aligned.write.parquet(f"{folder}/aligned", compression="zstd")
    aligned = spark.read.schema(aligned.schema).parquet(f"{folder}/aligned")
    counted = aligned.select("words", "links", "n_word_links").mapInArrow(_count_links, "pair bigint, n bigint")
    with _small_batches(spark):
        counted.groupBy("pair").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/links")
    level = F.floor(4 * F.log2("n"))
    links = spark.read.parquet(f"{folder}/links").withColumns({"piece": F.col("pair") % (1 << 32), "level": level})
    # One row per id of the second vocabulary, so small whatever the texts.
    top = links.groupBy("piece").agg(F.max("n").alias("top"))
    rated = links.join(F.broadcast(top), "piece").select("pair", "n", F.expr("CAST(n = top AS BIGINT)").alias("best"), "level")
    sizes = links.groupBy("level").count().orderBy(F.desc("level")).collect()
    held = np.cumsum([row["count"] for row in sizes])
    kept = int(np.searchsorted(held, frequent, "right"))
    lowest = sizes[kept - 1].level if kept else 1 << 10
    table = rated.where(F.col("level") >= lowest).orderBy("pair").select("pair", "n", "best").toArrow()
    known = spark.sparkContext.broadcast(tuple(column.to_numpy() for column in table.columns))
    with _small_batches(spark):
        found = aligned.mapInArrow(_look_up(known), _RESULT).withColumn("row", F.monotonically_increasing_id())
        found.write.parquet(f"{folder}/texts")
    known.destroy()
    found = spark.read.parquet(f"{folder}/texts")
    if kept == len(sizes):
        return found.drop("row", "rare")
    # Rare pairs have few links each, so no key of this join is hot.
    rare = found.select("row", F.explode("rare").alias("pair")).join(rated.where(F.col("level") < lowest), "pair")
    rare = rare.groupBy("row").agg(F.sum("n").alias("rare_sum"), F.sum("best").alias("rare_best"))
    add = lambda name, more: F.expr(f"{name} + coalesce({more}, 0)").alias(name)
    columns = [add("n_best", "rare_best") if c == "n_best" else add("count_sum", "rare_sum") if c == "count_sum" else F.col(c) for c in found.columns]
    return found.join(rare, "row", "left").select(columns).drop("row", "rare")
