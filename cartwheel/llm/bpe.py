"""Byte-pair encoding of whole corpora with a public word-level vocabulary.

Texts are split at white space, and every distinct word is encoded once per
batch: frequent words come from a memory-mapped lexicon, all others are merged
exactly, thousands at a time in NumPy.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.lexicon import Lexicon, compile_lexicon
from cartwheel.plans.workspace import filesystem_of, work_dir

#: Most words in the lexicon, their greatest length in characters, and encoded words that a task keeps at hand.
LEXICON_WORDS, LEXICON_LENGTH, KEPT_WORDS = 100_000, 64, 600_000
#: Characters of text that are encoded together.
CHUNK = 4 << 20

_SPECIAL = ("<|startoftext|>", "<|endoftext|>")
_NOT_SPACE = "\x1c\x1d\x1e\x1f"  # Python splits words at these, the vocabulary does not
_ABSENT = np.int64(1 << 40)


def vocabulary(path: str) -> dict:
    """The arrays that encoding needs, from the JSON file of a word-level BPE vocabulary."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    ids, merges = dict(model["model"]["vocab"]), model["model"]["merges"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
    tokens = [""] * (max([*ids.values(), *(t["id"] for t in model["added_tokens"])]) + 1)
    for token, number in [*ids.items(), *((t["content"], t["id"]) for t in model["added_tokens"])]:
        tokens[number] = token
    # Bytes stand as printable characters: themselves, or the next free ones from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    letters = [chr(b) if b in printable else chr(next(others)) for b in range(256)]
    keys = np.array([ids[a] << 16 | ids[b] for a, b in merges], np.int64)
    order = np.argsort(keys, kind="stable")
    table = {
        "tokens": tokens,
        "inner": np.array([ids[c] for c in letters], np.int64),
        "final": np.array([ids[c + "</w>"] for c in letters], np.int64),
        "pairs": keys[order],
        "ranks": order,
        "merged": np.array([ids[a + b] for a, b in merges], np.int64),
    }
    # Ranks of two neighbouring bytes, inside a word and at its end.
    seconds = np.stack([table["inner"], table["final"]])
    table["byte_ranks"] = _pair_ranks(table["inner"][None, :, None], seconds[:, None, :], table)
    return table


def _pair_ranks(left: np.ndarray, right: np.ndarray, table: dict) -> np.ndarray:
    """The rank at which two neighbouring tokens merge."""
    key = left << 16 | right
    place = np.minimum(np.searchsorted(table["pairs"], key), len(table["pairs"]) - 1)
    return np.where(table["pairs"][place] == key, table["ranks"][place], _ABSENT)


def merge_words(words: list[bytes], table: dict) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of non-empty words, merged in the order of the vocabulary's ranks; and the count of each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8)
    if not len(data):
        return np.empty(0, np.int64), np.zeros(len(words), np.int64)
    ids, word = table["inner"][data], np.repeat(np.arange(len(words)), lengths)
    last = np.cumsum(lengths) - 1
    ids[last] = table["final"][data[last]]
    closing = np.zeros(len(data), np.int64)
    closing[last] = 1
    rank = table["byte_ranks"][closing[1:], data[:-1], data[1:]]
    rank[last[:-1]] = _ABSENT  # no pair spans two words
    rank = np.append(rank, _ABSENT)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(ids):
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
        ready = least == _ABSENT
        done.append((ids[ready], word[ready]))
        at = np.flatnonzero((rank == least) & ~ready)
        # Of overlapping pairs, as in "aaa", every second one merges.
        turn = np.arange(len(at))
        run = np.append(True, np.diff(at) > 1)[: len(at)]
        at = at[(turn - np.maximum.accumulate(np.where(run, turn, 0))) % 2 == 0]
        ids[at] = table["merged"][rank[at]]
        fresh = np.zeros(len(ids), bool)
        fresh[at] = True
        keep = ~ready
        keep[at + 1] = False
        ids, word, rank, fresh = ids[keep], word[keep], rank[keep], fresh[keep]
        # Only pairs with a merged token are new.
        new = np.flatnonzero(fresh | np.append(fresh[1:], False))
        after = np.minimum(new + 1, len(ids) - 1)
        rank[new] = np.where((word[new] == word[after]) & (after > new), _pair_ranks(ids[new], ids[after], table), _ABSENT)
    ids, word = (np.concatenate(x) for x in zip(*done))
    return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_SPLIT_SPECIAL = regex.compile("(" + "|".join(map(regex.escape, _SPECIAL)) + ")")


def split_words(text: str) -> list[str]:
    """What white space separates in the normalised text; special tokens stand alone behind a space."""
    if "<|" in text and any(token in text for token in _SPECIAL):
        return [w for part in _SPLIT_SPECIAL.split(text) for w in ([" " + part] if part in _SPECIAL else split_words(part))]
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}")
    if any(c in text for c in _NOT_SPACE):
        return regex.findall(r"[^\s\x1c-\x1f]*(?:[\x1c-\x1f]+[^\s\x1c-\x1f]*)+|[^\s\x1c-\x1f]+", text.lower())
    return text.lower().split()


def as_bytes(ids: Sequence[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return np.asarray(ids, "<u4").tobytes()


class Encoder:
    """Token ids of words, in some form that the caller wants, kept for the words seen last."""

    def __init__(self, table: dict, form: Callable[[list[int]], object], lexicon: Lexicon | None = None):
        self.table, self.form, self.lexicon, self.kept = table, form, lexicon, {}

    def _pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words one after another, and the count of each; a piece that several words have is merged once."""
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        number = numbers.__getitem__
        pieces, sizes = [], []
        for word in words:
            if word.isalpha():
                pieces.append(number(word))
                sizes.append(1)
            elif word[-1] in ".,;:!?" and word[:-1].isalpha():
                pieces += (number(word[:-1]), number(word[-1]))
                sizes.append(2)
            else:
                found = _PIECES.findall(word)
                pieces += map(number, found)
                sizes.append(len(found))
        ids, counts = merge_words([piece.encode("utf-8", "replace") for piece in numbers], self.table)
        chosen = np.array(pieces, np.int64)
        lengths, starts = counts[chosen], (np.cumsum(counts) - counts)[chosen]
        ends = np.cumsum(lengths)
        ids = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]
        owner = np.repeat(np.arange(len(words)), sizes)
        return ids, np.bincount(owner, lengths, len(words)).astype(np.int64)

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not at hand."""
        if len(self.kept) > KEPT_WORDS:
            self.kept = {}
        new = list(words - self.kept.keys())
        for word in [w for w in new if w[0] == " "]:
            self.kept[word] = self.form([self.table["tokens"].index(word[1:])])
        new = [w for w in new if w[0] != " "]
        if self.lexicon:
            numbers = self.lexicon.numbers([w.encode("utf-8", "replace") for w in new])
            for i in np.flatnonzero(numbers >= 0):
                first, last = self.lexicon.ends[numbers[i]], self.lexicon.ends[numbers[i] + 1]
                self.kept[new[i]] = self.form(self.lexicon.outputs[first:last].tolist())
            new = [new[i] for i in np.flatnonzero(numbers < 0)]
        ids, counts = self._pieces(new)
        ends = np.cumsum(counts)
        if self.form is as_bytes:
            data, bounds = as_bytes(ids), [0, *(4 * ends).tolist()]
            self.kept.update(zip(new, map(data.__getitem__, map(slice, bounds, bounds[1:]))))
            return
        ids, bounds = ids.tolist(), [0, *ends.tolist()]
        self.kept.update(zip(new, map(self.form, map(ids.__getitem__, map(slice, bounds, bounds[1:])))))

    def encode(self, texts: list[str]) -> Iterator[list]:
        """For each text the forms of its words, in order."""
        start = 0
        while start < len(texts):
            split, size = [], 0
            while start < len(texts) and size < CHUNK:
                split.append(split_words(texts[start]))
                size += len(texts[start])
                start += 1
            self.learn(set().union(*split))
            for words in split:
                yield list(map(self.kept.__getitem__, words))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch.column("text"):
            counts.update(split_words(text.as_py() or ""))
        words = [w for w in counts if w[0] != " " and len(w) <= LEXICON_LENGTH]
        yield pa.record_batch({"word": pa.array(words, pa.string()), "n": pa.array([counts[w] for w in words], pa.int64())})


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """The words that occur most often in all texts, in order; at most ``most``, and none that occurs once.

    Classes of counts, few whatever the size of the corpus, tell how often a
    word must occur, so only the chosen words reach the driver.
    """
    folder = f"{work_dir(docs.sparkSession, 'word-counts')}/words"
    counted = docs.select("text").mapInArrow(_count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counted.where("n > 1").select("word", F.floor(F.log2("n") * 16).cast("int").alias("often")).write.parquet(folder)
    counted = docs.sparkSession.read.parquet(folder)
    least, chosen = None, 0
    for row in sorted(counted.groupBy("often").count().collect(), reverse=True):
        chosen += row["count"]
        if chosen > most:
            break
        least = row.often
    return sorted(row.word for row in counted.where(F.col("often") >= F.lit(least)).select("word").collect())


def share_lexicon(spark: SparkSession, docs: DataFrame, table: dict) -> str:
    """Compile the most frequent words of all texts and hand the file to every executor; returns its name."""
    words = frequent_words(docs)
    encoder = Encoder(table, list)
    entries = []
    for start in range(0, len(words), KEPT_WORDS // 4):
        part = words[start : start + KEPT_WORDS // 4]
        encoder.learn(set(part))
        entries += [(word.encode(), encoder.kept[word]) for word in part]
    array = compile_lexicon(sorted(entries))
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    uri = f"{work_dir(spark, 'lexicon')}/{name}"
    files, path = filesystem_of(uri)
    files.create_dir(os.path.dirname(path), recursive=True)
    with files.open_output_stream(path) as out:
        np.lib.format.write_array(out, array)
    spark.sparkContext.addFile(uri)
    return name


def _round_trip(shared, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        numbers, tokens = [str(i) for i in range(len(table["tokens"]))], table["tokens"]
        lexicon = Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))
        encoder = Encoder(table, lambda ids: (" ".join([numbers[i] for i in ids]), " ".join([tokens[i] for i in ids])), lexicon)
        for batch in batches:
            rows = []
            for words in encoder.encode([text.as_py() or "" for text in batch.column("text")]):
                ids, decoded = (" ".join(x) for x in zip(*words)) if words else ("", "")
                rows.append((ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
            n, encoded, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array(n, pa.int64()),
                    "ids_sha256": pa.array(encoded, pa.string()),
                    "decoded_sha256": pa.array(decoded, pa.string()),
                }
            )

    return run


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode and decode every whole text of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_tokens, and SHA-256 digests of the ids, written in decimal
    with single spaces, and of the decoded text.  A null or empty text has no
    tokens.  Each row stands alone, so repeated rows give repeated results.
    """
    spark = docs.sparkSession
    table = vocabulary(vocabulary_path)
    name = share_lexicon(spark, docs, table)
    return docs.select("doc_id", "text").mapInArrow(
        _round_trip(spark.sparkContext.broadcast(table), name), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
