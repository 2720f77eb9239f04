"""Removes passages that several documents share, wherever they stand in a text.

A passage is repeated if LEAST_WORDS or more of its words stand in the same
order at an earlier place.  Comparing every run of so many words would move many
times the text, so each run is first represented by an anchor: of the shorter
runs inside it, the one with the smallest hash.  Equal runs have equal anchors,
and neighbouring runs mostly share theirs.  Only runs whose anchor occurs more
than once are compared; overlapping repeated runs join to whole passages.  The
repeated anchors travel to the texts as a bitmap: where two anchors share a bit,
some runs are compared in vain, but none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.words import mixed, text_slices, word_hashes, word_starts
from cartwheel.plans.workspace import work_dir

#: A repeated passage has at least this many words.
LEAST_WORDS = 30
#: Words in an anchor, and how many anchors a run of LEAST_WORDS words has to choose from.
ANCHOR_WORDS = 10
CHOICES = LEAST_WORDS - ANCHOR_WORDS + 1
#: Places of repeated anchors whose runs are compared in one task.
PARTITION_ANCHORS = 150_000
#: Bits for each repeated anchor, bits in a row of the bitmap (as Spark makes them), and most rows.
ANCHOR_BITS, ROW_BITS, MOST_ROWS = 16, 1 << 15, 1 << 14

_AS_WRITTEN = np.arange(256, dtype=np.uint8)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A run of words: two hashes of it, its document, and its place in characters up to the next word.
_RUN = np.dtype([("hash", "u8"), ("check", "u4"), ("doc_id", "i8"), ("row", "i8"), ("start", "i4"), ("end", "i4")])


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` neighbouring words, as differences of one running sum."""
    sums = np.append(np.uint64(0), np.cumsum(words * np.cumprod(np.full(len(words), _BASE, np.uint64))))
    back = np.cumprod(np.full(len(words) - length + 1, _INVERSE, np.uint64))
    return mixed((sums[length:] - sums[:-length]) * back)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _anchored(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, text and anchor of every run of LEAST_WORDS words that lies within one text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    first = np.flatnonzero(np.arange(len(words)) + LEAST_WORDS <= bounds[1:][text])
    anchors = _smallest(_run_hashes(words, ANCHOR_WORDS), CHOICES)[first] if len(first) else np.empty(0, np.uint64)
    return first, text[first], anchors


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of all texts, once for each place where they stand."""
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column("text")):
            first, text, anchors = _anchored(*word_hashes(data, offsets, alike=_AS_WRITTEN))
            at = np.arange(len(first))
            changes = np.ones(len(first), bool)
            changes[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
            # One place is the anchor of CHOICES runs at most; where more follow each other, the text repeats itself.
            places = (at - np.maximum.accumulate(np.where(changes, at, 0))) % CHOICES == 0
            yield pa.record_batch({"anchor": pa.array(anchors[places].view(np.int64))})


def _bitmap(anchors: DataFrame, count: int) -> np.ndarray:
    """A bitmap with the bits of all ``anchors``, whose length is a power of two."""
    rows = min(MOST_ROWS, 1 << (count * ANCHOR_BITS // ROW_BITS).bit_length())
    bit = F.col("anchor").bitwiseAND(F.lit(rows * ROW_BITS - 1))
    bits = np.zeros((rows, ROW_BITS // 8), np.uint8)
    made = anchors.groupBy(F.shiftright(bit, 15).alias("at")).agg(F.bitmap_construct_agg(bit % ROW_BITS).alias("bits"))
    for row in made.collect():
        bits[row["at"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _later(runs: np.ndarray) -> np.ndarray:
    """Which runs stand at an earlier place too, one that they do not overlap."""
    order = np.lexsort([runs[name] for name in ("start", "row", "doc_id", "check", "hash")])
    ordered = runs[order]
    changes = np.ones(len(runs), bool)
    changes[1:] = (ordered["hash"][1:] != ordered["hash"][:-1]) | (ordered["check"][1:] != ordered["check"][:-1])
    first = ordered[np.maximum.accumulate(np.where(changes, np.arange(len(runs)), 0))]
    same_text = (ordered["doc_id"] == first["doc_id"]) & (ordered["row"] == first["row"])
    found = np.empty(len(runs), bool)
    found[order] = ~same_text | (ordered["start"] >= first["end"])
    return found


def _joined(runs: np.ndarray) -> np.ndarray:
    """Runs of equal length in words, with those that touch each other made one."""
    runs = runs[np.lexsort((runs["start"], runs["row"]))]
    opens = np.ones(len(runs), bool)
    opens[1:] = (runs["row"][1:] != runs["row"][:-1]) | (runs["start"][1:] > runs["end"][:-1])
    joined = runs[opens]
    joined["end"] = runs["end"][np.append(opens[1:], True)] if len(runs) else 0
    return joined


def _candidates(bitmap, parts: int):
    """Runs whose anchor is repeated, packed by the partition of their anchor.

    Those that repeat an earlier run of the same batch are known to be later
    ones and need no comparison: joined to passages they go to any partition, so
    of a very common passage its anchor's partition gets one copy per batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in batches:
            rows = batch.column("row").to_numpy()
            doc_ids = batch.column("doc_id").fill_null(-(1 << 63)).to_numpy()
            for begin, stop, data, offsets in text_slices(batch.column("text")):
                words, bounds = word_hashes(data, offsets, alike=_AS_WRITTEN)
                first, text, anchors = _anchored(words, bounds)
                bit = anchors & np.uint64(8 * len(bits) - 1)
                repeated = bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
                first, text, anchors = first[repeated], text[repeated], anchors[repeated]
                if not len(first):
                    continue
                characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                starts = characters[np.append(word_starts(data, offsets)[1], len(data))]
                limits = characters[offsets]
                runs = np.empty(len(first), _RUN)
                runs["hash"] = _run_hashes(words, LEAST_WORDS)[first]
                runs["check"] = _run_hashes(mixed(words), LEAST_WORDS)[first] >> np.uint64(32)
                runs["doc_id"], runs["row"] = doc_ids[begin:stop][text], rows[begin:stop][text]
                # White space before the first word of a text goes with it.
                runs["start"] = np.where(first == bounds[text], 0, starts[first] - limits[text])
                runs["end"] = np.minimum(starts[first + LEAST_WORDS], limits[text + 1]) - limits[text]
                part, later = (anchors % np.uint64(parts)).astype(np.int32), _later(runs)
                packed = [{"part": int(rows[begin] % parts), "later": True, "runs": _joined(runs[later]).tobytes()}]
                runs, part = runs[~later], part[~later]
                packed += [{"part": number, "later": False, "runs": runs[part == number].tobytes()} for number in np.unique(part)]
                yield pa.RecordBatch.from_pylist(packed, pa.schema([("part", pa.int32()), ("later", pa.bool_()), ("runs", pa.binary())]))

    return run


def _cuts(part: pd.DataFrame) -> pd.DataFrame:
    """Where the texts repeat earlier ones, by the runs of one partition."""
    known, runs = (np.frombuffer(b"".join(part["runs"][part["later"] == later]), _RUN) for later in (True, False))
    cuts = np.append(known, _joined(runs[_later(runs)]))
    return pd.DataFrame({name: cuts[name] for name in ("row", "start", "end")})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without passages that stand at an earlier place.

    Passages of LEAST_WORDS words or more count, from their first to their last
    common word, also in the middle of a paragraph; shorter ones stay.  Words are
    what white space separates, and are compared as written.  The first
    occurrence stays: that in the smallest doc_id, then nearest to the start.
    All rows and columns are returned; a text that repeats others completely
    becomes empty, and a null text stays null.  Rows equal in doc_id and text
    are treated alike.  A column removed_chars says how much was cut; one that
    ``docs`` has already is replaced.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "passages")
    row = F.xxhash64("doc_id", "text")
    texts = docs.where("text <> ''").select("doc_id", "text", row.alias("row"))

    places = texts.select("text").mapInArrow(_anchor_rows, "anchor bigint").groupBy("anchor").agg(F.count("*").alias("n"))
    places.where("n > 1").write.parquet(f"{folder}/anchors")
    repeated = spark.read.parquet(f"{folder}/anchors")
    count, standing = repeated.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    bitmap = spark.sparkContext.broadcast(_bitmap(repeated, count))

    runs = texts.mapInArrow(_candidates(bitmap, 1 + standing // PARTITION_ANCHORS), "part int, later boolean, runs binary")
    cuts = runs.groupBy("part").applyInPandas(_cuts, "row bigint, start int, end int")
    cuts = cuts.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))

    kept = """aggregate(cuts, named_struct('at', 0, 'kept', cast(array() AS array<string>)),
        (done, cut) -> named_struct('at', greatest(done.at, cut.end),
            'kept', if(cut.start > done.at, concat(done.kept, array(substring(text, done.at + 1, cut.start - done.at))), done.kept)),
        done -> concat(array_join(done.kept, ''), substring(text, done.at + 1)))"""
    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.expr(kept))
    # All columns travel as one, so that none of their names can clash, and the text is in there only once.
    joined = docs.select(F.struct("*").alias("doc"), row.alias("row")).join(cuts, "row", "left")
    joined = joined.select("doc", F.col("doc").getField("text").alias("text"), "cuts").select("doc", "text", text.alias("kept"))
    removed = F.coalesce(F.length("text") - F.length("kept"), F.lit(0)).cast("long")
    columns = [F.col("kept").alias("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns if c != "removed_chars"]
    return joined.select(*columns, removed.alias("removed_chars"))
