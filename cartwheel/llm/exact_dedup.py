"""Exact deduplication that takes frequent texts out of the shuffle.

A text copied a billion times would send a billion rows to one task.  A
Misra-Gries summary therefore finds every digest that may hold more than a
fixed share of the rows; their exact counts and winners form a small table that
is broadcast and joined on the map side.  All other digests are shuffled as
usual, and none of them can be large.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.words import LOWER, text_slices
from cartwheel.plans.workspace import work_dir

#: Counters of a summary, and so the most rows of the broadcast table.
COUNTERS = 1024


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for start, stop, data, offsets in text_slices(batch.column("text")):
            letters = LOWER[data].data
            found += [hashlib.sha256(letters[offsets[i] : offsets[i + 1]]).digest() for i in range(stop - start)]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "digest": pa.array(found, pa.binary())})


def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A Misra-Gries summary of one partition: at most COUNTERS digests with a lower bound of their counts.

    Every count is too low by at most rows / (COUNTERS + 1).
    """
    held = pd.Series(dtype="int64")
    for batch in batches:
        held = held.add(batch["digest"].value_counts(), fill_value=0)
        if len(held) > COUNTERS:
            held = held - held.nlargest(COUNTERS + 1).iloc[-1]
            held = held[held > 0]
    yield pd.DataFrame({"digest": held.index, "held": held.to_numpy("int64")})


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (doc_id, text; other columns are ignored).

    Texts are equal when they are identical after lower-casing A-Z; a null text
    equals an empty one.  Returns doc_id, keep_id (the largest doc_id of the
    group), group_size, kept, and text_sha256 of the lower-cased text in UTF-8.
    Rows that repeat a doc_id share its fate, and rows without a doc_id are kept
    only if their whole group has none.  An empty table gives an empty result.
    """
    staged = work_dir(docs.sparkSession, "exact-duplicates")
    docs.select("doc_id", "text").mapInArrow(_digests, "doc_id bigint, digest binary").write.parquet(staged)
    rows = docs.sparkSession.read.parquet(staged)

    candidates = (
        rows.select("digest")
        .mapInPandas(frequent, "digest binary, held bigint")
        .groupBy("digest")
        .agg(F.sum("held").alias("held"))
        .orderBy(F.desc("held"), "digest")
        .limit(COUNTERS)
    )
    group = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    winners = rows.join(F.broadcast(candidates.select("digest")), "digest").groupBy("digest").agg(*group).checkpoint()
    split = rows.join(F.broadcast(winners), "digest", "left")
    rest = split.where("group_size IS NULL").select("digest", "doc_id")
    return (
        split.where("group_size IS NOT NULL")
        .unionByName(rest.join(rest.groupBy("digest").agg(*group), "digest"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
