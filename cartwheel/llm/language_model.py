"""Log probabilities of texts under a hierarchical Pitman-Yor model of the corpus.

The model predicts each word from the one before, which is hashed to one of a
fixed number of contexts; rare contexts thereby share a restaurant.  Everything
about one word is counted, seated and looked up in one place: tokens travel once
to the partition of their word, as packed arrays, and sums per document travel
back.  The few most frequent words would overload a partition; their counts fit
a small table that is summed over all tasks, seated once and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.arrays import sum_arrays
from cartwheel.llm.seating import Cells, predictive, sample_seats, totals_of
from cartwheel.llm.words import text_slices, word_hashes
from cartwheel.plans.workspace import work_dir

#: Contexts, frequent words in the broadcast table, and tokens in a partition of words.
CONTEXTS, FREQUENT, PARTITION_TOKENS = 4096, 256, 2_000_000
END = np.uint64(1)
HELD_OUT = np.uint16(1 << 15)


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, end row, words with an end after each text, context of each, row of each) for runs of texts."""
    for start, stop, data, offsets in text_slices(batch.column("text")):
        hashes, bounds = word_hashes(data, offsets)
        words = np.insert(hashes, bounds[1:], END)
        contexts = (np.append(END, words[:-1]) % np.uint64(CONTEXTS)).astype(np.uint16)
        yield start, stop, words, contexts, np.repeat(np.arange(stop - start, dtype=np.uint32), np.diff(bounds) + 1)


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens, and those words that make up a fair share of the tokens here."""
    for batch in batches:
        for _, _, words, _, _ in _tokens(batch):
            found, counts = np.unique(words, return_counts=True)
            often = counts * 8 * FREQUENT >= len(words)
            yield pa.record_batch({"word": pa.array([None, *found[often].view(np.int64).tolist()], pa.int64()), "n": pa.array([len(words), *counts[often].tolist()], pa.int64())})


ROUTED = "chunk bigint, part int, words binary, counts binary, contexts binary, rows binary, doc_ids array<bigint>, held_out array<boolean>, frequent binary"


def _route(often: np.ndarray, parts: int):
    """Tokens packed by the partition of their word.

    Part -1 has the frequent words, with the documents and their lengths in
    tokens; part -2 the training counts of frequent words, then of contexts.
    """
    empty = {"words": b"", "counts": b"", "contexts": b"", "rows": b"", "doc_ids": None, "held_out": None, "frequent": None}
    schema = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), *((c, pa.binary()) for c in ("words", "counts", "contexts", "rows")), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("frequent", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, by_context = np.zeros(len(often) * CONTEXTS, np.int64), np.zeros(CONTEXTS, np.int64)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            held = batch.column("held_out").to_numpy(zero_copy_only=False)
            ids = batch.column("doc_id").to_pylist()
            for start, stop, words, contexts, rows in _tokens(batch):
                chunk += 1
                place = np.minimum(np.searchsorted(often, words), len(often) - 1)
                frequent = often[place] == words
                held_tokens = held[start:stop][rows]
                cell = place[frequent] * CONTEXTS + contexts[frequent]
                table += np.bincount(cell[~held_tokens[frequent]], minlength=len(table))
                by_context += np.bincount(contexts[~held_tokens], minlength=CONTEXTS)
                lengths = np.bincount(rows, minlength=stop - start).astype(np.uint32)
                packed = [empty | {"chunk": chunk, "part": -1, "words": cell.astype(np.uint32).tobytes(), "counts": lengths.tobytes(), "rows": rows[frequent].tobytes(), "doc_ids": ids[start:stop], "held_out": held[start:stop].tolist()}]
                contexts = contexts | np.where(held_tokens, HELD_OUT, np.uint16(0))
                words, contexts, rows = words[~frequent], contexts[~frequent], rows[~frequent]
                part = words % np.uint64(parts)
                order = np.lexsort((words, part))
                words, contexts, rows = words[order], contexts[order], rows[order]
                bounds = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
                for number, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    if b > a:
                        found, counts = np.unique(words[a:b], return_counts=True)
                        packed.append(empty | {"chunk": chunk, "part": number, "words": found.tobytes(), "counts": counts.astype(np.uint32).tobytes(), "contexts": contexts[a:b].tobytes(), "rows": rows[a:b].tobytes()})
                yield pa.RecordBatch.from_pylist(packed, schema)
        yield pa.RecordBatch.from_pylist([empty | {"chunk": 0, "part": -2, "frequent": np.append(table, by_context).tobytes()}], schema)

    return run


def _unpacked(part: pd.DataFrame) -> tuple[Cells, int, np.ndarray, np.ndarray]:
    """The cells of all tokens of a partition, the number of words, and the cell and row of every token."""
    join = lambda column, kind: np.frombuffer(b"".join(part[column]), kind)
    known, word = np.unique(join("words", np.uint64), return_inverse=True)
    word = np.repeat(word, join("counts", np.uint32))
    contexts = join("contexts", np.uint16)
    keys, cell = np.unique(word * CONTEXTS + (contexts & ~HELD_OUT), return_inverse=True)
    customers = np.bincount(cell[contexts < HELD_OUT], minlength=len(keys))
    return Cells(keys // CONTEXTS, keys % CONTEXTS, customers), len(known), cell, join("rows", np.uint32)


def _seat(shared):
    """The totals of the samples of one partition, and its number of training words."""

    def run(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        cells, words, _, _ = _unpacked(part.sort_values("chunk"))
        samples = sample_seats(cells, words, *shared.value, seed=key[0])
        totals = np.append(totals_of(cells, samples, CONTEXTS).ravel(), (samples[0].shared > 0).sum()).astype(np.int64)
        return pd.DataFrame({"counts": [totals.tobytes()]})

    return run


SUMS = "chunk bigint, rows binary, known binary, base binary, score binary"


def _sums(chunk: int, rows: np.ndarray, counts: np.ndarray, chances: np.ndarray) -> dict:
    """Per row of a chunk: tokens known from training, and the logarithms of both models."""
    found, at = np.unique(rows, return_inverse=True)
    add = lambda values: np.bincount(at, values, len(found)).tobytes()
    return {"chunk": chunk, "rows": found.tobytes(), "known": add(counts > 0), "base": add(np.log10(counts + 0.1)), "score": add(np.log10(chances))}


def _look_up(shared, model):
    def run(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("chunk")
        cells, words, cell, rows = _unpacked(part)
        samples = sample_seats(cells, words, *shared.value, seed=key[0])
        chances = predictive(cells, samples, *model.value)
        counts = np.bincount(cells.word, cells.customers, words)[cells.word]
        ends = np.cumsum([len(r) // 4 for r in part["rows"]])
        return pd.DataFrame([_sums(chunk, rows[a:b], counts[cell[a:b]], chances[cell[a:b]]) for chunk, a, b in zip(part["chunk"], [0, *ends[:-1]], ends)])

    return run


def _look_up_frequent(table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, chances = table.value
        for batch in batches:
            packed = []
            for chunk, words, rows in zip(*(batch.column(c).to_pylist() for c in ("chunk", "words", "rows"))):
                cell = np.frombuffer(words, np.uint32)
                packed.append(_sums(chunk, np.frombuffer(rows, np.uint32), counts[cell // CONTEXTS], chances[cell]))
            yield pa.RecordBatch.from_pylist(packed, pa.schema([("chunk", pa.int64()), *((c, pa.binary()) for c in ("rows", "known", "base", "score"))]))

    return run


def _per_document(key: tuple, sums: pd.DataFrame, documents: pd.DataFrame) -> pd.DataFrame:
    """Add up what the partitions found about the documents of one chunk."""
    found = {"doc_id": pd.array(documents["doc_ids"].iloc[0], "Int64"), "held_out": documents["held_out"].iloc[0]}
    n = len(found["doc_id"])
    found["n_tokens"] = np.frombuffer(documents["counts"].iloc[0], np.uint32).astype(np.int64)
    rows = np.frombuffer(b"".join(sums["rows"]), np.uint32)
    for name in ("known", "base", "score"):
        found[name] = np.bincount(rows, np.frombuffer(b"".join(sums[name]), np.float64), n)
    return pd.DataFrame(found)


def log_probabilities(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probabilities of every whole text of ``docs`` (doc_id, text), learned from rows where ``held_out`` is false.

    Tokens are what white space separates, A-Z lower-cased, and an end after
    each text; a null text has the end alone.  Returns doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (of
    smoothed word frequencies) and score (of the model).  Repeated rows count
    each.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "language-model")
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    # The row without a word has the number of all tokens, and so comes first.
    surveyed = rows.select("text").mapInArrow(_survey, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    top = surveyed.orderBy(F.desc("n"), F.asc_nulls_first("word")).limit(FREQUENT).collect()
    often = np.unique(np.array([END.view(np.int64), *(row.word for row in top if row.word is not None)], np.int64).view(np.uint64))
    parts = max(1, -(-(top[0].n if top else 0) // PARTITION_TOKENS))

    rows.mapInArrow(_route(often, parts), ROUTED).write.parquet(f"{folder}/tokens")
    routed = spark.read.parquet(f"{folder}/tokens")
    counted = sum_arrays(routed.where("part = -2").select(F.col("frequent").alias("counts")), (len(often) + 1) * CONTEXTS)
    counts, by_context = counted[:-CONTEXTS], counted[-CONTEXTS:]
    cell = np.arange(len(counts))
    cells = Cells(cell // CONTEXTS, cell % CONTEXTS, counts)
    own = counts.reshape(-1, CONTEXTS).sum(0)
    rest = by_context - own
    # Until the other words are seated, every second of their customers is taken to have a table.
    samples = sample_seats(cells, len(often), own, np.array([*rest / 2, rest.sum() / 2, rest.sum() / 4]), seed=parts)
    totals = totals_of(cells, samples, CONTEXTS)
    before = spark.sparkContext.broadcast((rest, totals.mean(0)))

    words = routed.where("part >= 0").select("part", "chunk", "words", "counts", "contexts", "rows").groupBy("part")
    words.applyInPandas(_seat(before), "counts binary").write.parquet(f"{folder}/seated")
    seated = sum_arrays(spark.read.parquet(f"{folder}/seated"), totals.size + 1)
    totals = totals + seated[:-1].reshape(totals.shape)
    per_word = counts.reshape(-1, CONTEXTS).sum(1)
    vocabulary, tokens = int(seated[-1] + (per_word > 0).sum()), int(by_context.sum())
    model = (totals, by_context, vocabulary)
    table = spark.sparkContext.broadcast((per_word, predictive(cells, samples, *model)))

    frequent = routed.where("part = -1")
    sums = words.applyInPandas(_look_up(before, spark.sparkContext.broadcast(model)), SUMS).unionByName(
        frequent.select("chunk", "words", "rows").mapInArrow(_look_up_frequent(table), SUMS)
    )
    texts = spark.read.parquet(f"{folder}/tokens").where("part = -1").select("chunk", "doc_ids", "held_out", "counts")
    columns = "doc_id bigint, held_out boolean, n_tokens bigint, known double, base double, score double"
    found = sums.groupBy("chunk").cogroup(texts.groupBy("chunk")).applyInPandas(_per_document, columns)
    unit = float(np.log10(tokens + 0.1 * (vocabulary + 1)))
    return found.select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("known").cast("bigint").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * unit).alias("base_score"),
        "score",
    )
