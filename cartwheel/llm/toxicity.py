"""A small convolutional classifier for toxic texts, trained on all labelled texts at once.

Tasks train in NumPy on their share of the texts; after each pass over them their
weights are averaged, and the next pass goes on from there.

Words and their stems are hashed to embeddings.  Filters over one, two and three words slide
over the whole text, and the strongest response of each feeds a logistic output.
The threshold is calibrated apart for each language, which is told from the stop
words of the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.words import NOT_WORD, mixed, text_slices, word_hashes
from cartwheel.plans.workspace import work_dir

#: Embeddings, their width, filters of each width, and the widths.
BUCKETS, DEPTH, FILTERS, WIDTHS = 1 << 16, 12, 8, (1, 2, 3)
#: Bytes of a word that make its stem.
STEM = 5
#: Passes over the labelled texts.
EPOCHS = 8
#: Texts that a task has at least, if there are as many, and those from which more tasks than cores share the texts.
LEAST_TEXTS, MANY_TEXTS = 2000, 20_000
#: Rows of a weight that are averaged together, and the steps in which outputs are counted.
SLICE, LEVELS = 4096, 256
#: Stop words that tell English, German, French and Spanish apart.
LANGUAGES = ("the of and to is that with was", "der die und das von mit ist den", "le et les des une est dans pour", "el los que en las por con como")


def text_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per word of each text the embedding numbers of the word and of its stem, then empty words (0) for the widest filter."""
    for start, stop, data, offsets in text_slices(texts):
        hashes, bounds = word_hashes(data, offsets, NOT_WORD)
        stems, _ = word_hashes(data, offsets, NOT_WORD, STEM)
        numbers = np.stack([hashes, mixed(stems + np.uint64(1))], 1) % np.uint64(BUCKETS - 1) + np.uint64(1)
        numbers = numbers.astype(np.int32)
        for i in range(stop - start):
            yield np.concatenate([numbers[bounds[i] : bounds[i + 1]], np.zeros((max(WIDTHS), 2), np.int32)])


def _language_of_words() -> np.ndarray:
    """For every embedding number, a column of 1 for the language whose stop word it is."""
    table = np.zeros((BUCKETS, len(LANGUAGES)), np.float32)
    for i, words in enumerate(LANGUAGES):
        table[np.concatenate(list(text_words(pa.array(words.split()))))[:, 0], i] = 1
    table[0] = 0
    return table


def initial_weights(seed: int = 0) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    weights = {
        "embedding": random.normal(0, 0.1, (BUCKETS, DEPTH)),
        "filters": random.normal(0, 0.3, (DEPTH, sum(WIDTHS) * FILTERS)),
        "output": random.normal(0, 0.3, len(WIDTHS) * FILTERS),
        "bias": np.zeros(1),
    }
    weights["embedding"][0] = 0
    return {name: values.astype(np.float32) for name, values in weights.items()}


def filter_responses(projected: np.ndarray) -> np.ndarray:
    """The response of every filter at every word, from each word's product with each part of the filters."""
    out = np.zeros((len(projected), len(WIDTHS) * FILTERS), np.float32)
    column = 0
    for i, width in enumerate(WIDTHS):
        for shift in range(width):
            out[: len(projected) - shift, i * FILTERS : (i + 1) * FILTERS] += projected[shift:, column : column + FILTERS]
            column += FILTERS
    return out


def strongest(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The word of each text at which each filter responds most; ``found`` has the responses of texts laid end to end.

    A filter that would reach into the next text does not count there.
    """
    return np.stack([a + found[a : b - max(WIDTHS) + 1].argmax(0) for a, b in zip(bounds[:-1], bounds[1:])])


def train(
    weights: dict[str, np.ndarray], sums: dict[str, np.ndarray], texts: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray, epoch: int, batch: int = 32
) -> None:
    """Move weights, by Adagrad on the logistic loss, through one pass over labelled texts; ``sums`` are of the squared steps."""
    # Filter f of width w is made of parts s = 0 .. w - 1, each with its own column.
    parts, column = [], 0
    for i, width in enumerate(WIDTHS):
        for shift in range(width):
            parts.append((np.arange(i * FILTERS, (i + 1) * FILTERS), shift, np.arange(column, column + FILTERS)))
            column += FILTERS
    rate = 0.1 / (1 + 0.3 * epoch)
    order = np.random.default_rng(epoch).permutation(len(texts))
    for start in range(0, len(order), batch):
        rows = order[start : start + batch]
        words = np.concatenate([texts[r] for r in rows])
        bounds = np.cumsum([0, *(len(texts[r]) for r in rows)])
        found = filter_responses(weights["embedding"][words].sum(1) @ weights["filters"])
        best = strongest(found, bounds)
        pooled = np.take_along_axis(found, best, 0)
        hidden = np.tanh(pooled)
        error = (1 / (1 + np.exp(-(hidden @ weights["output"] + weights["bias"]))) - toxic[rows]) * importance[rows] / len(rows)
        back = error[:, None] * weights["output"] * (1 - hidden**2)
        steps = {"output": error @ hidden, "bias": error.sum(keepdims=True), "filters": np.zeros_like(weights["filters"])}
        touched, moves = [], []
        for filters, shift, columns in parts:
            seen = words[np.minimum(best[:, filters] + shift, len(words) - 1)]
            pull = back[:, filters]
            steps["filters"][:, columns] = np.einsum("df,dfe->ef", pull, weights["embedding"][seen].sum(2))
            touched.append(seen.reshape(-1, 2).T.ravel())
            moves += [(pull[:, :, None] * weights["filters"][:, columns].T).reshape(-1, DEPTH)] * 2
        numbers, place = np.unique(np.concatenate(touched), return_inverse=True)
        step = np.zeros((len(numbers), DEPTH), np.float32)
        np.add.at(step, place, np.concatenate(moves))
        step[numbers == 0] = 0
        sums["embedding"][numbers] += step**2
        weights["embedding"][numbers] -= rate * step / np.sqrt(sums["embedding"][numbers])
        for name, step in steps.items():
            sums[name] += step**2
            weights[name] -= rate * step / np.sqrt(sums[name])


def logits(texts: Iterator[np.ndarray], projected: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    """The raw output for each text; ``projected`` holds each embedding's product with the filters."""
    pooled = [filter_responses(projected[words[:, 0]] + projected[words[:, 1]]).max(0) for words in texts]
    return np.tanh(np.array(pooled, np.float32).reshape(-1, len(WIDTHS) * FILTERS)) @ weights["output"] + weights["bias"]


def languages(texts: list[np.ndarray], of_words: np.ndarray) -> np.ndarray:
    """The language with most stop words in each text; without any, one number more than there are languages."""
    counts = np.array([of_words[words[:, 0]].sum(0) for words in texts]).reshape(-1, len(LANGUAGES))
    return np.where(counts.any(1), counts.argmax(1), len(LANGUAGES))


def best_threshold(values: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The output above which texts count as toxic with the best F1 score, from the texts and toxic ones with each output."""
    order = np.argsort(-values)
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.cumsum(texts[order]) + max(1, toxic.sum()))
    i = int(f1.argmax())
    return float((values[order[i]] + values[order[min(i + 1, len(order) - 1)]]) / 2)


def calibrate(values: np.ndarray, language: np.ndarray, toxic: np.ndarray, texts: np.ndarray, least: int = 20) -> np.ndarray:
    """A threshold for each language; one with fewer than ``least`` toxic texts takes that of all."""
    out = np.full(len(LANGUAGES) + 1, 0.0)
    if len(values):
        every, place = np.unique(values, return_inverse=True)
        out[:] = best_threshold(every, np.bincount(place, toxic), np.bincount(place, texts))
    for i in range(len(out)):
        own = language == i
        if toxic[own].sum() >= least:
            out[i] = best_threshold(values[own], toxic[own], texts[own])
    return out


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.array([w.astype(np.uint16).tobytes() for w in text_words(batch.column("text"))], pa.binary())
        yield pa.record_batch({"words": words, "toxic": batch.column("toxic"), "calibrates": batch.column("calibrates")})


def _decoded(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(words, np.uint16).reshape(-1, 2) for words in batch.column("words").to_pylist()]


def _pass(shared, importance: tuple[float, float], epoch: int):
    """Train on the texts of a task; give how far each slice of the weights, and of their sums, moved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = shared.value
        weights, sums = ({name: values.copy() for name, values in part.items()} for part in before)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            train(weights, sums, _decoded(batch), toxic, np.array(importance)[toxic], epoch)
        for name, values in weights.items():
            moved = np.stack([values - before[0][name], sums[name] - before[1][name]])
            for start in range(0, len(values), SLICE):
                part = moved[:, start : start + SLICE].astype(np.float32).tobytes()
                yield pa.record_batch({"name": pa.array([name]), "start": pa.array([start]), "moved": pa.array([part], pa.binary())})

    return run


def _average(tasks: pa.Table) -> pa.Table:
    """The mean move of each weight over the tasks that moved it, so that rare words learn as fast as others."""
    moves = np.stack([np.frombuffer(m, np.float32).reshape(2, -1) for m in tasks.column("moved").to_pylist()])
    mean = moves.sum(0) / np.maximum(1, (moves[:, 1] > 0).sum(0))
    return tasks.slice(0, 1).set_column(2, "moved", pa.array([mean.astype(np.float32).tobytes()], pa.binary()))


def _outputs(shared):
    """The language and the output, in steps, of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, of_words = shared.value, _language_of_words()
        for batch in batches:
            texts = _decoded(batch)
            level = np.round(logits(iter(texts), weights["projected"], weights) * LEVELS).astype(np.int64)
            yield pa.record_batch({"language": pa.array(languages(texts, of_words)), "level": pa.array(level), "toxic": batch.column("toxic")})

    return run


def training_tasks(texts: int, cores: int) -> int:
    """How many tasks share the texts of a pass.

    Each sends the moves of most weights, whatever its share, so beyond one task
    for each core only many texts justify another.
    """
    return max(1, min(texts // LEAST_TEXTS, max(cores, texts // MANY_TEXTS)))


def fit(docs: DataFrame, labels: DataFrame, training: Column) -> dict[str, np.ndarray]:
    """Train on all labelled rows of ``docs`` (doc_id, text) for which ``training`` holds.

    ``labels`` has doc_id and toxic (0 or 1).  A fifth of the texts, by the hash
    of their doc_id, only calibrates the thresholds.  Only weights and the
    counts of outputs reach the driver.
    Without labelled rows the weights stay as they began, and nothing is toxic.
    """
    spark = docs.sparkSession
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    rows = docs.select("doc_id", "text").join(known.where(training), "doc_id")
    rows = rows.select("text", "toxic", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("calibrates"))
    folder, schema = work_dir(spark, "labelled-texts"), "words binary, toxic bigint, calibrates boolean"
    rows.mapInArrow(_encode, schema).write.parquet(folder)
    texts = spark.read.schema(schema).parquet(folder)
    counts = {(row.calibrates, row.toxic): row["count"] for row in texts.groupBy("calibrates", "toxic").count().collect()}
    clean, bad = (counts.get((False, toxic), 0) for toxic in (0, 1))
    weights = initial_weights()
    sums = {name: np.full(values.shape, 1e-4, np.float32) for name, values in weights.items()}
    # Rare labels weigh more.
    importance = tuple(0.5 * (clean + bad) / max(1, n) for n in (clean, bad))
    shares = texts.where("NOT calibrates").coalesce(training_tasks(clean + bad, spark.sparkContext.defaultParallelism))
    for epoch in range(EPOCHS if clean + bad else 0):
        shared = spark.sparkContext.broadcast((weights, sums))
        moves = shares.mapInArrow(_pass(shared, importance, epoch), "name string, start bigint, moved binary")
        for row in moves.groupBy("name", "start").applyInArrow(_average, moves.schema).collect():
            for part, moved in zip((weights, sums), np.frombuffer(row.moved, np.float32).reshape(2, -1)):
                values = part[row.name][row.start : row.start + SLICE]
                values += moved.reshape(values.shape)
        shared.destroy()
    weights["projected"] = weights["embedding"] @ weights["filters"]
    del weights["embedding"]
    shared = spark.sparkContext.broadcast(weights)
    outputs = texts.where("calibrates").mapInArrow(_outputs(shared), "language bigint, level bigint, toxic bigint")
    found = outputs.groupBy("language", "level").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).toArrow()
    shared.destroy()
    language, level, toxic, n = (column.to_numpy() for column in found.columns)
    weights["thresholds"] = calibrate(level / LEVELS, language, toxic, n)
    if not any(toxic for _, toxic in counts):
        weights["thresholds"][:] = np.inf
    return weights


def _scores(texts: pa.Array, weights: dict[str, np.ndarray], of_words: np.ndarray) -> np.ndarray:
    found = [np.empty(0)]
    for first in range(0, len(texts), 500):
        part = list(text_words(texts.slice(first, 500)))
        margin = logits(iter(part), weights["projected"], weights) - weights["thresholds"][languages(part, of_words)]
        found.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
    return np.concatenate(found)


def score_toxicity(docs: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.5 on) of every row of ``docs`` (doc_id, text).

    The whole text counts, and only the text.  A null text scores as an empty
    one, and repeated texts score alike.  ``weights`` come from ``fit``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_words = _language_of_words()
        for batch in batches:
            scores = _scores(batch.column("text"), shared.value, of_words)
            predicted = pa.array((scores >= 0.5).astype(np.int32))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64()), "predicted": predicted})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double, predicted int")


def remove_toxic(docs: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """The rows of ``docs`` (text and any other columns) that score below 0.5, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_words = _language_of_words()
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(place), shared.value, of_words) < 0.5))

    place = docs.columns.index("text")
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))  # Spark hands no names with dots to Python
    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)
