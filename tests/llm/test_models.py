"""The classifier and the language model, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cartwheel.llm import toxicity
from cartwheel.llm.language_model import log_probabilities
from cartwheel.llm.seating import Cells, predictive, sample_seats, totals_of
from cartwheel.llm.toxicity import filter_responses, fit, initial_weights, remove_toxic, score_toxicity, strongest, text_words


def test_classifier_learns_bad_words(spark):
    draw = random.Random(5)
    rows = []
    for i in range(600):
        words = draw.choices([f"word{n}" for n in range(50)], k=30)
        toxic = i % 4 == 0
        if toxic:
            words[draw.randrange(30)] = draw.choice(["nastyone", "nastytwo"])
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = table.select("doc_id", "text").unionByName(spark.createDataFrame([(1000, None), (1001, "")], "doc_id long, text string"))
    weights = fit(docs, table.select("doc_id", "toxic"), F.col("doc_id") < 450)
    found = {r.doc_id: r for r in score_toxicity(docs, weights).collect()}
    right = sum(found[i].predicted == toxic for i, _, toxic in rows[450:])
    assert right >= 140 and len(found) == 602 and found[1000].score == found[1001].score
    assert remove_toxic(docs, weights).count() == sum(r.predicted == 0 for r in found.values())
    assert score_toxicity(docs.limit(0), weights).count() == 0


def test_classifier_learns_from_every_labelled_text(spark, monkeypatch):
    # Made-up texts; each bad word stands in few of them, and several tasks share the texts.
    words = F.expr("concat_ws(' ', transform(sequence(1, 12), i -> concat('word', pmod(hash(id, i), 90))))")
    bad = F.when(F.col("id") % 4 == 0, F.concat(F.lit(" nasty"), (F.col("id") / 4 % 300).cast("int"))).otherwise("")
    table = spark.range(0, 12000, 1, 4).select(F.col("id").alias("doc_id"), F.concat(words, bad).alias("text"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    weights = fit(table, table.select("doc_id", "toxic"), F.lit(True))
    found = score_toxicity(table, weights).join(table.select("doc_id", "toxic"), "doc_id")
    assert found.where("predicted = toxic").count() >= 11800
    read = spark.sparkContext.accumulator(0)
    encode = toxicity._encode

    def counted(batches):
        for batch in encode(batches):
            read.add(len(batch))
            yield batch

    monkeypatch.setattr(toxicity, "_encode", counted)
    fit(table, table.select("doc_id", "toxic"), F.lit(True))
    assert read.value == 12000


def test_tasks_that_train_grow_slower_than_the_texts():
    assert [toxicity.training_tasks(texts, 8) for texts in (0, 100, 5000, 70_000, 4_000_000)] == [1, 1, 2, 8, 200]


def test_texts_in_a_batch_do_not_meet():
    draw, texts = np.random.default_rng(3), list(text_words(pa.array(["one two", "", "bad", "a b c d e"])))
    weights = {name: draw.normal(size=values.shape) for name, values in initial_weights().items()}
    weights["embedding"][0] = 0
    project = lambda words: weights["embedding"][words].sum(1) @ weights["filters"]
    bounds = np.cumsum([0, *map(len, texts)])
    found = filter_responses(project(np.concatenate(texts)))
    alone = np.array([filter_responses(project(words)).max(0) for words in texts])
    assert np.allclose(np.take_along_axis(found, strongest(found, bounds), 0), alone)


def test_seats_give_probabilities_that_sum_to_one():
    draw = np.random.default_rng(2)
    customers = draw.poisson(0.7, (40, 8)) * draw.integers(1, 60, (40, 8))
    customers[:5] = 0  # words never seen in training
    word, context = np.divmod(np.arange(320), 8)
    cells, by_context = Cells(word, context, customers.ravel()), customers.sum(0)
    samples = sample_seats(cells, 40, by_context, np.zeros(10), seed=1)
    vocabulary = int((customers.sum(1) > 0).sum())
    chances = predictive(cells, samples, totals_of(cells, samples, 8), by_context, vocabulary).reshape(40, 8)
    assert np.allclose(chances[customers.sum(1) > 0].sum(0) + chances[0], 1)  # all unseen words are one
    assert all((s.tables <= cells.customers).all() and (s.tables[cells.customers > 0] >= 1).all() for s in samples)


def test_language_model_counts_and_beats_word_frequencies(spark):
    draw = random.Random(4)
    texts = [None, "", "NEW words here"]
    for _ in range(80):
        word, words = "a0", []
        for _ in range(40):
            word = f"{draw.choice('aab')}{(int(word[1:]) + 1) % 15}"
            words.append(word)
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = {r.doc_id: r for r in log_probabilities(docs, F.col("doc_id") % 5 == 2).collect()}
    tokens = [[*re.findall(r"\S+", (t or "").lower()), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 != 2 for w in t)
    total, words = sum(counts.values()), len(counts)
    for i, text in enumerate(tokens):
        row, base = found[i], sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (words + 1))) for w in text)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (i % 5 == 2, len(text), sum(w in counts for w in text), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-6)
    held = [r for i, r in found.items() if i % 5 == 2 and i > 2]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert log_probabilities(docs.limit(0), F.lit(False)).count() == 0
