"""Every stage of the corpus pipeline on odd rows made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PASSAGE = " ".join(f"Sentence {i} of the shared passage has a few words." for i in range(8))
NEAR = " ".join(f"word{i}" for i in range(100))
ROWS = [
    (1, f"First text. {PASSAGE} Its own end."),
    (2, f"Another one. {PASSAGE} And its end."),
    (3, PASSAGE),
    (4, None),
    (5, ""),
    (6, "one short text"),
    (6, "one short text"),
    (7, NEAR),
    (8, NEAR.replace("word50", "other")),
    (None, "a text without an id"),
]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, node int, row string, `a.b` int"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "web", len(t or ""), 1, "r", 2) for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    """A dataset folder whose labels call documents toxic that hold a made-up bad word."""
    folder = str(tmp_path_factory.mktemp("dataset"))
    texts = [(100 + i, f"some {'nastyword' if i % 3 == 0 else 'friendly'} text number {i}", int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    table.select("doc_id", F.lit(1).alias("quality"), "toxic").write.parquet(f"{folder}/labels.parquet")
    documents = table.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"), F.length("text").cast("long").alias("n_chars"))
    documents.write.parquet(f"{folder}/documents.parquet")
    return folder


def test_toxic_documents_go(spark, dataset):
    table = spark.read.parquet(f"{dataset}/documents.parquet")
    left = STAGES["toxicity"](spark, table, dataset)
    assert left.columns == table.columns
    bad = left.where("text LIKE '%nastyword%'").count()
    assert bad <= 5 and left.count() - bad >= 195


def test_repeated_passages_are_cut(spark, docs, dataset):
    left = STAGES["line dedup"](spark, docs, dataset)
    assert left.columns == docs.columns
    texts = sorted((r.doc_id or 0, r.text or "", r.n_chars) for r in left.collect())
    cut = "Another one. And its end."
    assert (1, ROWS[0][1], len(ROWS[0][1])) in texts and (2, cut, len(cut)) in texts
    assert [i for i, _, _ in texts].count(6) == 2 and {4, 5, 0} <= {i for i, _, _ in texts} and 3 not in {i for i, _, _ in texts}


def test_one_document_of_each_group_stays(spark, docs, dataset):
    left = STAGES["n-gram Jaccard join"](spark, docs, dataset)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 4, 5, 6, 7]  # most of 1 to 3 is the shared passage


def test_every_document_is_packed(spark, docs, dataset):
    packed = STAGES["packing"](spark, docs, dataset)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {i for i, _ in ROWS}


@pytest.mark.parametrize("stage", list(STAGES))
def test_empty_table(spark, docs, dataset, stage):
    assert STAGES[stage](spark, docs.limit(0), dataset).count() == 0
