"""Prepares a document corpus for training: filter, deduplicate, pack.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what its predecessor
kept and ``sf_dir`` the folder of the dataset's tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.ngram_join import similar_documents
from cartwheel.llm.packing import pack_documents
from cartwheel.llm.passage_dedup import remove_repeated_passages
from cartwheel.llm.queries import fold, word_vocabulary
from cartwheel.llm.toxicity import fit, remove_toxic
from cartwheel.plans.workspace import work_dir


def _columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, whatever signs their names hold."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the dataset's labels, finds toxic.

    Each row is judged by its text alone: repeated rows share a verdict, and all
    null and empty texts do.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return remove_toxic(docs, fit(docs, labels, fold("doc_id", 5) != 0))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing remains goes.

    The earlier document is that with the smaller doc_id.  Null and empty texts
    hold no passage and stay; rows equal in doc_id and text are cut alike.
    """
    left = remove_repeated_passages(docs).where("removed_chars = 0 OR trim(text) <> ''")
    return left.withColumn("n_chars", F.when(F.col("removed_chars") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by 80% of their five-word shingles.

    Null and empty texts are linked with nothing and stay.  Of rows that repeat
    both doc_id and text one stays.
    """
    copies = similar_documents(docs, words=5, percent=80).where("component_id <> doc_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(_columns(docs))
    # Only rows whose id occurs again are compared as a whole; usually there are none.
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").select(_columns(docs)).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(_columns(docs)).unionByName(once)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens; a null or empty text is its end token alone."""
    return pack_documents(docs, word_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a dataset, each result written before the next stage reads it."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
