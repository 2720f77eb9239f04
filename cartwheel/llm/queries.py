"""The corpus operators over the tables of one dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.bpe import token_digests
from cartwheel.llm.exact_dedup import exact_duplicates
from cartwheel.llm.language_model import log_probabilities
from cartwheel.llm.link_trust import judge_urls
from cartwheel.llm.main_text import extract_main_text
from cartwheel.llm.ngram_join import similar_documents
from cartwheel.llm.packing import pack_documents
from cartwheel.llm.passage_dedup import remove_repeated_passages
from cartwheel.llm.personal_data import find_personal_data
from cartwheel.llm.token_alignment import align_tokens
from cartwheel.llm.toxicity import fit, score_toxicity
from cartwheel.llm.vector_search import nearest_vectors

#: Which parts of the web are blocked or allowed whatever links say: host, path, verdict.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def word_vocabulary() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(doc_id: str, folds: int) -> Column:
    """A fixed share of all documents: the checksum of the id, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    return extract_main_text(_table(spark, sf_dir, "pages"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    return exact_duplicates(_table(spark, sf_dir, "documents"))


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, learned without the held-out fifth of the labels."""
    docs = _table(spark, sf_dir, "documents")
    weights = fit(docs, _table(spark, sf_dir, "labels"), fold("doc_id", 5) != 0)
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return score_toxicity(docs, weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return remove_repeated_passages(_table(spark, sf_dir, "documents"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return judge_urls(_table(spark, sf_dir, "pages"), URL_RULES)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    return similar_documents(_table(spark, sf_dir, "documents"))


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return token_digests(_table(spark, sf_dir, "documents"), word_vocabulary())


def document_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents under a model of all but the held-out tenth."""
    return log_probabilities(_table(spark, sf_dir, "documents"), fold("doc_id", 10) == 0)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pack_documents(_table(spark, sf_dir, "documents"), word_vocabulary(), with_ids=False)


def aligned_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of the byte-level vocabulary and of the sentence pieces in TOKENIZER_DIR's folder meet."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    return align_tokens(_table(spark, sf_dir, "documents"), *paths)


def personal_data_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return find_personal_data(_table(spark, sf_dir, "documents"))
