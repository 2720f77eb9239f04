"""Exact search for the most similar vectors, by tiles.

Vectors are packed into blocks of rows.  Every block of queries meets every
block of candidates once, as one matrix product; only the best candidates of
each query leave the tile.  The lists of a block of queries are then merged in
a tree, a few at a time, so no task holds more than a few blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.plans.workspace import work_dir

#: Vectors in a block, and lists merged at once.
BLOCK, FAN_IN = 4096, 16

#: Score of what is no candidate.
NONE = np.iinfo(np.int64).min

LISTS = "queries int, shard int, query_row array<bigint>, query_id array<bigint>, best_id array<bigint>, best_score array<bigint>"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Whole numbers as a matrix, zeros filling up short vectors; of a type in which products are exact."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact: as doubles where they can hold them, else as Python numbers kept in the range of a long."""
    bound = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if bound < 2**53:
        return (queries @ candidates.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(queries) @ exact(candidates).T, -(2**63), 2**63 - 1).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the k highest scores, ties to earlier columns; scores of NONE come last."""
    if scores.shape[1] > 4 * k and np.abs(scores[scores != NONE]).max(initial=0) < 2**62 // scores.shape[1]:
        # One number orders by score, then by column: the selection need not sort whole rows.
        order = np.where(scores == NONE, 0, scores) * scores.shape[1] - np.arange(scores.shape[1])
        chosen = np.argpartition(np.where(scores == NONE, NONE, order), -k, axis=1)[:, -k:]
        chosen.sort(axis=1)
        ids, scores = np.take_along_axis(ids, chosen, 1), np.take_along_axis(scores, chosen, 1)
    order = np.argsort(-np.maximum(scores, NONE + 1), axis=1, kind="stable")[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def _lists(key: tuple, query_rows: np.ndarray, query_ids: np.ndarray, found: tuple[np.ndarray, np.ndarray]) -> pd.DataFrame:
    columns = {"query_row": query_rows, "query_id": query_ids, "best_id": found[0].ravel(), "best_score": found[1].ravel()}
    return pd.DataFrame({"queries": [key[0]], "shard": [key[1]], **{name: [values] for name, values in columns.items()}})


def _tile(k: int):
    def run(key: tuple, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(candidates):
            return pd.DataFrame(columns=["queries", "shard", "query_row", "query_id", "best_id", "best_score"])
        candidates = candidates.sort_values("id")
        width = int(max(queries["vector"].str.len().max(), candidates["vector"].str.len().max()))
        query_rows, ids = queries["row"].to_numpy(), candidates["id"].to_numpy()
        scores = products(_matrix(queries["vector"], width), _matrix(candidates["vector"], width))
        scores[query_rows[:, None] == candidates["row"].to_numpy()[None, :]] = NONE
        return _lists(key, query_rows, queries["id"].to_numpy(), best(scores, np.broadcast_to(ids, scores.shape), k))

    return run


def _merge(k: int):
    def run(key: tuple, lists: pd.DataFrame) -> pd.DataFrame:
        stacked = []
        for row in lists.itertuples():
            own = np.argsort(row.query_row)
            stacked.append([np.asarray(x).reshape(len(own), -1)[own] for x in (row.best_id, row.best_score)])
        ids, scores = (np.hstack(x) for x in zip(*stacked))
        by_id = np.argsort(ids, axis=1, kind="stable")
        found = best(np.take_along_axis(scores, by_id, 1), np.take_along_axis(ids, by_id, 1), k)
        first = lists.iloc[0]
        own = np.argsort(first["query_row"])
        return _lists(key, first["query_row"][own], first["query_id"][own], found)

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, block: int = BLOCK) -> DataFrame:
    """The k best other rows of ``vectors`` (vec_id, embedding; other columns are ignored) for every query row.

    Components x count as floor(scale * x).  The score is the inner product,
    missing components of a shorter vector counting as 0; ties go to the smaller
    vec_id.  Returns query_id, rank (from 1), vec_id and score.  Rows whose
    vec_id or vector is null, or whose vector holds a null or non-finite
    component, take no part.  Rows that repeat a vec_id are rows like any other:
    each is a candidate of the others, and has a list of its own if it is a
    query.  ``block`` is the number of vectors on each side of a tile.  An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "vector-search")
    floored = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
        .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").alias("id"), floored.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
        .write.parquet(folder)
    )
    rows = spark.read.parquet(folder)
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, tiles = max(1, -(-n // block)), max(1, -(-n_queries // block))
    number = lambda parts: F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = rows.where("is_query").select("row", "id", "vector", number(tiles).alias("queries"), every(shards).alias("shard"))
    given = spark.read.parquet(folder).select("row", "id", "vector", number(shards).alias("shard"), every(tiles).alias("queries"))
    lists = asked.groupBy("queries", "shard").cogroup(given.groupBy("queries", "shard")).applyInPandas(_tile(k), LISTS)
    while shards > 1:
        shards = -(-shards // FAN_IN)
        lists = lists.withColumn("shard", (F.col("shard") / FAN_IN).cast("int")).groupBy("queries", "shard").applyInPandas(_merge(k), LISTS)
    per_query = F.expr("size(best_id) DIV size(query_id)")
    return (
        lists.withColumn("width", per_query)
        .select("best_id", "best_score", "width", F.posexplode("query_id").alias("row", "query_id"))
        .select("query_id", F.posexplode(F.expr("arrays_zip(slice(best_id, row * width + 1, width), slice(best_score, row * width + 1, width))")).alias("place", "hit"))
        .select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.0").alias("vec_id"), F.col("hit.1").alias("score"))
        .where(F.col("score") > NONE)
    )
