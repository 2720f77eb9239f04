"""Connected components of a graph of links, found by Spark in a few joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.plans.workspace import work_dir


def _to_smallest(links: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them: the larger ones, or the smaller ones and itself."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if large:
        ends = ends.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    else:
        ends = ends.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
    smallest = ends.groupBy("node").agg(F.min("near").alias("low")).withColumn("low", F.least("node", "low"))
    joined = ends.join(smallest, "node")
    if large:
        moved = joined.where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.where("near > low").select(F.col("near").alias("a"), F.col("low").alias("b"))
        moved = moved.unionByName(smallest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node it is connected to.

    Alternates two steps that hang nodes on their smallest neighbour until every
    component is a star; the number of rounds grows with the logarithm of the
    longest chain.  Each round is written to the shared working folder.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    links.where("a <> b").select("a", "b").distinct().write.parquet(f"{folder}/0")
    state, step = None, 0
    while True:
        current = spark.read.parquet(f"{folder}/{step}")
        found = tuple(current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.bit_xor(F.xxhash64("a", "b"))).first())
        if found == state or not found[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state, step = found, step + 1
        _to_smallest(_to_smallest(current, large=True), large=False).write.parquet(f"{folder}/{step}")
