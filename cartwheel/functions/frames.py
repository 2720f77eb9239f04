"""Helpers for whole DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """The same rows dealt evenly to tasks, by ``keys`` if given: for costly work on each row.

    Spark may split a Parquet file into many partitions, but the rows of a row
    group all go to one of them, so a table of a million rows can end up in a
    single task.
    """
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, *keys)
