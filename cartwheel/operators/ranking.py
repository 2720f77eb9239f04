"""Row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.plans.workspace import work_dir

_ROW_BITS = 33  # monotonically_increasing_id puts the partition above the row's place in it


def number_rows(df: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: 1, 2, 3... within each value of ``group`` (NULL is one), by ``order``, which must leave no ties.

    A window would sort a whole group in one task.  Here the rows are dealt out
    by ranges of group and order, so a large group spans many tasks; each
    numbers its own rows, and the sizes of the parts before it are added.  The
    dealt rows are written under the checkpoint folder first, since parts and
    their sizes must come from the same ranges.
    """
    spark, folder = df.sparkSession, work_dir(df.sparkSession, "ranking")
    by = [F.asc_nulls_first(group), *order]
    dealt = df.repartitionByRange(*by).sortWithinPartitions(*by)
    dealt.withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder).withColumn("_part", F.shiftright("_place", _ROW_BITS))
    # One row for each group and part that holds some of it.
    parts = stored.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    same = stored[group].eqNullSafe(parts["_group"]) & (stored["_part"] == parts["_of"])
    number = F.col("_place") - F.col("_first") + F.col("_before") + 1
    return stored.join(parts, same).select(*df.columns, number.alias(name))
