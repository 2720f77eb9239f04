"""Profiles of the event data: repeated event ids and cheap daily reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import columns as C
from cartwheel.operators.transforms import trailing_window


def duplicate_event_ids(events: DataFrame, *, key: str = "event_id") -> DataFrame:
    """Ids on two or more rows, with their row count and distinct row count.

    ``distinct_rows`` compares whole rows, NULL equal to NULL and NaN equal
    to NaN, so 1 means the id only has exact repeats.  Rows are first
    counted per whole row, which collapses exact copies before the shuffle
    and spreads even a very hot id over many tasks by its distinct rows;
    the second aggregate then moves one partial row per id and task.
    """
    cols = events.columns
    per_row = events.filter(F.col(key).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_copies").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("occurrences") >= 2)
    )


def approx_daily_active_users(events: DataFrame, *, as_of=None, days: int = 30) -> DataFrame:
    """Events and estimated distinct users per date of a trailing window.

    The estimate is a HyperLogLog sketch per date merged across tasks, so
    its memory is fixed however many users a day has, with a relative
    standard error under 1%.
    """
    dated = events if "date" in events.columns else events.withColumn("date", C.utc_date("timestamp"))
    return (
        trailing_window(dated, as_of=as_of, days=days)
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            C.estimated_distinct("user_id").alias("approx_active_users"),
        )
    )
