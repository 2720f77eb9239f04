"""Enrichment, the trailing date window and the two daily rollups.

These are the transform stage of the batch job.  Each takes and returns a
DataFrame, so they compose with ``DataFrame.transform`` and run unchanged on
streaming DataFrames where Spark allows the aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import columns as C
from cartwheel.functions.schema import EVENT_COLUMNS


def enrich_events(events: DataFrame, *, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Add ``date``, ``hour``, ``is_purchase`` and ``is_ad_driven``.

    Keeps every input row and the eleven typed columns unchanged; columns
    such as ``location`` or folder partitions are dropped, except those that
    ``keep`` names, which come first.  ``date`` and
    ``hour`` are the UTC date and hour of ``timestamp``.  ``is_purchase`` is 1
    only for the exact type ``purchase``; ``is_ad_driven`` is 1 for any
    non-NULL campaign, the empty string included.  Flags are never NULL.
    """
    return events.select(
        *keep,
        *[F.col(c) for c in EVENT_COLUMNS],
        C.utc_date("timestamp").alias("date"),
        C.utc_hour("timestamp").alias("hour"),
        C.flag(F.col("event_type") == "purchase").alias("is_purchase"),
        C.flag(F.col("ad_campaign_id").isNotNull()).alias("is_ad_driven"),
    )


def window_start(as_of=None, days: int = 7) -> dt.date | None:
    """First date of a trailing window: ``as_of`` minus ``days``."""
    if as_of is None:
        return None
    return C.as_date(as_of) - dt.timedelta(days=days)


def trailing_window(events: DataFrame, *, as_of=None, days: int = 7) -> DataFrame:
    """Keep events dated on or after ``as_of`` minus ``days``; no upper bound.

    The window holds ``days + 1`` dates and later (future) dates pass.  Rows
    without a date drop.  ``as_of`` defaults to the current date.

    The bound is stated on ``timestamp`` when the frame has one, so the
    filter reaches the Parquet scan as a pushed predicate; on a table
    partitioned by ``date`` the same bound on ``date`` prunes partitions.
    """
    cols = set(events.columns)
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).date()
    start = window_start(as_of, days)
    start_date = F.lit(start)
    start_ts = F.lit(C.utc_midnight(start))
    if "timestamp" in cols:
        events = events.filter(F.col("timestamp") >= start_ts)
    if "date" in cols:
        events = events.filter(F.col("date") >= start_date)
    return events


def _earliest(value: str):
    """Value of the group's earliest row by timestamp, then event_id, NULLs last."""
    order = F.struct(
        F.col("timestamp").isNull(),
        F.col("timestamp"),
        F.col("event_id").isNull(),
        F.col("event_id"),
        F.col(value).isNull(),
        F.col(value),
    )
    return F.min_by(F.col(value), order)


def session_metrics(enriched: DataFrame) -> DataFrame:
    """One row per (user_id, session_id, date); NULL is a group value.

    A session that crosses midnight gives two rows.  ``device_type`` is that
    of the group's earliest event.
    """
    return enriched.groupBy("user_id", "session_id", "date").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.sum("is_purchase").cast("bigint").alias("purchases"),
        C.money_sum("revenue").alias("session_revenue"),
        F.count_distinct("product_id").alias("unique_products_viewed"),
        _earliest("device_type").alias("device_type"),
    )


def product_metrics(enriched: DataFrame) -> DataFrame:
    """One row per (product_id, category, date); NULL is a group value.

    ``total_views`` counts events of every type and ``conversion_rate`` is
    purchases over those events as an unrounded fraction.
    """
    return (
        enriched.groupBy("product_id", "category", "date")
        .agg(
            F.count(F.lit(1)).alias("total_views"),
            F.sum("is_purchase").cast("bigint").alias("total_purchases"),
            C.money_sum("revenue").alias("total_revenue"),
            F.avg("price").alias("avg_price"),
        )
        .withColumn(
            "conversion_rate",
            F.try_divide(F.col("total_purchases").cast("double"), F.col("total_views").cast("double")),
        )
    )
