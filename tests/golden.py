"""Ten small hand-made events with known report results.

The rows are made up for the tests.  They sit on the edges the reports care
about: a session crossing midnight, events just inside and just outside the
seven-day window, a future event with revenue but no purchase, a missing
user, and users on the value-band thresholds.  Reports use as_of 2024-01-30.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartwheel.functions.schema import EVENT_SCHEMA

AS_OF = dt.date(2024, 1, 30)


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


ROWS = [
    ("e01", "u1", "s1", "2024-01-30T10:00:00", "page_view", "p1", "Books", 20.0, "mobile", "c1", 0.0),
    ("e02", "u1", "s1", "2024-01-30T10:05:00", "add_to_cart", "p1", "Books", 20.0, "desktop", "c1", 0.0),
    ("e03", "u1", "s1", "2024-01-30T10:10:00", "purchase", "p1", "Books", 20.0, "desktop", "c1", 1000.0),
    ("e04", "u2", "s2", "2024-01-29T23:55:00", "page_view", "p2", "Books", 30.0, "tablet", None, 0.0),
    ("e05", "u2", "s2", "2024-01-30T00:05:00", "purchase", "p2", "Books", 50.0, "tablet", None, 500.0),
    ("e06", "u3", "s3", "2024-01-23T00:00:00", "purchase", "p3", "Home", 10.0, "mobile", "c2", 0.01),
    ("e07", "u4", "s4", "2024-01-22T23:59:59", "search", "p3", "Home", 10.0, "mobile", None, 0.0),
    ("e08", "u5", "s5", "2024-01-31T08:00:00", "ad_click", "p4", "Home", 40.0, "desktop", "c2", 25.0),
    ("e09", None, "s6", "2024-01-30T10:30:00", "page_view", None, "Home", None, "mobile", None, None),
    ("e10", "u6", "s7", "2023-12-30T12:00:00", "purchase", "p1", "Books", 20.0, "tablet", "c1", 499.99),
]


def events(spark: SparkSession, rows=ROWS) -> DataFrame:
    typed = [r[:3] + (_ts(r[3]) if r[3] else None,) + r[4:] for r in rows]
    return spark.createDataFrame(typed, EVENT_SCHEMA)
