"""Users who come back, by the week in which they first appeared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import columns as C


def retention_by_cohort(events: DataFrame) -> DataFrame:
    """Per week of first appearance and week since: users of the cohort, those active, and their share.

    Weeks start on Monday, UTC.  Rows without user or time do not count, and
    repeated rows change nothing: users are reduced to one row per week, by
    partial aggregation, before anything is compared.
    """
    date = C.utc_date("timestamp")
    weeks = events.where("user_id IS NOT NULL AND timestamp IS NOT NULL").select("user_id", F.date_sub(date, F.weekday(date)).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    active = (
        weeks.withColumn("cohort_week", first)
        .groupBy("cohort_week", F.expr("CAST(datediff(week, cohort_week) div 7 AS INT)").alias("week_number"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Everyone of a cohort is active in its first week.  One row for each two weeks is left here.
    everyone = F.max(F.when(F.col("week_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    users = active.withColumn("cohort_users", everyone)
    return users.select("cohort_week", "week_number", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))
