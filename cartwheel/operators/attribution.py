"""Purchases credited to the ad that their user clicked last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import columns as C


def last_touch_attribution(events: DataFrame, *, within_hours: int = 720) -> DataFrame:
    """Conversions and revenue per campaign of the last ``ad_click`` before each purchase.

    A click counts for purchases of its user up to ``within_hours`` later, both
    ends included; of clicks at the same time the smallest campaign wins.
    Purchases without such a click, user or time are credited to NULL.

    Clicks and purchases of a user meet in one stream ordered by time.  It is cut
    into hours, so the events of a very busy user spread over many tasks; the
    last click before an hour comes from one row per user and hour.
    """
    at = F.unix_micros("timestamp")
    moments = events.where(C.is_type("ad_click") | C.is_type("purchase")).select(
        "user_id",
        at.alias("at"),
        F.expr("unix_micros(timestamp) div 3600000000").alias("hour"),
        F.when(C.is_type("ad_click"), F.col("ad_campaign_id")).alias("campaign"),
        F.when(C.is_type("purchase"), F.lit(1)).alias("purchase"),
        F.when(C.is_type("purchase"), F.col("revenue")).alias("revenue"),
    )
    # What one user did at one instant is one row, however often it was delivered.
    moments = (
        moments.where("purchase = 1 OR (campaign IS NOT NULL AND user_id IS NOT NULL AND at IS NOT NULL)")
        .groupBy("user_id", "at", "hour")
        .agg(F.min("campaign").alias("campaign"), F.sum("purchase").alias("conversions"), C.money_sum("revenue").alias("revenue"))
    )
    known = moments.where("user_id IS NOT NULL AND at IS NOT NULL").withColumn(
        "touch", F.when(F.col("campaign").isNotNull(), F.struct("at", "campaign"))
    )
    in_hour = Window.partitionBy("user_id", "hour").orderBy("at")
    so_far = known.withColumn("touch", F.last("touch", ignorenulls=True).over(in_hour)).where("conversions IS NOT NULL")
    hours = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = known.groupBy("user_id", "hour").agg(F.max("touch").alias("latest"))
    before = before.select("user_id", "hour", F.last("latest", ignorenulls=True).over(hours).alias("earlier"))
    touch = F.coalesce("touch", "earlier")
    recent = F.when(F.col("at") - touch["at"] <= within_hours * C.MICROS_PER_HOUR, touch["campaign"])
    credited = so_far.join(before, ["user_id", "hour"]).select(recent.alias("ad_campaign_id"), "conversions", "revenue")
    lost = moments.where("conversions IS NOT NULL AND (user_id IS NULL OR at IS NULL)")
    return (
        credited.unionByName(lost.select(F.lit(None).cast("string").alias("ad_campaign_id"), "conversions", "revenue"))
        .groupBy("ad_campaign_id")
        .agg(F.sum("conversions").alias("conversions"), C.money_sum("revenue").alias("attributed_revenue"))
    )
