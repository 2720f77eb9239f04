"""The seven storefront reports over the enriched events table.

Each report reads enriched events (the shape of ``analytics.events``), so it
runs over a warehouse table, a Parquet folder or a freshly enriched frame
alike.  Windows are trailing: dates on or after ``as_of`` minus ``days``,
with no upper bound.  Money sums are exact to the cent; percentages are
``pct(n, d) = round(n / d * 100, 2)`` and NULL for a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import columns as C
from cartwheel.operators.ranking import number_rows
from cartwheel.operators.transforms import trailing_window

# Value bands of the customer segmentation, highest first.
HIGH_VALUE_FLOOR = 1000
MEDIUM_VALUE_FLOOR = 500

# Funnel steps in report order, with the event type that reaches each.
FUNNEL_STEPS = [
    ("Page View", "page_view"),
    ("Search", "search"),
    ("Add to Cart", "add_to_cart"),
    ("Purchase", "purchase"),
]


def _users() -> F.Column:
    return F.count_distinct("user_id")


def daily_conversion(events: DataFrame, *, as_of=None, days: int = 30) -> DataFrame:
    """Daily active users, revenue, purchases, page views and conversion.

    ``conversion_rate_pct`` is purchases per page view and can pass 100.
    Newest date first.
    """
    return (
        trailing_window(events, as_of=as_of, days=days)
        .groupBy("date")
        .agg(
            _users().alias("daily_active_users"),
            C.money_sum("revenue").alias("total_revenue"),
            C.count_where(C.is_type("purchase")).alias("total_purchases"),
            C.count_where(C.is_type("page_view")).alias("total_page_views"),
        )
        .withColumn("conversion_rate_pct", C.pct("total_purchases", "total_page_views"))
        .orderBy(F.col("date").desc())
    )


def _by_revenue() -> tuple[Column, Column]:
    """How products rank within their category: by revenue, highest first, NULL last; then by product, NULL last."""
    return F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()


def _product_totals(events: DataFrame, as_of, days: int) -> DataFrame:
    return (
        trailing_window(events, as_of=as_of, days=days)
        .groupBy("category", "product_id")
        .agg(
            C.money_sum("revenue").alias("total_revenue"),
            C.count_where(C.is_type("purchase")).alias("purchases"),
            F.count(F.lit(1)).alias("total_interactions"),
        )
    )


def product_performance(events: DataFrame, *, as_of=None, days: int = 7) -> DataFrame:
    """Revenue, purchases and interactions per (category, product_id), ranked.

    ``rank_in_category`` numbers products by revenue, highest first, NULL
    revenue last; ties go to the lower ``product_id``, a NULL one last.  Many
    tasks share a large category, so the totals are computed when this is called.
    """
    ranked = number_rows(_product_totals(events, as_of, days), "category", _by_revenue(), "rank_in_category")
    return ranked.withColumn("rank_in_category", F.col("rank_in_category").cast("int"))


def top_products_by_category(events: DataFrame, *, as_of=None, days: int = 7, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue products of each category, with conversion.

    Comparing the rank with a literal lets Spark plan a per-partition group
    limit before the shuffle, so only ``k`` rows per category and task move.
    """
    rank = F.row_number().over(Window.partitionBy("category").orderBy(*_by_revenue()))
    return (
        _product_totals(events, as_of, days)
        .withColumn("rank_in_category", rank)
        .filter(F.col("rank_in_category") <= k)
        .select(
            "category",
            "product_id",
            "total_revenue",
            "purchases",
            "total_interactions",
            C.pct("purchases", "total_interactions").alias("conversion_rate"),
        )
        .orderBy(
            F.col("category").asc_nulls_last(),
            F.col("total_revenue").desc_nulls_last(),
            F.col("product_id").asc_nulls_last(),
        )
    )


def segment_of(value: F.Column) -> F.Column:
    """Value band: High from 1000, Medium from 500, Low above 0, else Browser."""
    return (
        F.when(value >= HIGH_VALUE_FLOOR, F.lit("High Value"))
        .when(value >= MEDIUM_VALUE_FLOOR, F.lit("Medium Value"))
        .when(value > 0, F.lit("Low Value"))
        .otherwise(F.lit("Browser"))
    )


def user_segments(events: DataFrame) -> DataFrame:
    """Lifetime value, sessions, purchases, last activity and band per user.

    All events count, with no window; NULL users form one row.
    """
    return (
        events.groupBy("user_id")
        .agg(
            F.count_distinct("session_id").alias("total_sessions"),
            C.money_sum("revenue").alias("lifetime_value"),
            C.count_where(C.is_type("purchase")).alias("total_purchases"),
            F.max("date").alias("last_activity_date"),
        )
        .withColumn("customer_segment", segment_of(F.col("lifetime_value")))
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Size and mean value, purchases and sessions of each band present."""
    return (
        segments.groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("user_count"),
            F.avg("lifetime_value").alias("avg_lifetime_value"),
            F.avg(F.col("total_purchases").cast("double")).alias("avg_purchases"),
            F.avg(F.col("total_sessions").cast("double")).alias("avg_sessions"),
        )
        .orderBy(F.col("avg_lifetime_value").desc_nulls_last(), F.col("customer_segment"))
    )


def campaign_effectiveness(
    events: DataFrame, *, as_of=None, days: int = 30, min_interactions: int = 100
) -> DataFrame:
    """Reach, revenue and conversion of campaigns with enough interactions.

    Attribution is the event's own campaign; the empty string is a campaign.
    """
    per_campaign = (
        trailing_window(events, as_of=as_of, days=days)
        .filter(F.col("ad_campaign_id").isNotNull())
        .groupBy("ad_campaign_id")
        .agg(
            _users().alias("unique_users_reached"),
            F.count(F.lit(1)).alias("total_ad_interactions"),
            C.money_sum("revenue").alias("attributed_revenue"),
            C.count_where(C.is_type("purchase")).alias("conversions"),
        )
        .filter(F.col("total_ad_interactions") >= min_interactions)
    )
    # Revenue per interaction divides exact cents as a decimal, so the half-up
    # rounding sees the true quotient.
    revenue, interactions = F.col("attributed_revenue"), F.col("total_ad_interactions")
    exact = F.round(F.round(revenue * 100).try_cast("decimal(20,0)") / interactions.cast("decimal(20,0)") / 100, 2)
    per_interaction = F.coalesce(exact.cast("double"), F.round(revenue / interactions, 2))
    return (
        per_campaign.select(
            "ad_campaign_id",
            "unique_users_reached",
            "total_ad_interactions",
            "attributed_revenue",
            "conversions",
            per_interaction.alias("revenue_per_interaction"),
            C.pct("conversions", "total_ad_interactions").alias("conversion_rate_pct"),
        )
        .orderBy(F.col("attributed_revenue").desc_nulls_last(), F.col("ad_campaign_id"))
    )


def campaign_daily_rollup(events: DataFrame) -> DataFrame:
    """Interactions, reach and revenue per campaign and date: the daily series behind :func:`campaign_effectiveness`.

    Every campaign and date stays, however few its rows; NULL is a date of its own.
    """
    return events.filter(F.col("ad_campaign_id").isNotNull()).groupBy("ad_campaign_id", "date").agg(
        F.count(F.lit(1)).alias("total_ad_interactions"),
        _users().alias("unique_users_reached"),
        C.money_sum("revenue").alias("attributed_revenue"),
    )


def device_performance(events: DataFrame, *, as_of=None, days: int = 7) -> DataFrame:
    """Users, mean revenue per event, purchases, page views and conversion per device.

    Device values group as written; ``avg_revenue_per_user`` is a mean per
    event over rows with revenue.
    """
    return (
        trailing_window(events, as_of=as_of, days=days)
        .groupBy("device_type")
        .agg(
            _users().alias("unique_users"),
            C.money_mean("revenue").alias("avg_revenue_per_user"),
            C.count_where(C.is_type("purchase")).alias("purchases"),
            C.count_where(C.is_type("page_view")).alias("page_views"),
        )
        .withColumn("conversion_rate", C.pct("purchases", "page_views"))
        .orderBy(F.col("avg_revenue_per_user").desc_nulls_last(), F.col("device_type").asc_nulls_last())
    )


def hourly_traffic(events: DataFrame, *, as_of=None, days: int = 7) -> DataFrame:
    """Traffic, users and revenue by UTC hour of day, pooled across days."""
    return (
        trailing_window(events, as_of=as_of, days=days)
        .groupBy(C.utc_hour("timestamp").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            _users().alias("unique_users"),
            C.money_sum("revenue").alias("hourly_revenue"),
            C.money_mean("revenue").alias("avg_revenue_per_event"),
        )
        .orderBy("hour_of_day")
    )


def session_funnel(events: DataFrame, *, as_of=None, days: int = 7) -> DataFrame:
    """Per (session_id, user_id): which funnel steps it reached, and revenue.

    Steps are independent and unordered; a session that crosses midnight
    inside the window is one row.
    """
    reached = [
        F.max(C.flag(C.is_type(event_type))).cast("int").alias(f"has_{event_type}")
        for _, event_type in FUNNEL_STEPS
    ]
    return (
        trailing_window(events, as_of=as_of, days=days)
        .groupBy("session_id", "user_id")
        .agg(*reached, C.money_sum("revenue").alias("session_revenue"))
    )


def funnel_summary(funnel: DataFrame) -> DataFrame:
    """Sessions reaching each funnel step and their share of all sessions.

    One global aggregate feeds all four rows, so the funnel is read once.
    Sessions reaching no step still count in the total; with no sessions the
    four rows carry NULL measures.
    """
    totals = funnel.agg(
        F.count(F.lit(1)).alias("_sessions"),
        *[F.sum(f"has_{event_type}").cast("bigint").alias(f"_n{i}") for i, (_, event_type) in enumerate(FUNNEL_STEPS)],
    )
    steps = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("_step"), F.lit(label).alias("funnel_step"), F.col(f"_n{i}").alias("sessions_count"))
                for i, (label, _) in enumerate(FUNNEL_STEPS)
            ]
        )
    )
    return (
        totals.select("_sessions", steps.alias("s"))
        .select(
            "s._step",
            "s.funnel_step",
            "s.sessions_count",
            C.pct(F.col("s.sessions_count"), F.col("_sessions")).alias("percentage"),
        )
        .orderBy("_step")
        .drop("_step")
    )
