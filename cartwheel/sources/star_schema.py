"""The events as a star schema: one fact table and six dimensions in a warehouse."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import columns as C
from cartwheel.sources.warehouse import Warehouse, load_tables

#: The columns of each dimension; a combination of their values, NULLs included, is one member.
DIMENSIONS = {
    "users": ("user_id",),
    "products": ("product_id", "category"),
    "campaigns": ("ad_campaign_id",),
    "devices": ("device_type",),
    "places": ("country", "city"),
    "dates": ("date",),
}
MEASURES = ("event_id", "timestamp", "event_type", "price", "revenue")


def member_key(columns: tuple[str, ...]) -> Column:
    """The key of a member: a 128-bit digest of its values.

    It depends on the values alone, so every load and every task gives the same
    member the same key without asking the others.
    """
    return F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def load_star_schema(spark: SparkSession, events: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Add new members to the dimensions, then the events to the fact table; return the rows written to each.

    ``events`` are typed events with ``location``.  Dimensions come first, so
    that every key in the fact table exists in its dimension.
    """
    flat = events.select(
        *MEASURES, "user_id", "product_id", "category", "ad_campaign_id", "device_type",
        F.col("location.country").alias("country"), F.col("location.city").alias("city"), C.utc_date("timestamp").alias("date"),
    )
    counts = {}
    for name, columns in DIMENSIONS.items():
        members = flat.select(*columns).distinct().select(member_key(columns).alias(f"{name}_key"), *columns)
        try:
            stored = warehouse.read(spark, name).select(f"{name}_key")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            members = members.join(stored, f"{name}_key", "left_anti")
        counts |= load_tables({name: members}, warehouse)
    keys = [member_key(columns).alias(f"{name}_key") for name, columns in DIMENSIONS.items()]
    return counts | load_tables({"event_facts": flat.select(*MEASURES, *keys)}, warehouse)


def read_star_schema(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Every fact with the values of its members."""
    rows = warehouse.read(spark, "event_facts")
    for name in DIMENSIONS:
        rows = rows.join(warehouse.read(spark, name), f"{name}_key")
    return rows.select(*MEASURES, *[column for columns in DIMENSIONS.values() for column in columns])
