"""Products that the same sessions touch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of a session that one task pairs with as many others.
BLOCK = 1000


def products_seen_together(events: DataFrame, *, block: int = BLOCK) -> DataFrame:
    """For every two products, the sessions that touched both, and those that touched each.

    Rows without session or product do not count; repeated rows change nothing.
    The products of a long session are dealt into blocks of about ``block``, and
    each two blocks are paired by a task of their own, so every pair meets once
    and no session is too long.
    """
    touched = events.where("session_id IS NOT NULL AND product_id IS NOT NULL").select("session_id", "product_id").distinct()
    sizes = touched.groupBy("session_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = touched.join(sizes, "session_id", "left").select(
        "session_id",
        "product_id",
        F.coalesce("blocks", F.lit(1)).alias("blocks"),
        F.pmod(F.xxhash64("product_id"), F.coalesce("blocks", F.lit(1))).cast("int").alias("own"),
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = dealt.select("session_id", F.col("product_id").alias("product_a"), F.col("own").alias("block_a"), other.alias("block_b"))
    second = dealt.select("session_id", F.col("product_id").alias("product_b"), other.alias("block_a"), F.col("own").alias("block_b"))
    pairs = first.join(second, ["session_id", "block_a", "block_b"]).where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions_together"))
    alone = touched.groupBy("product_id").agg(F.count(F.lit(1)).alias("sessions"))
    for side in "ab":
        together = together.join(alone.select(F.col("product_id").alias(f"product_{side}"), F.col("sessions").alias(f"sessions_{side}")), f"product_{side}")
    return together.select("product_a", "product_b", "sessions_together", "sessions_a", "sessions_b")
