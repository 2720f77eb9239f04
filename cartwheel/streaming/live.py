"""Continuous jobs over the record stream: the events table, rollups and rejects.

A redelivered record repeats its arrival time.  The events table is therefore
kept in buckets of arrival time, and a micro-batch compares its records with
those stored in the same buckets only.  The table itself is the memory of what
has been counted: no state grows with the stream, no watermark drops a late
record, and a batch that is repeated after a failure adds only what is missing.

Rollups are kept as totals for each bucket.  A batch counts the buckets that it
touched anew and publishes the sum of all buckets, so a record counts in its own
hour or date however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions import columns as C
from cartwheel.operators import quality
from cartwheel.operators.transforms import enrich_events
from cartwheel.streaming import codec

RECORD_KEY = ["shard_id", "sequence_number"]
BUCKET = "arrival_bucket"


class Rollup(NamedTuple):
    """Totals of events for each arrival bucket, and how the totals of several buckets become one."""

    partial: Callable[[DataFrame], DataFrame]
    merged: Callable[[DataFrame], DataFrame]


def _hourly(events: DataFrame) -> DataFrame:
    return events.groupBy(BUCKET, "date", "hour").agg(
        F.count(F.lit(1)).alias("total_events"),
        C.count_where(C.is_type("purchase")).alias("purchases"),
        C.count_where(C.is_type("page_view")).alias("page_views"),
        C.money_sum("revenue").alias("revenue"),
    )


def _hourly_sum(totals: DataFrame) -> DataFrame:
    counts = [F.sum(name).alias(name) for name in ("total_events", "purchases", "page_views")]
    return totals.groupBy("date", "hour").agg(*counts, C.money_sum("revenue").alias("revenue"))


def _daily(events: DataFrame) -> DataFrame:
    return events.groupBy(BUCKET, "date").agg(
        F.count(F.lit(1)).alias("total_events"),
        C.count_where(C.is_type("purchase")).alias("purchases"),
        F.hll_sketch_agg("user_id", C.SKETCH_LG_K).alias("users"),
    )


def _daily_sum(totals: DataFrame) -> DataFrame:
    return totals.groupBy("date").agg(
        F.sum("total_events").alias("total_events"),
        F.sum("purchases").alias("purchases"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_active_users"),
    )


def _suite_sum(totals: DataFrame) -> DataFrame:
    counts = [F.sum(name).alias(name) for name in ("element_count", "missing_count", "unexpected_count")]
    return totals.groupBy("rule", "column_name").agg(*counts, F.every("success").alias("success"))


#: Per UTC date and hour of event time: events, purchases, page views, revenue.
HOURLY = Rollup(_hourly, _hourly_sum)
#: Per UTC date: events, purchases and estimated distinct users, whose sketches have a fixed size.
DAILY = Rollup(_daily, _daily_sum)


def suite(rules=None) -> Rollup:
    """Per quality rule: elements, missing and unexpected values."""
    return Rollup(lambda events: quality.suite_results(events, rules, by=[BUCKET]), _suite_sum)


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def store_batch(records: DataFrame, root: str, rollups: Mapping[str, Rollup], bucket_hours: int = 1) -> None:
    """Add the new valid records of a batch to ``root/events`` and bring the rollups up to date."""
    spark = records.sparkSession
    typed = codec.valid_events(records, keep=(*RECORD_KEY, "arrival_ts"))
    bucket = F.floor(F.unix_seconds("arrival_ts") / (3600 * bucket_hours))
    events = enrich_events(typed, keep=(*RECORD_KEY, bucket.alias(BUCKET))).dropDuplicates(RECORD_KEY)
    # The buckets that a batch spans are few: those of its arrival times.
    touched = [row[0] for row in records.select(bucket).distinct().collect()]
    in_touched = F.col(BUCKET).isin([b for b in touched if b is not None]) | F.col(BUCKET).isNull()
    table = f"{root}/events"
    known = _stored(spark, table, events.schema).where(in_touched).select(RECORD_KEY)
    new = events.join(known, RECORD_KEY, "left_anti").select(events.columns)
    new.hint("rebalance", "date", BUCKET).write.mode("append").partitionBy("date", BUCKET).parquet(table)
    for name, rollup in rollups.items():
        partial = rollup.partial(_stored(spark, table, events.schema).where(in_touched))
        writer = partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BUCKET).parquet(f"{root}/{name}-by-arrival")
        rollup.merged(_stored(spark, f"{root}/{name}-by-arrival", partial.schema)).write.mode("overwrite").parquet(f"{root}/{name}")


def store_events(
    records: DataFrame,
    root: str,
    checkpoint: str,
    rollups: Mapping[str, Rollup] | None = None,
    *,
    bucket_hours: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the enriched events of a record stream in ``root/events``, each record once, and a table for each rollup.

    Each micro-batch reads the keys stored for the arrival hours that it spans
    and, for rollups, the events of those hours: choose ``bucket_hours`` so that
    a bucket is read quickly.  Keep it as it is for an existing table.
    """

    def each(batch: DataFrame, _number: int) -> None:
        # A stream's own session plans without adaptive execution, which only stateful operators need.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        store_batch(batch, root.rstrip("/"), rollups or {}, bucket_hours)

    return _started(records.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), available_now)


def write_rejects(records: DataFrame, reject_root: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Write the stream's records that cannot be read as events, with the reason.

    Each micro-batch goes to ``reject_root/batch=<id>``, replaced when the
    batch is replayed, so the checkpoint makes the output exactly once.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        rejected = codec.invalid_records(batch)
        rejected.select("shard_id", "sequence_number", "reason", "arrival_ts", "data").write.mode("overwrite").json(
            f"{reject_root.rstrip('/')}/batch={batch_id}"
        )

    return _started(records.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), available_now)


def _started(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
