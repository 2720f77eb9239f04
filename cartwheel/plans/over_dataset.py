"""Runs of the operators over a dataset folder.

A dataset folder holds one Parquet table per name: ``storefront_events``
(typed events), ``stream_records`` (records taken off the event stream),
``raw_zone_files`` (the raw zone's object listing), ``event_batches``
(uploaded batch files) and ``quality_rules``.  Each function here takes a
session and the folder, reads what it needs and returns the operator's
result as a lazy DataFrame.

The sample quarter the bundled data covers ends on 2024-03-31, so reports
anchor their trailing windows there; drift compares the second half of the
quarter, from 2024-02-15, with the first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartwheel.functions.schema import WIRE_COLUMNS
from cartwheel.operators import attribution, baskets, cohorts, drift, profiling, quality, reports, transforms
from cartwheel.sources import raw_zone
from cartwheel.streaming import codec

AS_OF = dt.date(2024, 3, 31)
DRIFT_CUTOFF = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def storefront_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed events with their wire columns, in wire order."""
    return read_table(spark, data_dir, "storefront_events").select(*WIRE_COLUMNS)


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.enrich_events(storefront_events(spark, data_dir))


# ------------------------------------------------------------- transforms ----


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(spark, data_dir)


def trailing_window(spark: SparkSession, data_dir: str, *, as_of=AS_OF, days: int = 7) -> DataFrame:
    return transforms.trailing_window(enriched(spark, data_dir), as_of=as_of, days=days)


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.session_metrics(enriched(spark, data_dir))


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.product_metrics(enriched(spark, data_dir))


def dq_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.load_gate(storefront_events(spark, data_dir))


# ---------------------------------------------------------------- reports ----


def daily_conversion(spark: SparkSession, data_dir: str, *, as_of=AS_OF) -> DataFrame:
    return reports.daily_conversion(enriched(spark, data_dir), as_of=as_of)


def product_performance(spark: SparkSession, data_dir: str, *, as_of=AS_OF) -> DataFrame:
    return reports.product_performance(enriched(spark, data_dir), as_of=as_of)


def top_products_by_category(spark: SparkSession, data_dir: str, *, as_of=AS_OF) -> DataFrame:
    return reports.top_products_by_category(enriched(spark, data_dir), as_of=as_of)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_segments(enriched(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_summary(reports.user_segments(enriched(spark, data_dir)))


def campaign_effectiveness(spark: SparkSession, data_dir: str, *, as_of=AS_OF) -> DataFrame:
    return reports.campaign_effectiveness(enriched(spark, data_dir), as_of=as_of)


def campaign_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.campaign_daily_rollup(enriched(spark, data_dir))


def device_performance(spark: SparkSession, data_dir: str, *, as_of=AS_OF) -> DataFrame:
    return reports.device_performance(enriched(spark, data_dir), as_of=as_of)


def hourly_traffic(spark: SparkSession, data_dir: str, *, as_of=AS_OF) -> DataFrame:
    return reports.hourly_traffic(enriched(spark, data_dir), as_of=as_of)


def session_funnel(spark: SparkSession, data_dir: str, *, as_of=AS_OF) -> DataFrame:
    return reports.session_funnel(enriched(spark, data_dir), as_of=as_of)


def funnel_summary(spark: SparkSession, data_dir: str, *, as_of=AS_OF) -> DataFrame:
    return reports.funnel_summary(reports.session_funnel(enriched(spark, data_dir), as_of=as_of))


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.last_touch_attribution(storefront_events(spark, data_dir))


def products_seen_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_seen_together(storefront_events(spark, data_dir))


def retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_by_cohort(storefront_events(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str, *, as_of=AS_OF) -> DataFrame:
    return profiling.approx_daily_active_users(enriched(spark, data_dir), as_of=as_of, days=30)


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_event_ids(storefront_events(spark, data_dir))


# ---------------------------------------------------------------- quality ----


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.not_null_results(storefront_events(spark, data_dir))


def dq_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.in_set_results(storefront_events(spark, data_dir))


def dq_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.in_range_results(storefront_events(spark, data_dir))


def dq_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.freshness_results(storefront_events(spark, data_dir))


def dq_suite_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.suite_results(storefront_events(spark, data_dir))


def dq_suite_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.suite_summary(quality.suite_results(storefront_events(spark, data_dir)))


def dq_rules_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rules_table_results(storefront_events(spark, data_dir), read_table(spark, data_dir, "quality_rules"))


def dq_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_rows(storefront_events(spark, data_dir))


# ------------------------------------------------------------------ drift ----


def _drift_sides(spark: SparkSession, data_dir: str):
    return drift.split_by_time(storefront_events(spark, data_dir), DRIFT_CUTOFF)


def drift_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline, current = _drift_sides(spark, data_dir)
    return drift.drift_mean(current, baseline)


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.value_distribution(storefront_events(spark, data_dir))


def drift_kl(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline, current = _drift_sides(spark, data_dir)
    return drift.drift_kl(current, baseline)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline, current = _drift_sides(spark, data_dir)
    return drift.drift_report(current, baseline)


def drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline, current = drift.split_by_time(enriched(spark, data_dir), DRIFT_CUTOFF)
    return drift.drift_by_day(current, baseline)


# ------------------------------------------------------------ stream codec ----


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_records")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return codec.encode_messages(storefront_events(spark, data_dir))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return codec.decode_messages(stream_records(spark, data_dir))


def landing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return codec.landing_partitions(stream_records(spark, data_dir))


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return codec.rejected_records(stream_records(spark, data_dir))


def late_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return codec.late_event_summary(stream_records(spark, data_dir))



# --------------------------------------------------------- raw-zone listing ----


def raw_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw zone's object listing: path, body and landing time."""
    return read_table(spark, data_dir, "raw_zone_files").select("path", "body", "landed_ts")


def raw_zone_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_zone.partition_counts(raw_objects(spark, data_dir))


def raw_zone_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_zone.partition_audit(raw_objects(spark, data_dir))


def raw_zone_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_zone.quarantine_objects(raw_objects(spark, data_dir))
