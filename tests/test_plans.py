"""Physical plans: pushed filters, single scans, group limits, no Python rows."""

from __future__ import annotations

import pytest

from cartwheel.operators import quality, reports, transforms
from cartwheel.plans import over_dataset
from cartwheel.operators import profiling


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def events(spark, sf001):
    return over_dataset.enriched(spark, sf001)


def test_window_filter_reaches_the_scan(events):
    plan = plan_of(transforms.trailing_window(events, as_of="2024-03-31", days=7))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in plan


def test_reports_read_only_needed_columns(events):
    plan = plan_of(reports.hourly_traffic(events, as_of="2024-03-31"))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "category" not in schema and "location" not in schema and "revenue" in schema


def test_top_k_is_a_group_limit(events):
    assert "WindowGroupLimit" in plan_of(reports.top_products_by_category(events, as_of="2024-03-31"))


@pytest.mark.parametrize(
    "build",
    [
        lambda e: reports.funnel_summary(reports.session_funnel(e, as_of="2024-03-31")),
        lambda e: quality.suite_results(e),
        lambda e: quality.suite_summary(quality.suite_results(e)),
    ],
)
def test_one_scan(events, build):
    assert plan_of(build(events)).count("FileScan parquet") == 1


@pytest.mark.parametrize(
    "build",
    [
        lambda e: reports.daily_conversion(e, as_of="2024-03-31"),
        lambda e: reports.segment_summary(reports.user_segments(e)),
        lambda e: quality.quarantine_rows(e),
        lambda e: transforms.session_metrics(e),
    ],
)
def test_no_python_in_the_plan(events, build):
    plan = plan_of(build(events))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_duplicate_ids_aggregate_before_each_shuffle(spark, sf001):
    plan = plan_of(profiling.duplicate_event_ids(over_dataset.storefront_events(spark, sf001)))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_count" in plan


def test_reports_prune_date_partitions_of_a_loaded_table(spark, tmp_dir):
    import os

    from cartwheel.sources.warehouse import FileWarehouse
    from tests import golden

    warehouse = FileWarehouse(os.path.join(tmp_dir, "warehouse"))
    warehouse.append("events", transforms.enrich_events(golden.events(spark)))
    plan = plan_of(reports.device_performance(warehouse.read(spark, "events"), as_of=golden.AS_OF))
    assert "PartitionFilters: [isnotnull(date" in plan and "2024-01-23" in plan
