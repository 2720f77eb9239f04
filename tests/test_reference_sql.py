"""Each dataset query against its DuckDB statement over the same tables."""

from __future__ import annotations

import os

import pytest

from cartwheel.plans import jobs, over_dataset
from cartwheel.plans.reference_sql import load_sql, reference_sql
from tests.compare import duckdb_over

RUNS = {name: getattr(over_dataset, name) for name in reference_sql() if hasattr(over_dataset, name)}
RUNS.update(
    {
        "jdbc_append": jobs.warehouse_append_run,
        "load_row_counts": jobs.load_row_counts_run,
        "ingest_to_warehouse": jobs.ingest_to_warehouse_run,
        "landing_backfill": jobs.landing_backfill_run,
        "dq_quarantine_rows": jobs.quarantine_run,
        "star_schema_load": jobs.star_schema_run,
    }
)


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables in the test data folder")
    return folder, duckdb_over(folder)


def test_estimated_daily_users_within_five_percent(spark, sf001, duck):
    exact = {r[0]: (r[1], r[2]) for r in duck.sql(load_sql("exact_daily_active_users")).fetchall()}
    got = over_dataset.approx_daily_active_users(spark, sf001).collect()
    assert {r.date for r in got} == set(exact)
    for r in got:
        events, users = exact[r.date]
        assert r.total_events == events
        assert abs(r.approx_active_users - users) <= 0.05 * users
