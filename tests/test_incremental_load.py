"""Loads of new raw files only. All events are made up."""

import datetime as dt
import json
import os
from dataclasses import dataclass, field

import pytest

from cartwheel.operators.quality import EmptyInputError
from cartwheel.plans import jobs
from cartwheel.sources import raw_zone
from cartwheel.sources.warehouse import FileWarehouse, Warehouse, date_predicates

TABLES = ("events", "session_metrics", "product_metrics")


def _land(spark, root, events):
    rows = []
    for number, time, product, price in events:
        body = json.dumps({"event_id": f"e{number}", "user_id": "u", "session_id": "s", "timestamp": time, "event_type": "purchase", "product_id": product, "price": price, "revenue": price})
        rows.append((f"year={time[:4]}/month={time[5:7]}/day={time[8:10]}/hour={time[11:13]}/{number}.json", body))
    raw_zone.write_objects(spark.createDataFrame(rows, "path string, body string"), root).count()


FIRST = [(1, "2024-02-01T10:00:00", "p", 1.5), (2, "2024-02-02T10:00:00", "p", 2.0), (3, "2024-02-03T10:00:00", None, None)]
LATER = [(4, "2024-02-01T11:00:00", "p", 4.0), (5, "1999-01-01T00:00:00", "q", 1.0), (6, "2024-02-05T00:00:00", "p", 1.0)]


def _rows(spark, warehouse, table, columns):
    return sorted(map(str, warehouse.read(spark, table).select(columns).collect()))


def test_two_loads_equal_one(spark, tmp_dir):
    root, ledger, warehouse, whole = f"{tmp_dir}/raw", f"{tmp_dir}/ledger", FileWarehouse(f"{tmp_dir}/parts"), FileWarehouse(f"{tmp_dir}/whole")
    _land(spark, root, FIRST)
    assert {r.table_name: r.row_count for r in jobs.incremental_job(spark, root, warehouse, ledger).collect()} == dict(zip(TABLES, (3, 3, 3)))
    untouched = os.listdir(f"{warehouse.location('product_metrics')}/date=2024-02-02")
    _land(spark, root, LATER)
    # The late event joins its group; a stray clock costs one date.
    assert {r.table_name: r.row_count for r in jobs.incremental_job(spark, root, warehouse, ledger).collect()} == dict(zip(TABLES, (3, 3, 3)))
    assert os.listdir(f"{warehouse.location('product_metrics')}/date=2024-02-02") == untouched
    jobs.etl_job(spark, root, whole)
    for table in TABLES:
        columns = whole.read(spark, table).columns
        assert _rows(spark, warehouse, table, columns) == _rows(spark, whole, table, columns)
    before = sorted(os.walk(warehouse.root))
    with pytest.raises(EmptyInputError):
        jobs.incremental_job(spark, root, warehouse, ledger)
    assert sorted(os.walk(warehouse.root)) == before


def test_an_interrupted_load_is_repeated(spark, tmp_dir, monkeypatch):
    root, ledger, warehouse = f"{tmp_dir}/raw", f"{tmp_dir}/ledger", FileWarehouse(f"{tmp_dir}/warehouse")
    _land(spark, root, FIRST)
    jobs.incremental_job(spark, root, warehouse, ledger)
    _land(spark, root, LATER)

    def fail(*_args, **_kwargs):
        raise RuntimeError("lost in the middle")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "load_tables", fail)
        with pytest.raises(Exception, match="lost in the middle"):
            jobs.incremental_job(spark, root, warehouse, ledger)
    assert warehouse.read(spark, "events").count() == 6
    jobs.incremental_job(spark, root, warehouse, ledger)
    assert sorted(r.event_id for r in warehouse.read(spark, "events").collect()) == [f"e{i}" for i in range(1, 7)]
    assert sum(r.total_views for r in warehouse.read(spark, "product_metrics").collect()) == 6


@dataclass
class Appending(Warehouse):
    """Keeps rows in memory and can only append, as a database does."""

    tables: dict = field(default_factory=dict)

    def append(self, table, df):
        self.tables.setdefault(table, []).extend(df.collect())


def test_a_warehouse_that_only_appends(spark, tmp_dir):
    root, warehouse = f"{tmp_dir}/raw", Appending()
    for events in (FIRST, LATER):
        _land(spark, root, events)
        jobs.incremental_job(spark, root, warehouse, f"{tmp_dir}/ledger")
    assert len(warehouse.tables["events"]) == 6 and sum(r.total_views for r in warehouse.tables["product_metrics"]) == 6


def test_ranges_of_dates_cover_every_row_once():
    import duckdb

    first, last = dt.date(2024, 1, 1), dt.date(2024, 3, 31)
    for parts in (1, 7, 200):
        total = " + ".join(f"coalesce(CAST({p} AS INT), 0)" for p in (f"({x})" for x in date_predicates(first, last, parts)))
        days = "SELECT CAST(range AS DATE) AS date FROM range(DATE '2023-12-01', DATE '2024-05-01', INTERVAL 1 DAY) UNION ALL SELECT NULL"
        assert duckdb.sql(f"SELECT min({total}), max({total}) FROM ({days})").fetchall() == [(1, 1)]


def test_a_file_with_an_old_time_is_loaded_too(spark, tmp_dir):
    root, ledger, warehouse = f"{tmp_dir}/raw", f"{tmp_dir}/ledger", FileWarehouse(f"{tmp_dir}/warehouse")
    _land(spark, root, FIRST)
    jobs.incremental_job(spark, root, warehouse, ledger)
    _land(spark, root, LATER)
    os.utime(f"{root}/year=1999/month=01/day=01/hour=00/5.json", (0, 0))
    jobs.incremental_job(spark, root, warehouse, ledger)
    assert warehouse.read(spark, "events").count() == 6
