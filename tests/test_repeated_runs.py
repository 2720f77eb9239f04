"""Jobs that run again: nothing is loaded twice and no reject is lost. All records are made up."""

import base64
import json
import os

import pytest

from cartwheel.operators.quality import EmptyInputError
from cartwheel.plans import jobs
from cartwheel.sources.warehouse import FileWarehouse
from cartwheel.streaming import landing


def _record(spark, number, time):
    event = {"event_id": f"e{number}", "user_id": "u", "session_id": "s", "timestamp": time, "event_type": "purchase", "revenue": 5.0}
    good = base64.b64encode(json.dumps(event).encode()).decode()
    rows = [(str(number), "shard-0", "u", None, good), (str(number + 100), "shard-0", "u", None, "not base64!")]
    return spark.createDataFrame(rows, landing.RECORD_SCHEMA)


def test_two_ingests_load_every_record_once(spark, tmp_dir):
    raw, rejects, warehouse = f"{tmp_dir}/raw", f"{tmp_dir}/rejects", FileWarehouse(f"{tmp_dir}/warehouse")
    for number, time in ((1, "2024-02-01T23:30:00-05:00"), (2, "2024-02-02T10:00:00"), (3, "2024-02-20T10:00:00")):
        jobs.ingest_job(spark, _record(spark, number, time), raw, rejects, warehouse)
    assert sorted(r.event_id for r in warehouse.read(spark, "events").collect()) == ["e1", "e2", "e3"]
    assert sum(r.total_events for r in warehouse.read(spark, "session_metrics").collect()) == 3
    assert landing.read_rejects(spark, rejects).count() == 3

    published = FileWarehouse(warehouse.root, schema="reports")
    for _ in range(2):
        jobs.publish_reports(spark, warehouse.read(spark, "events"), published, as_of="2024-02-21")
    assert published.read(spark, "funnel_summary").count() == 4


def test_an_ingest_without_a_valid_record_keeps_its_rejects(spark, tmp_dir):
    records = _record(spark, 1, "2024-02-01T00:00:00").where("sequence_number > '100'")
    with pytest.raises(EmptyInputError, match="none of 1 records"):
        jobs.ingest_job(spark, records, f"{tmp_dir}/raw", f"{tmp_dir}/rejects", FileWarehouse(f"{tmp_dir}/warehouse"))
    assert landing.read_rejects(spark, f"{tmp_dir}/rejects").count() == 1
    assert not os.path.exists(f"{tmp_dir}/warehouse")
