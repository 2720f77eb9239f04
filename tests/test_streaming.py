"""Streaming landing and rollups: restarts, redeliveries and late records."""

from __future__ import annotations

import base64
import datetime as dt
import json
import os

from pyspark.sql import functions as F

from cartwheel.streaming import landing, live

UTC = dt.timezone.utc


def _record(seq, event_time, arrival, event_type="page_view", revenue=0, user="u1", data=None):
    payload = json.dumps(
        {"event_id": f"e{seq}", "user_id": user, "timestamp": event_time, "event_type": event_type, "revenue": revenue, "referrer": "r"}
    )
    data = data if data is not None else base64.b64encode(payload.encode()).decode()
    return (str(seq), "shard-0", user, arrival, data)


A1 = dt.datetime(2024, 2, 1, 10, tzinfo=UTC)
A2 = dt.datetime(2024, 2, 20, 10, tzinfo=UTC)

# Made-up stream records: one redelivered copy, one record years late, one
# record that is not base64 and one without a timestamp.
FIRST = [
    _record(1, "2024-02-01T09:59:00", A1, "purchase", 10.25),
    _record(2, "2024-02-01T10:00:00Z", A1),
    _record(2, "2024-02-01T10:00:00Z", A1),
    _record(3, "x", A1, data="%%%"),
]
SECOND = [
    _record(2, "2024-02-01T10:00:00Z", A1),
    _record(4, "2020-02-01T10:00:00+05:30", A2, "purchase", 5.5),
    _record(5, "2024-02-20T09:00:00", A2, user="u2"),
    (str(6), "shard-0", "u3", A2, base64.b64encode(json.dumps({"event_id": "e6"}).encode()).decode()),
]


def _deliver(spark, rows, source, name):
    df = spark.createDataFrame(rows, landing.RECORD_SCHEMA).coalesce(1)
    df.write.parquet(os.path.join(source, name))


def _glob(source):
    return os.path.join(source, "*", "*.parquet")


def test_landing_restart_and_redelivery(spark, tmp_dir):
    source, root, rejects, ckpt = (os.path.join(tmp_dir, n) for n in ("src", "raw", "rej", "ckpt"))
    _deliver(spark, FIRST, source, "d1")
    landing.start_landing(landing.read_records_stream(spark, _glob(source)), root, rejects, ckpt).awaitTermination()
    assert landing.read_landed(spark, root).count() == 2
    _deliver(spark, SECOND, source, "d2")
    for _ in range(2):
        landing.start_landing(landing.read_records_stream(spark, _glob(source)), root, rejects, ckpt).awaitTermination()
    got = {r.sequence_number: tuple(r)[1:] for r in landing.read_landed(spark, root).collect()}
    assert got == {
        "1": ("e1", "2024", "02", "01", "09"),
        "2": ("e2", "2024", "02", "01", "10"),
        "4": ("e4", "2020", "02", "01", "10"),
        "5": ("e5", "2024", "02", "20", "09"),
    }
    # Every field of the payload lands, unknown ones included.
    body = spark.read.text(os.path.join(root, "year=2024", "month=02", "day=20", "hour=09")).first().value
    assert json.loads(body)["referrer"] == "r"
    reasons = {r.sequence_number: r.reason for r in landing.read_rejects(spark, rejects).collect()}
    assert reasons == {"3": "bad_base64", "6": "bad_timestamp"}


def test_batch_backfill_matches_and_is_idempotent(spark, tmp_dir):
    root, rejects = os.path.join(tmp_dir, "raw"), os.path.join(tmp_dir, "rej")
    records = spark.createDataFrame(FIRST + SECOND, landing.RECORD_SCHEMA)
    for _ in range(2):
        landing.land_batch(records, root, rejects)
    assert sorted(r.sequence_number for r in landing.read_landed(spark, root).collect()) == ["1", "2", "4", "5"]


def test_hourly_rollup_survives_restart(spark, tmp_dir):
    source, out, ckpt = (os.path.join(tmp_dir, n) for n in ("src", "out", "ckpt"))

    def run():
        stream = landing.read_records_stream(spark, _glob(source))
        live.store_events(stream, out, ckpt, {"hourly": live.HOURLY}).awaitTermination()

    _deliver(spark, FIRST, source, "d1")
    run()
    _deliver(spark, SECOND, source, "d2")
    run()
    run()
    got = {(r.date, r.hour): (r.total_events, r.purchases, r.page_views, r.revenue) for r in spark.read.parquet(f"{out}/hourly").collect()}
    assert got == {
        (dt.date(2024, 2, 1), 9): (1, 1, 0, 10.25),
        (dt.date(2024, 2, 1), 10): (1, 0, 1, 0.0),
        (dt.date(2020, 2, 1), 4): (1, 1, 0, 5.5),
        (dt.date(2024, 2, 20), 9): (1, 0, 1, 0.0),
    }


def test_events_table_and_suite_from_stream(spark, tmp_dir):
    source = os.path.join(tmp_dir, "src")
    _deliver(spark, FIRST + SECOND, source, "d1")
    stream = landing.read_records_stream(spark, _glob(source))
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    live.store_events(stream, out, ckpt, {"suite": live.suite(), "daily": live.DAILY}).awaitTermination()
    events = spark.read.parquet(f"{out}/events")
    assert sorted(r.event_id for r in events.collect()) == ["e1", "e2", "e4", "e5"]
    assert events.filter(F.col("is_purchase") == 1).count() == 2
    daily = {r.date: r.approx_active_users for r in spark.read.parquet(f"{out}/daily").collect()}
    assert daily == {dt.date(2024, 2, 1): 1, dt.date(2020, 2, 1): 1, dt.date(2024, 2, 20): 1}
    suite = {(r.rule, r.column_name): (r.element_count, r.unexpected_count) for r in spark.read.parquet(f"{out}/suite").collect()}
    assert suite[("fresh", "timestamp")] == (4, 1)
    assert suite[("in_range", "price")] == (4, 0)


def test_a_batch_repeated_with_a_new_checkpoint_adds_nothing(spark, tmp_dir):
    source, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    _deliver(spark, FIRST, source, "d1")
    for attempt in range(3):
        stream = landing.read_records_stream(spark, _glob(source))
        live.store_events(stream, out, os.path.join(tmp_dir, f"ckpt{attempt}"), {"hourly": live.HOURLY}).awaitTermination()
        if attempt == 1:
            _deliver(spark, SECOND, source, "d2")
    assert sorted(r.event_id for r in spark.read.parquet(f"{out}/events").collect()) == ["e1", "e2", "e4", "e5"]
    assert sum(r.total_events for r in spark.read.parquet(f"{out}/hourly").collect()) == 4
    # No operator keeps state in the checkpoint.
    assert not os.path.exists(os.path.join(tmp_dir, "ckpt2", "state"))
