"""Edge cases of ranking, drift, reading and landing."""

from __future__ import annotations

import base64
import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import drift, reports, transforms
from cartwheel.sources import events_json
from cartwheel.streaming import codec
from tests import golden


def test_rank_ties_go_to_lower_product(spark):
    rows = [
        (f"e{i}", "u1", "s1", "2024-01-30T10:00:00", "purchase", f"p{i}", "Books", 10.0, "mobile", None, 10.0)
        for i in (6, 3, 5, 1, 4, 2)
    ]
    events = transforms.enrich_events(golden.events(spark, rows))
    got = [r.product_id for r in reports.top_products_by_category(events, as_of=golden.AS_OF).collect()]
    assert got == ["p1", "p2", "p3", "p4", "p5"]


def _prices(spark, values, column="price"):
    return spark.createDataFrame([(v,) for v in values], f"{column} double")


def test_drift_mean(spark):
    got = {r.metric: r.value for r in drift.drift_mean(_prices(spark, [10.0, 20.0]), _prices(spark, [5.0, 15.0]), ["price"]).collect()}
    assert got == {"price_drift_pct": 50.0}
    zero = drift.drift_mean(_prices(spark, [1.0]), _prices(spark, [-1.0, 1.0]), ["price"]).first()
    assert zero.value is None
    nan = drift.drift_mean(_prices(spark, [15.0, float("nan")]), _prices(spark, [10.0]), ["price"]).first()
    assert nan.value == 50.0


def _cats(spark, values):
    return spark.createDataFrame([(v,) for v in values], "event_type string")


def test_drift_kl(spark):
    got = drift.drift_kl(_cats(spark, list("aaab")), _cats(spark, list("ab")), ["event_type"]).first()
    assert got.metric == "event_type_kl_divergence"
    assert abs(got.value - 0.130812) < 1e-6
    neg = drift.drift_kl(_cats(spark, ["a", "c"]), _cats(spark, ["a"]), ["event_type"]).first()
    assert abs(neg.value - (-0.346574)) < 1e-6


def test_drift_kl_without_shared_values(spark):
    assert drift.drift_kl(_cats(spark, ["a"]), _cats(spark, ["b"]), ["event_type"]).count() == 0
    # A column only one side has gives no row either.
    assert drift.drift_kl(_cats(spark, ["a"]), _prices(spark, [1.0]), ["event_type"]).count() == 0


def test_drift_against_itself_is_zero(spark):
    events = golden.events(spark)
    for row in drift.drift_report(events, events).collect():
        assert row.value is None or abs(row.value) < 1e-12


def test_value_distribution_shares_sum_to_one(spark):
    events = golden.events(spark)
    sums = drift.value_distribution(events).groupBy("column_name").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-12 for r in sums)


def test_lines_that_are_not_one_object(spark):
    # Made-up raw-zone lines, some of them deliberately broken.
    lines = spark.createDataFrame(
        [
            ('{"event_id": "a", "price": "12.50", "revenue": 3}',),
            ("not json",),
            ('{"event_id": "b"} trailing',),
            ('[{"event_id": "c"}]',),
            ('{"event_id": "d", "timestamp": "2024-01-05T23:30:00-05:00", "referrer": "x"}',),
        ],
        "value string",
    )
    got = events_json.parse_events(lines).collect()
    assert len(got) == 5
    assert got[0].event_id == "a" and got[0].price is None and got[0].revenue == 3.0
    assert all(all(v is None for v in r) for r in got[1:4])
    assert got[4].timestamp == dt.datetime(2024, 1, 6, 4, 30)


def _record(payload, seq="1", shard="shard-0"):
    data = payload if isinstance(payload, str) and payload.startswith("!") else base64.b64encode(payload.encode()).decode()
    return (seq, shard, "k", dt.datetime(2024, 1, 6, tzinfo=dt.timezone.utc), data.lstrip("!"))


RECORD = "sequence_number string, shard_id string, partition_key string, arrival_ts timestamp, data string"


def test_landing_partitions_follow_the_text(spark):
    # Made-up stream records with time text in each accepted form.
    records = spark.createDataFrame(
        [
            _record(json.dumps({"event_id": "z", "timestamp": "2024-01-05T07:01:02Z"}), "1"),
            _record(json.dumps({"event_id": "n", "timestamp": "2024-01-05T07:01:02"}), "2"),
            _record(json.dumps({"event_id": "o", "timestamp": "2024-01-05T23:30:00-05:00"}), "3"),
            _record(json.dumps({"timestamp": "2024-01-05T23:59:59.999999"}), "4"),
        ],
        RECORD,
    )
    got = {r.sequence_number: tuple(r)[1:] for r in codec.landing_partitions(records).collect()}
    assert got["1"] == ("z", "2024", "01", "05", "07")
    assert got["2"] == ("n", "2024", "01", "05", "07")
    assert got["3"] == ("o", "2024", "01", "05", "23")
    assert got["4"] == (None, "2024", "01", "05", "23")


def test_reject_reasons(spark):
    # Made-up stream records, most of them deliberately broken.
    records = spark.createDataFrame(
        [
            _record("!eyJhIjoxfQ", "1"),  # missing padding
            _record("!/w==", "2"),  # not UTF-8
            _record('{"event_id": "x", "timestamp": "2024-01-05T07:0', "3"),
            _record("[1, 2]", "4"),
            _record(json.dumps({"event_id": "y"}), "5"),
            _record(json.dumps({"timestamp": 1706000000}), "6"),
            _record(json.dumps({"timestamp": "2024-13-45T00:00:00"}), "7"),
            _record(json.dumps({"timestamp": "2024-01-05T07:01:02", "price": "9.99", "extra": 1}), "8"),
        ],
        RECORD,
    )
    got = {r.sequence_number: r.reason for r in codec.rejected_records(records).collect()}
    assert got == {
        "1": "bad_base64",
        "2": "bad_base64",
        "3": "bad_json",
        "4": "bad_json",
        "5": "bad_timestamp",
        "6": "bad_timestamp",
        "7": "bad_timestamp",
    }
    decoded = {r.sequence_number: (r.payload, r.is_valid) for r in codec.decode_messages(records).collect()}
    assert decoded["1"] == (None, False) and decoded["8"][1] is True


def test_encode_round_trip(spark):
    events = golden.events(spark).withColumn(
        "location", F.struct(F.lit("DE").alias("country"), F.lit("Kölnbrück").alias("city"), F.lit("192.0.2.1").alias("ip_address"))
    )
    messages = codec.encode_messages(events).collect()
    assert len(messages) == 10
    by_id = {r.event_id: r for r in events.collect()}
    for m in messages:
        parsed = json.loads(m.value)
        assert set(parsed) == {
            "event_id", "user_id", "session_id", "timestamp", "event_type", "product_id", "category",
            "price", "device_type", "location", "ad_campaign_id", "revenue",
        }
        src = by_id[parsed["event_id"]]
        assert m.key == src.user_id
        assert parsed["location"]["city"] == "Kölnbrück"
        when = dt.datetime.fromisoformat(parsed["timestamp"].replace("Z", "+00:00")).replace(tzinfo=None)
        assert when == src.timestamp
        assert (parsed["price"] is None and src.price is None) or math.isclose(parsed["price"], src.price)
        assert parsed["revenue"] == src.revenue


def test_batch_job_fails_before_loading_an_empty_zone(spark, tmp_dir):
    import os

    from cartwheel.plans import jobs
    from cartwheel.sources.warehouse import FileWarehouse

    zone = os.path.join(tmp_dir, "zone")
    os.makedirs(zone)
    warehouse = FileWarehouse(os.path.join(tmp_dir, "warehouse"))
    with pytest.raises(ValueError):
        jobs.etl_job(spark, zone, warehouse)
    assert not os.path.exists(os.path.join(tmp_dir, "warehouse"))


def test_rerun_replaces_only_loaded_dates(spark, tmp_dir):
    import os

    from cartwheel.plans import jobs
    from cartwheel.sources.warehouse import FileWarehouse

    warehouse = FileWarehouse(os.path.join(tmp_dir, "warehouse"))
    events = transforms.enrich_events(golden.events(spark))
    jobs.load_enriched(spark, events, warehouse, replace_dates=True)
    one_day = events.filter(F.col("date") == F.lit(dt.date(2024, 1, 30)))
    for _ in range(2):
        jobs.load_enriched(spark, one_day, warehouse, replace_dates=True)
    assert warehouse.read(spark, "events").count() == 10
    assert warehouse.read(spark, "session_metrics").count() == 8
    dates = {r.date for r in warehouse.read(spark, "product_metrics").select("date").distinct().collect()}
    assert dt.date(2023, 12, 30) in dates and dt.date(2024, 1, 31) in dates


def test_jdbc_warehouse_keeps_credentials_out_of_its_repr():
    from cartwheel.sources.warehouse import JdbcWarehouse

    # Made-up connection settings; nothing connects.
    warehouse = JdbcWarehouse("jdbc:postgresql://db.example/analytics", options={"user": "etl", "password": "not-a-real-secret"})
    assert "not-a-real-secret" not in repr(warehouse) and "etl" not in repr(warehouse)
    assert warehouse.qualified("events") == "analytics.events"
