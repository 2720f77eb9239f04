"""Values at the edge of what the jobs accept; all records here are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.functions import columns as C
from cartwheel.functions.schema import WIRE_FIELDS
from cartwheel.operators.quality import Rule, suite_results
from cartwheel.sources.events_json import batch_text_events, invalid_batches, parse_events, read_batch_files, scan_json_array
from cartwheel.sources.raw_zone import write_objects


@pytest.mark.parametrize(
    ("text", "valid"),
    [
        ('{"a": 1}', True),
        (' {"a": [1, {"b": "]"}]} ', True),
        ('{"a":1}] junk', False),
        ('{"a":1},{"b":2}', False),
        ('{"a":1},"1"] junk', False),
        ('{"a":1},{}] junk', False),
        ("[1]", False),
        ('{"a":', False),
        (None, False),
    ],
)
def test_one_json_object(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(C.is_json_object("t"), C.parse_object("t", "a string").isNotNull()).first()
    assert row[0] is valid
    assert row[1] is valid


def test_last_microsecond_of_the_calendar_keeps_its_day(spark):
    last = spark.range(1).select(F.timestamp_micros(F.lit(253402300799999999)).alias("t"))
    assert tuple(last.select(C.utc_date("t"), C.utc_hour("t")).first()) == (dt.date(9999, 12, 31), 23)


def test_amount_beyond_a_long_counts_in_full(spark):
    amounts = spark.createDataFrame([(1, 1e17), (1, 5.0), (1, None), (2, float("inf")), (2, None), (3, 0.1), (3, 0.2)], "g int, v double")
    found = {r.g: (r.total, r.mean) for r in amounts.groupBy("g").agg(C.money_sum("v").alias("total"), C.money_mean("v").alias("mean")).collect()}
    assert found == {1: (1e17 + 5, (1e17 + 5) / 2), 2: (None, None), 3: (0.3, 0.15)}


def test_values_of_another_json_type_are_null(spark):
    lines = [
        '{"event_id": 123, "user_id": {"a": 1}, "price": "12.50", "revenue": 12, "timestamp": 5}',
        '{"event_id": "123", "user_id": true, "price": "NaN", "revenue": 12.0}',
        '{"event_id": "x", "price": NaN}',
        '{"event_id": "y", "location": {"city": 7, "country": "DE"}, "revenue": 1e2, "price": null}',
    ]
    rows = parse_events(spark.createDataFrame([(x,) for x in lines], "value string"), fields=WIRE_FIELDS).collect()
    assert [(r.event_id, r.user_id, r.price, r.revenue, r.timestamp) for r in rows] == [
        (None, None, None, 12.0, None), ("123", None, None, 12.0, None), (None, None, None, None, None), ("y", None, None, 100.0, None),
    ]
    assert [r.location and tuple(r.location) for r in rows] == [None, None, None, ("DE", None, None)]


def test_batch_files_hold_one_array_and_numbers(spark, tmp_dir):
    files = [
        ("in/a b+c%.json", '[{"event_id": 1, "price": "12d", "revenue": "NaN"}, {"event_id": "e", "price": "12.50", "revenue": "1e1"}]'),
        ("in/trailing.json", '[{"event_id": "c"}] junk'), ("in/two.json", "[1],[2]"), ("in/closed.json", '[{"event_id": "c"}]] x'),
    ]
    write_objects(spark.createDataFrame(files, "path string, body string"), tmp_dir).count()
    batches = read_batch_files(spark, tmp_dir)
    got = sorted(((r.batch_key, r.event_id, r.price, r.revenue) for r in scan_json_array(batches).collect()), key=str)
    assert got == [("in/a b+c%.json", "e", 12.5, 10.0), ("in/a b+c%.json", None, None, None)]
    assert sorted(r.batch_key for r in invalid_batches(batches).collect()) == ["in/closed.json", "in/trailing.json", "in/two.json"]
    results = {(r.rule, r.column_name): r.unexpected_count for r in suite_results(batch_text_events(batches)).collect()}
    assert results["in_range", "revenue"] == results["in_range", "price"] == 1


def test_null_in_an_allowed_set_allows_nothing_more(spark):
    events = spark.createDataFrame([("tv",), ("mobile",)], "device_type string")
    row = suite_results(events, [Rule("in_set", "device_type", value_set=("mobile", None))]).first()
    assert not row.success
