"""The raw zone: object writes, scans, discovery, evolution, refresh, compaction."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from cartwheel.sources import events_json, raw_zone

UTC = dt.timezone.utc


def _obj(folder, name, body, landed):
    return (f"year={folder[0]}/month={folder[1]}/day={folder[2]}/hour={folder[3]}/{name}.json", body, landed)


OLD = dt.datetime(2024, 2, 10, tzinfo=UTC)
NEW = dt.datetime(2024, 3, 5, tzinfo=UTC)

# Made-up raw-zone objects: typed fields, a nested location, a truncated body
# and, in the newer files, a coupon field and no location.
OLDER = [
    _obj(("2024", "02", "10", "08"), "1", json.dumps({"event_id": "a", "price": 10, "location": {"city": "X", "country": "DE"}, "ok": True}), OLD),
    _obj(("2024", "02", "10", "08"), "2", json.dumps({"event_id": "b", "price": 10.5, "ts": "2024-02-10T08:00:00"}), OLD),
    _obj(("2024", "02", "10", "09"), "3", '{"event_id": "c", "price"', OLD),
]
NEWER = [
    _obj(("2024", "02", "10", "09"), "4", json.dumps({"event_id": "d", "price": 3, "coupon_code": "Z1"}), NEW),
    _obj(("2024", "03", "05", "01"), "5", json.dumps({"event_id": "e", "price": 2.5, "coupon_code": None}), NEW),
]

SCHEMA = "path string, body string, landed_ts timestamp"


def _zone(spark, rows, root):
    raw_zone.write_objects(spark.createDataFrame(rows, SCHEMA), root, mtime="landed_ts").count()


def test_objects_round_trip(spark, tmp_dir):
    root = os.path.join(tmp_dir, "zone")
    _zone(spark, OLDER + NEWER, root)
    got = {r.path: (r.body, r.landed_ts) for r in raw_zone.list_objects(spark, root).collect()}
    want = {p: (b, t.replace(tzinfo=None)) for p, b, t in OLDER + NEWER}
    assert {p: b for p, (b, _) in got.items()} == {p: b for p, (b, _) in want.items()}
    assert all(abs((got[p][1] - want[p][1]).total_seconds()) < 1 for p in want)
    # Writing again replaces objects instead of adding any.
    _zone(spark, OLDER, root)
    assert raw_zone.list_objects(spark, root).count() == 5


def test_scan_keeps_one_row_per_line(spark, tmp_dir):
    root = os.path.join(tmp_dir, "zone")
    _zone(spark, OLDER + NEWER, root)
    rows = events_json.scan_json_events(spark, root).collect()
    assert len(rows) == 5
    assert sorted(r.event_id for r in rows if r.event_id) == ["a", "b", "d", "e"]
    assert {r.price for r in rows} == {10.0, 10.5, 3.0, 2.5, None}


def test_window_reads_only_selected_folders(spark, tmp_dir):
    root = os.path.join(tmp_dir, "zone")
    _zone(spark, OLDER + NEWER, root)
    df = events_json.scan_json_events(spark, root, first_date="2024-03-01", last_date="2024-03-31")
    assert [r.event_id for r in df.collect()] == ["e"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "make_date" in plan


def test_discovery_types_and_registration(spark, tmp_dir):
    root = os.path.join(tmp_dir, "zone")
    _zone(spark, OLDER, root)
    table = f"raw_{uuid.uuid4().hex[:8]}"
    got = {r.column_name: (r.data_type, r.is_partition) for r in raw_zone.discover_raw_table(spark, root, table).collect()}
    assert got["price"] == ("double", False)
    assert got["ok"] == ("boolean", False)
    assert got["ts"] == ("string", False)
    assert got["location"] == ("struct<city:string,country:string>", False)
    assert got["year"] == ("int", True) and got["hour"] == ("int", True)
    assert spark.table(table).count() == 3


def test_evolution_keeps_vanished_columns(spark, tmp_dir):
    root = os.path.join(tmp_dir, "zone")
    _zone(spark, OLDER, root)
    table = f"raw_{uuid.uuid4().hex[:8]}"
    registered = raw_zone.infer_columns(spark, root)
    raw_zone.register_table(spark, table, root, registered)
    _zone(spark, NEWER, root)
    changes = {r.column_name: r.change for r in raw_zone.evolve_table(spark, table, root, registered, since=NEW).collect()}
    assert changes["coupon_code"] == "added"
    assert changes["location"] == "missing" and changes["ok"] == "missing"
    assert changes["event_id"] == "unchanged"
    assert changes["price"] == "unchanged"
    columns = set(spark.table(table).columns)
    assert {"coupon_code", "location", "ok"} <= columns


def test_evolution_keeps_every_value_readable(spark, tmp_dir, caplog):
    root, table = os.path.join(tmp_dir, "zone"), f"raw_{uuid.uuid4().hex[:8]}"
    folder = ("2024", "02", "10", "08")
    bodies = [{"price": 12.5, "n": 1, "old": True, "at": {"a": 1, "b": "x"}, "mix": 3}, {"price": 12, "n": 2.5, "at": {"a": 1.5, "c": 2}, "mix": "y"}]
    _zone(spark, [_obj(folder, "1", json.dumps(bodies[0]), OLD)], root)
    registered = raw_zone.infer_columns(spark, root)
    raw_zone.register_table(spark, table, root, registered)
    _zone(spark, [_obj(folder, "2", json.dumps(bodies[1]), NEW)], root)
    changes = {r.column_name: (r.data_type, r.change) for r in raw_zone.evolve_table(spark, table, root, registered, since=NEW).collect()}
    assert changes["price"] == ("bigint", "retyped") and changes["old"] == ("boolean", "missing")
    assert any("column old" in message for message in caplog.messages)
    rows = {r.mix: r for r in spark.table(table).collect()}
    assert (rows["3"].price, rows["3"].n, rows["3"].old) == (12.5, 1.0, True) and (rows["y"].price, rows["y"].n) == (12.0, 2.5)
    assert rows["3"]["at"].asDict() == {"a": 1.0, "b": "x", "c": None} and rows["y"]["at"].asDict() == {"a": 1.5, "b": None, "c": 2}


def test_a_number_with_a_fraction_is_a_double(spark, tmp_dir):
    _zone(spark, [_obj(("2024", "02", "10", "08"), "1", '{"whole": 12, "part": 12.0, "both": 1}', OLD), _obj(("2024", "02", "10", "08"), "2", '{"both": 2.0}', OLD)], tmp_dir)
    types = {f.name: f.dataType.simpleString() for f in raw_zone.infer_columns(spark, tmp_dir).fields}
    assert (types["whole"], types["part"], types["both"]) == ("bigint", "double", "double")


def test_a_window_lists_only_its_own_folders(spark, tmp_dir):
    days = [(2023, 12, 31), (2024, 1, 1), (2024, 1, 2), (2024, 3, 5)]
    _zone(spark, [_obj((str(y), f"{m:02}", f"{d:02}", "00"), f"{m}-{d}", "{}", OLD) for y, m, d in days], tmp_dir)
    read = lambda first, last: events_json.raw_lines(spark, tmp_dir, first_date=first, last_date=last)
    # A folder with a name that no listing may meet.
    os.makedirs(os.path.join(tmp_dir, "year=2024", "month=02", "day=01", "surprise=1"))
    open(os.path.join(tmp_dir, "year=2024", "month=02", "day=01", "surprise=1", "x.json"), "w").close()
    assert sorted(r.day for r in read("2023-12-31", "2024-01-01").collect()) == ["01", "31"]
    assert read("2024-01-02", "2024-01-31").count() == 1
    assert read("2025-01-01", "2025-02-01").count() == read("2024-01-02", "2024-01-01").count() == 0


def test_partition_refresh_lists_only_new_folders(spark, tmp_dir):
    root = os.path.join(tmp_dir, "zone")
    _zone(spark, OLDER, root)
    table = f"raw_{uuid.uuid4().hex[:8]}"
    raw_zone.register_table(spark, table, root, raw_zone.infer_columns(spark, root))
    _zone(spark, NEWER, root)
    got = [tuple(r) for r in raw_zone.refresh_partitions(spark, table).collect()]
    assert got == [("2024", "03", "05", "01")]
    assert spark.table(table).count() == 5


def test_compaction_keeps_every_line(spark, tmp_dir):
    root, target = os.path.join(tmp_dir, "zone"), os.path.join(tmp_dir, "compact")
    _zone(spark, OLDER + NEWER, root)
    profile = {tuple(r)[:4]: tuple(r)[4:] for r in raw_zone.compact(spark, root, target).collect()}
    assert profile[("2024", "02", "10", "08")] == (2, 2, 1)
    assert profile[("2024", "02", "10", "09")] == (2, 2, 1)
    before = sorted(r.value for r in events_json.raw_lines(spark, root).collect())
    after = sorted(r.value for r in events_json.raw_lines(spark, target).collect())
    assert before == after


def test_profiles(spark):
    objects = spark.createDataFrame(
        OLDER + [_obj(("2024", "01", "05", "23"), "9", json.dumps({"timestamp": "2024-01-05T23:30:00-05:00"}), OLD)], SCHEMA
    )
    counts = {tuple(r)[:4]: r.objects for r in raw_zone.partition_counts(objects).collect()}
    assert counts[("2024", "02", "10", "08")] == 2
    audit = [tuple(r) for r in raw_zone.partition_audit(objects).collect()]
    assert audit == [("year=2024/month=01/day=05/hour=23/9.json", "2024", "01", "06", "04")]
    assert [r.path for r in raw_zone.quarantine_objects(objects).collect()] == ["year=2024/month=02/day=10/hour=09/3.json"]


def test_batch_files(spark, tmp_dir):
    root = os.path.join(tmp_dir, "incoming")
    # Made-up upload bodies: a valid array, an empty one and a cut-off one.
    files = [
        ("a/batch-1.json", json.dumps([{"event_id": "x", "price": "12.50", "timestamp": "2024-01-02T00:00:00"}, 5, {"event_id": "y", "price": "abc"}], indent=2), OLD),
        ("a/batch-2.json", "[]", OLD),
        ("b/batch-3.json", '[\n  {"event_id": "z"', OLD),
    ]
    raw_zone.write_objects(spark.createDataFrame(files, SCHEMA), root).count()
    batches = events_json.read_batch_files(spark, root)
    assert sorted(r.batch_key for r in events_json.invalid_batches(batches).collect()) == ["b/batch-3.json"]
    rows = {r.event_id: r for r in events_json.scan_json_array(batches).collect()}
    assert set(rows) == {"x", "y"}
    assert rows["x"].price == 12.5 and rows["y"].price is None
    assert rows["x"].timestamp == dt.datetime(2024, 1, 2)


@pytest.mark.parametrize("cutoff", [NEW])
def test_modified_after_is_inclusive(spark, tmp_dir, cutoff):
    root = os.path.join(tmp_dir, "zone")
    _zone(spark, OLDER + NEWER, root)
    got = events_json.raw_lines(spark, root, modified_after=cutoff).select(F.col("path")).collect()
    assert sorted(r.path.rsplit("/", 1)[-1] for r in got) == ["4.json", "5.json"]


def test_per_batch_suite_reports_empty_batches(spark, tmp_dir):
    from cartwheel.plans import jobs

    root = os.path.join(tmp_dir, "incoming")
    # Made-up uploads: an empty array, an array without objects and one event.
    files = [
        ("a/empty.json", "[]", OLD),
        ("a/numbers.json", "[1, 2]", OLD),
        ("b/one.json", json.dumps([{"event_id": "x", "user_id": None, "price": "abc", "timestamp": "soon"}]), OLD),
    ]
    raw_zone.write_objects(spark.createDataFrame(files, SCHEMA), root).count()
    got = {(r.batch_key, r.rule, r.column_name): (r.element_count, r.missing_count, r.unexpected_count, r.success)
           for r in jobs.batch_suite_results(jobs.read_batches(spark, root)).collect()}
    assert len(got) == 24
    assert all(v == (0, 0, 0, True) for k, v in got.items() if k[0] != "b/one.json")
    assert got[("b/one.json", "not_null", "user_id")] == (1, 1, 1, False)
    assert got[("b/one.json", "in_range", "price")] == (1, 0, 1, False)
    assert got[("b/one.json", "fresh", "timestamp")] == (1, 0, 1, False)
    assert got[("b/one.json", "in_set", "event_type")] == (1, 1, 0, True)


def test_processed_zone_keeps_each_event_once(spark, tmp_dir):
    from cartwheel.sources.processed_zone import build_processed_zone

    root, target, rejects = (os.path.join(tmp_dir, name) for name in ("zone", "processed", "rejects"))
    folder, body = ("2024", "02", "10", "08"), json.dumps({"event_id": "a", "timestamp": "2024-02-10T08:00:00", "price": 3, "location": {"city": "Bonn", "x": 1}})
    _zone(spark, [_obj(folder, "1", body, OLD), _obj(folder, "2", body, OLD), _obj(folder, "3", '{"event_id": "a"}', OLD), _obj(folder, "4", "cut {", OLD)], root)
    build_processed_zone(spark, root, target, rejects)
    files = sorted(name for _, _, names in os.walk(target) for name in names if name.startswith("part"))
    build_processed_zone(spark, root, target, rejects)
    assert sorted(name for _, _, names in os.walk(target) for name in names if name.startswith("part")) == files
    _zone(spark, [_obj(folder, "5", body, NEW), _obj(folder, "6", body.replace("Bonn", "Kiel"), NEW)], root)
    build_processed_zone(spark, root, target, rejects)
    got = sorted((str(r.location and r.location.city), r.price, str(r.date)) for r in spark.read.parquet(target).collect())
    assert got == [("Bonn", 3.0, "2024-02-10"), ("Kiel", 3.0, "2024-02-10"), ("None", None, "None")]
    assert [r.body for r in raw_zone.list_objects(spark, rejects).collect()] == ["cut {"]


def test_files_are_listed_and_read_by_tasks(spark, tmp_dir, monkeypatch):
    from cartwheel.sources import zone_files

    _zone(spark, OLDER + NEWER, tmp_dir)
    folder = os.path.join(tmp_dir, "year=2024/month=02/day=10/hour=08")
    with open(os.path.join(folder, "6 +%.json"), "wb") as file:
        file.write(b"\xef\xbb\xbf{}\r\n\n[1]")  # a byte order mark, then lines with unlike ends
    open(os.path.join(folder, "_hidden.json"), "w").close()
    lines = events_json.raw_lines(spark, tmp_dir)
    # No plan may hold the names of all files.
    assert not [name for name in lines.inputFiles() if name.endswith(".json")]
    got = sorted((r.path, r.value) for r in lines.collect())
    own = f"{folder[len(tmp_dir) + 1:]}/6 +%.json"
    assert got == sorted([(path, body) for path, body, _ in OLDER + NEWER] + [(own, "{}"), (own, ""), (own, "[1]")])
    monkeypatch.setattr(zone_files, "LARGE", 10)  # now Spark's reader takes the larger files
    assert sorted((r.path, r.value) for r in events_json.raw_lines(spark, tmp_dir).collect()) == got


def test_a_new_table_lists_no_files(spark, tmp_dir):
    _zone(spark, OLDER, tmp_dir)
    table, seen = f"raw_{uuid.uuid4().hex[:8]}", []
    schema = raw_zone.infer_columns(spark, tmp_dir)
    run = spark.sql
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark), "sql", lambda _self, text: (seen.append(text), run(text))[1])
        raw_zone.register_table(spark, table, tmp_dir, schema)
    assert not [text for text in seen if text.startswith("CREATE") and tmp_dir in text]
    assert spark.table(table).count() == 3
