"""Operators whose groups may hold a large share of all rows, against plain versions. All events are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.schema import WIRE_SCHEMA
from cartwheel.operators.attribution import last_touch_attribution
from cartwheel.operators.baskets import products_seen_together
from cartwheel.operators.ranking import number_rows
from cartwheel.sources.star_schema import DIMENSIONS, load_star_schema, read_star_schema
from cartwheel.sources.warehouse import FileWarehouse

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _event(**values):
    return tuple(values.get(f.name) for f in WIRE_SCHEMA.fields)


def test_last_touch_of_a_busy_user(spark):
    draw, rows = random.Random(1), []
    for i in range(1500):
        user = draw.choice(["busy"] * 8 + ["u1", None])
        hours = draw.choice([draw.randrange(2000), draw.randrange(4) * 720])
        at = None if i % 97 == 0 else START + dt.timedelta(hours=hours, microseconds=draw.randrange(2))
        kind = draw.choice(["ad_click", "purchase", "purchase", "page_view"]) if user == "busy" and hours > 700 else draw.choice(["purchase", "ad_click"])
        rows.append((user, at, kind, draw.choice(["c1", "c2", "", None]), draw.choice([1.25, None, float("nan"), 3.0])))
    events = spark.createDataFrame([_event(user_id=u, timestamp=t, event_type=k, ad_campaign_id=c, revenue=r) for u, t, k, c, r in rows * 2], WIRE_SCHEMA)
    wanted, clicks = defaultdict(lambda: [0, None]), [(u, t, c) for u, t, k, c, _ in rows if k == "ad_click" and None not in (u, t, c)]
    for user, at, kind, _, revenue in rows:
        if kind == "purchase":
            best = [(t, c) for u, t, c in clicks if at and u == user and dt.timedelta(0) <= at - t <= dt.timedelta(hours=720)]
            last = max((t for t, _ in best), default=None)
            total = wanted[min((c for t, c in best if t == last), default=None)]
            total[0] += 2
            if revenue is not None and revenue == revenue:
                total[1] = (total[1] or 0) + 2 * revenue
    assert {r[0]: [r[1], r[2]] for r in last_touch_attribution(events).collect()} == dict(wanted)
    assert last_touch_attribution(events.limit(0)).count() == 0


def test_a_click_counts_for_exactly_720_hours(spark):
    late = START + dt.timedelta(hours=720)
    rows = [("a", START, "ad_click"), ("a", late, "purchase"), ("a", late + dt.timedelta(microseconds=1), "purchase")]
    events = spark.createDataFrame([_event(user_id=u, timestamp=t, event_type=k, ad_campaign_id="c") for u, t, k in rows], WIRE_SCHEMA)
    assert {tuple(r) for r in last_touch_attribution(events).collect()} == {("c", 1, None), (None, 1, None)}


@pytest.mark.parametrize("block", [7, 1000])
def test_pairs_of_a_long_session(spark, block):
    draw, touched = random.Random(2), {("long", f"p{i}") for i in range(120)} | {(None, "p1"), ("s", None)}
    touched |= {(f"s{draw.randrange(30)}", f"p{draw.randrange(140)}") for _ in range(150)}
    rows = [_event(session_id=s, product_id=p) for s, p in sorted(touched, key=str) for _ in range(draw.randrange(1, 3))]
    sessions, alone, together = defaultdict(set), Counter(), Counter()
    for session, product in touched:
        if session and product:
            sessions[session].add(product)
    for products in sessions.values():
        alone.update(products)
        together.update(combinations(sorted(products), 2))
    found = products_seen_together(spark.createDataFrame(rows, WIRE_SCHEMA), block=block).collect()
    assert sorted(map(tuple, found)) == sorted((a, b, n, alone[a], alone[b]) for (a, b), n in together.items())


def test_one_large_group_is_numbered_by_many_tasks(spark):
    rows = [("big" if i % 10 else None, i % 50 or None, i) for i in range(4000)] + [("one", 1, -1)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = number_rows(df, "g", [F.col("v").desc_nulls_last(), F.col("id").asc()], "rank")
        assert len(ranked.inputFiles()) > 2
        found = ranked.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for group in ("big", None, "one"):
        own = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        assert [(r.g, r.v, r.id) for r in sorted((r for r in found if r.g == group), key=lambda r: r["rank"])] == own
        assert sorted(r["rank"] for r in found if r.g == group) == list(range(1, len(own) + 1))
    assert number_rows(df.limit(0), "g", [F.col("id")], "rank").count() == 0


def test_dimensions_keep_their_keys(spark, tmp_dir):
    warehouse = FileWarehouse(tmp_dir, schema="star")
    rows = [_event(event_id="1", user_id="u", product_id="p"), _event(event_id="2", user_id="", location=(None, None, "ip")), _event(event_id="2", user_id=None)]
    assert load_star_schema(spark, spark.createDataFrame(rows, WIRE_SCHEMA), warehouse)["users"] == 3
    more = [_event(event_id="3", user_id="u", product_id="q", timestamp=START)]
    counts = load_star_schema(spark, spark.createDataFrame(more, WIRE_SCHEMA), warehouse)
    assert (counts["users"], counts["products"], counts["dates"], counts["event_facts"]) == (0, 1, 1, 1)
    for name, columns in DIMENSIONS.items():
        members = warehouse.read(spark, name)
        assert members.count() == members.select(f"{name}_key").distinct().count() == members.select(*columns).distinct().count()
    got = sorted((r.event_id, str(r.user_id), str(r.product_id)) for r in read_star_schema(spark, warehouse).collect())
    assert got == [("1", "u", "p"), ("2", "", "None"), ("2", "None", "None"), ("3", "u", "q")]
