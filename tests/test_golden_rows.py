"""Reports, rollups and rules over ten hand-made events with known results."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.operators import quality, reports, transforms
from tests import golden

D30 = dt.date(2024, 1, 30)


@pytest.fixture(scope="module")
def enriched(spark):
    return transforms.enrich_events(golden.events(spark)).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def approx(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) < 1e-9
    return a == b


def same(got, want):
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(approx(x, y) for x, y in zip(g, w)), (g, w)


def test_session_metrics(enriched):
    got = {(r.user_id, r.session_id, r.date): tuple(r) for r in transforms.session_metrics(enriched).collect()}
    assert len(got) == 8
    assert got[("u1", "s1", D30)] == ("u1", "s1", D30, 3, 1, 1000.0, 1, "mobile")
    assert got[(None, "s6", D30)] == (None, "s6", D30, 1, 0, None, 0, "mobile")
    # The session crossing midnight is two rows.
    assert ("u2", "s2", dt.date(2024, 1, 29)) in got and ("u2", "s2", D30) in got


def test_product_metrics(enriched):
    got = {(r.product_id, r.category, r.date): tuple(r) for r in transforms.product_metrics(enriched).collect()}
    assert len(got) == 8
    same([got[("p1", "Books", D30)]], [("p1", "Books", D30, 3, 1, 1000.0, 20.0, 1 / 3)])


def test_daily_conversion(enriched):
    got = rows(reports.daily_conversion(enriched, as_of=golden.AS_OF))
    same(
        got,
        [
            (dt.date(2024, 1, 31), 1, 25.0, 0, 0, None),
            (D30, 2, 1500.0, 2, 2, 100.0),
            (dt.date(2024, 1, 29), 1, 0.0, 0, 1, 0.0),
            (dt.date(2024, 1, 23), 1, 0.01, 1, 0, None),
            (dt.date(2024, 1, 22), 1, 0.0, 0, 0, None),
        ],
    )


def test_top_products_by_category(enriched):
    got = rows(reports.top_products_by_category(enriched, as_of=golden.AS_OF))
    same(
        got,
        [
            ("Books", "p1", 1000.0, 1, 3, 33.33),
            ("Books", "p2", 500.0, 1, 2, 50.0),
            ("Home", "p4", 25.0, 0, 1, 0.0),
            ("Home", "p3", 0.01, 1, 1, 100.0),
            ("Home", None, None, 0, 1, 0.0),
        ],
    )


def test_segment_summary(enriched):
    got = rows(reports.segment_summary(reports.user_segments(enriched)))
    same(
        got,
        [
            ("High Value", 1, 1000.0, 1.0, 1.0),
            ("Medium Value", 1, 500.0, 1.0, 1.0),
            ("Low Value", 3, 175.0, 2 / 3, 1.0),
            ("Browser", 2, 0.0, 0.0, 1.0),
        ],
    )


def test_campaign_effectiveness_threshold(enriched):
    assert rows(reports.campaign_effectiveness(enriched, as_of=golden.AS_OF)) == []
    got = rows(reports.campaign_effectiveness(enriched, as_of=golden.AS_OF, min_interactions=2))
    same(got, [("c1", 1, 3, 1000.0, 1, 333.33, 33.33), ("c2", 2, 2, 25.01, 1, 12.51, 50.0)])


def test_device_performance(enriched):
    got = rows(reports.device_performance(enriched, as_of=golden.AS_OF))
    same(
        got,
        [
            ("desktop", 2, 1025 / 3, 1, 0, None),
            ("tablet", 1, 250.0, 1, 1, 100.0),
            ("mobile", 2, 0.005, 1, 2, 50.0),
        ],
    )


def test_hourly_traffic(enriched):
    got = rows(reports.hourly_traffic(enriched, as_of=golden.AS_OF))
    same(got, [(0, 2, 2, 500.01, 250.005), (8, 1, 1, 25.0, 25.0), (10, 4, 1, 1000.0, 1000 / 3), (23, 1, 1, 0.0, 0.0)])


def test_funnel_summary(enriched):
    got = rows(reports.funnel_summary(reports.session_funnel(enriched, as_of=golden.AS_OF)))
    assert got == [("Page View", 3, 60.0), ("Search", 0, 0.0), ("Add to Cart", 1, 20.0), ("Purchase", 3, 60.0)]


def test_funnel_summary_empty(spark):
    empty = transforms.enrich_events(golden.events(spark, []))
    got = rows(reports.funnel_summary(reports.session_funnel(empty, as_of=golden.AS_OF)))
    assert got == [("Page View", None, None), ("Search", None, None), ("Add to Cart", None, None), ("Purchase", None, None)]


def test_suite_summary(spark):
    summary = quality.suite_summary(quality.suite_results(golden.events(spark))).first()
    assert summary.evaluated_expectations == 8
    assert summary.failed_expectations == 2
    assert summary.failed_rules == "fresh:timestamp,not_null:user_id"
    assert summary.success is False


def test_load_gate_warns(spark, caplog):
    with caplog.at_level("WARNING"):
        got = rows(quality.load_gate(golden.events(spark)))
    assert got == [(10, 1)]
    assert any("have no user" in m for m in caplog.messages)


def test_load_gate_raises_on_empty(spark):
    with pytest.raises(ValueError):
        quality.load_gate(golden.events(spark, []))


def test_trailing_window_edges(enriched):
    kept = {r.event_id for r in transforms.trailing_window(enriched, as_of=golden.AS_OF, days=7).collect()}
    assert "e06" in kept and "e07" not in kept and "e08" in kept
