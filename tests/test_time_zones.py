"""Results do not depend on the session time zone: event times are UTC."""

from __future__ import annotations

import pytest

from cartwheel.operators import reports, transforms
from cartwheel.sources import events_json
from tests import golden


def _runs(spark):
    events = transforms.enrich_events(golden.events(spark))
    # Made-up raw-zone lines with and without an offset.
    lines = spark.createDataFrame(
        [('{"event_id": "a", "timestamp": "2024-01-05T23:30:00-05:00"}',), ('{"event_id": "b", "timestamp": "2024-01-05T23:30:00"}',)],
        "value string",
    )
    return [
        [tuple(r) for r in events.select("event_id", "date", "hour").collect()],
        [tuple(r) for r in reports.daily_conversion(events, as_of=golden.AS_OF).collect()],
        [tuple(r) for r in reports.hourly_traffic(events, as_of=golden.AS_OF).collect()],
        [tuple(r) for r in events_json.parse_events(lines).select("event_id", "timestamp").collect()],
    ]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_session_time_zone_does_not_matter(spark, zone):
    utc = _runs(spark)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        other = _runs(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
