"""Lateness in arrival order against a plain loop, with most records in one second."""

import datetime as dt
import random

from playtime.operators.lateness import late_event_audit, mark_late


def test_late_records_of_a_bulk_replay(spark):
    """Made-up replay: nine tenths of the records arrive within one second, many at the same instant."""
    rng, start = random.Random(5), dt.datetime(2024, 1, 3, 12, tzinfo=dt.timezone.utc)
    rows = []
    for offset in range(1200):
        arrival = start + dt.timedelta(milliseconds=rng.randrange(4) if offset % 10 else rng.randrange(90_000))
        event = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.randrange(40_000) + 130 * offset)
        rows.append((rng.randrange(3), offset, arrival, f"u{offset % 7}", "g", event))
    expected, largest = {}, None
    for partition, offset, _, _, _, event in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        watermark = largest and largest - dt.timedelta(seconds=5)
        if watermark and watermark >= dt.datetime.combine(event.date() + dt.timedelta(days=1), dt.time()):
            expected[partition, offset] = watermark
        largest = max(event, largest or event)
    events = spark.createDataFrame(
        rows, "partition int, offset bigint, record_time timestamp, user_id string, game_id string, event_time timestamp_ntz"
    )
    assert 100 < len(expected) < len(rows)
    for ranges in (1, 7):
        audit = late_event_audit(events, ranges=ranges).collect()
        assert {(r.partition, r.offset): r.watermark for r in audit} == expected
    assert {(r.partition, r.offset) for r in mark_late(events).where("late").collect()} == set(expected)
    assert late_event_audit(events.limit(0)).count() == 0
