"""Results stay exact when one key holds a third of all rows."""

import datetime as dt
import random

from playtime.operators import daily, table
from playtime.operators.lateness import late_event_audit
from playtime.sources.schemas import DAILY_SCHEMA


def _made_up_events(n=30000, seed=11):
    """Made-up events: a third from one user in one game on one day, the rest spread out."""
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            user, game, day = "hot", "g", 0
        else:
            user, game, day = f"u{rng.randrange(200)}", f"g{rng.randrange(5)}", rng.randrange(3)
        t = base + dt.timedelta(days=day, seconds=rng.randrange(86400), microseconds=rng.randrange(10**6))
        arrival = dt.datetime(2024, 1, 4, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=i)
        rows.append((i % 4, i, arrival, user, game, t))
    return rows


def test_hot_key_counts_match_python(spark):
    rows = _made_up_events()
    df = spark.createDataFrame(
        rows, "partition int, offset bigint, record_time timestamp, user_id string, game_id string, "
              "event_time timestamp_ntz",
    ).repartition(16)
    got = {(r[0], r[1], r[2]): r[3] for r in daily.daily_distinct_minutes(df).collect()}
    expected = {}
    for _, _, _, u, g, t in rows:
        expected.setdefault((u, g, t.date()), set()).add(t.hour * 60 + t.minute)
    assert got == {k: len(v) for k, v in expected.items()}
    assert got[("hot", "g", dt.date(2024, 1, 1))] > 1400

    # Arrival is in offset order and every event is of an earlier day, so every record after the
    # first one arriving on a later day is late; check against a running maximum in plain Python.
    late = {r["offset"] for r in late_event_audit(df).collect()}
    running, expected_late = None, set()
    for _, off, _, _, _, t in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        if running is not None and running - dt.timedelta(seconds=5) >= dt.datetime.combine(t.date(), dt.time()) + dt.timedelta(days=1):
            expected_late.add(off)
        running = t if running is None else max(running, t)
    assert late == expected_late


def test_hot_key_in_stored_table(spark):
    start = dt.datetime(2024, 1, 1)
    hot = [("hot", "g", dt.date(2024, 1, 1), m % 50, start, start + dt.timedelta(days=1)) for m in range(5000)]
    rest = [(f"u{i}", "g", dt.date(2024, 1, 1), i % 1441, start, start + dt.timedelta(days=1)) for i in range(10000)]
    df = spark.createDataFrame(hot + rest, DAILY_SCHEMA).repartition(16)
    clean = {r["user_id"]: r["distinct_minutes"] for r in table.clean_daily(df).collect()}
    assert clean["hot"] == 49 and len(clean) == 10001
    dup = [r for r in table.constraint_violations(df).collect() if r["user_id"] == "hot"]
    assert [(r["kind"], r["rows"]) for r in dup] == [("duplicate_key", 5000)]
