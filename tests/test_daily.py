"""Minute and day edges of the daily counts."""

import datetime as dt

from pyspark.sql import functions as F

from playtime.operators import daily
from playtime.operators.activity import block_times, play_sessions, player_retention

D = dt.datetime
EDGE_EVENTS = [
    ("user1", "game1", D(2024, 1, 1, 0, 0, 0), 420),
    ("user1", "game1", D(2024, 1, 1, 0, 0, 59, 999999), 420),
    ("user1", "game1", D(2024, 1, 1, 0, 1, 0), 421),
    ("user1", "game1", D(2024, 1, 1, 16, 59, 59), 1439),
    ("user1", "game1", D(2024, 1, 1, 17, 0, 0), 0),
    ("user1", "game1", D(2024, 1, 1, 23, 59, 59, 999000), 419),
    ("user1", "game1", D(2024, 1, 2, 0, 0, 0), 420),
    ("user1", "game2", D(2024, 1, 1, 0, 0, 30), 420),
    ("user2", "game1", D(2024, 1, 1, 12, 0, 0), 1140),
]


def events(spark, rows):
    return spark.createDataFrame(
        [(0, i, u, g, t) for i, (u, g, t, *_) in enumerate(rows)],
        "partition int, offset bigint, user_id string, game_id string, event_time timestamp_ntz",
    )


def test_minute_of_day(spark):
    got = [r["minute_of_day"] for r in daily.with_minutes(events(spark, EDGE_EVENTS)).orderBy("offset").collect()]
    assert got == [e[3] for e in EDGE_EVENTS]


def test_utc_and_local_days(spark):
    ev = events(spark, EDGE_EVENTS)
    utc = {(r[0], r[1], str(r[2])): r[3] for r in daily.daily_distinct_minutes(ev).collect()}
    assert utc == {
        ("user1", "game1", "2024-01-01"): 5,
        ("user1", "game1", "2024-01-02"): 1,
        ("user1", "game2", "2024-01-01"): 1,
        ("user2", "game1", "2024-01-01"): 1,
    }
    local = {(r[0], r[1], str(r[2])): r[3] for r in daily.daily_minutes_local_day(ev).collect()}
    assert local[("user1", "game1", "2024-01-01")] == 3
    assert local[("user1", "game1", "2024-01-02")] == 3


def test_labels(spark):
    ev = events(spark, EDGE_EVENTS[:1])
    shifted = daily.daily_distinct_minutes(ev, daily.LABELS_SHIFTED).first()
    assert (shifted["window_start"], shifted["window_end"]) == (D(2024, 1, 1, 7), D(2024, 1, 2, 7))
    utc = daily.daily_distinct_minutes(ev, daily.LABELS_UTC).first()
    assert (utc["window_start"], utc["window_end"]) == (D(2024, 1, 1), D(2024, 1, 2))


def test_counts_ignore_repeats_and_order(spark):
    ev = events(spark, EDGE_EVENTS)
    twice = ev.unionByName(ev).orderBy(F.rand(7))
    a = sorted(daily.daily_distinct_minutes(ev).collect())
    b = sorted(daily.daily_distinct_minutes(twice).collect())
    assert a == b


def test_minute_sets(spark):
    sets = {(r[0], r[1], str(r[2])): list(r[3]) for r in daily.daily_minute_sets(events(spark, EDGE_EVENTS)).collect()}
    assert sets[("user1", "game1", "2024-01-01")] == [0, 419, 420, 421, 1439]


def _brute_block(rows):
    """Block time per (user, game) by replaying every record time, for one day."""
    out = {}
    times = sorted({t for _, _, t in rows})
    games = {(u, g) for u, g, _ in rows}
    for u, g in games:
        for t in times:
            seen = {}
            for uu, gg, tt in rows:
                if uu == u and tt <= t:
                    seen.setdefault(gg, set()).add(tt.hour * 60 + tt.minute)
            game_hit = len(seen.get(g, ())) >= 60
            total_hit = sum(len(s) for s in seen.values()) >= 120
            if (game_hit or total_hit) and any(uu == u and tt == t for uu, _, tt in rows):
                out[(u, g)] = (t, "both" if game_hit and total_hit else "game" if game_hit else "total")
                break
    return out


def test_block_times_against_replay(spark):
    # made-up play: one user alternates two games, another plays one game for 70 minutes
    rows = []
    base = D(2024, 1, 1, 1, 0)
    for m in range(90):
        rows.append(("a", "g1" if m % 3 else "g2", base + dt.timedelta(minutes=m, seconds=m % 7)))
    for m in range(70):
        rows.append(("b", "g1", base + dt.timedelta(minutes=m)))
    rows.append(("b", "g1", base + dt.timedelta(minutes=5, seconds=3)))
    ev = daily.with_minutes(events(spark, rows))
    got = {(r["user_id"], r["game_id"]): (r["blocked_at"], r["reason"]) for r in block_times(ev).collect()}
    assert got == _brute_block(rows)


def test_sessions_and_retention(spark):
    """Made-up play: a pause of exactly 30 minutes goes on, a longer one does not; midnight does not matter."""
    night = D(2024, 1, 1, 23, 50)
    rows = [("a", game, night + dt.timedelta(minutes=m)) for game, m in [("g", 0), ("h", 0), ("g", 30), ("g", 61), ("g", 61)]]
    minutes = daily.with_minutes(events(spark, [*rows, ("b", "g", night)]))
    got = sorted(tuple(r) for r in play_sessions(minutes).collect())
    assert got == [
        ("a", night, night + dt.timedelta(minutes=30), 2, 2),
        ("a", night + dt.timedelta(minutes=61), night + dt.timedelta(minutes=61), 1, 1),
        ("b", night, night, 1, 1),
    ]
    first = dt.date(2024, 1, 1)
    assert sorted(tuple(r) for r in player_retention(minutes).collect()) == [
        ("g", first, 0, 2, 2), ("g", first, 1, 2, 1), ("h", first, 0, 1, 1)
    ]
