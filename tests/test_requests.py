"""Limits, lookups and key-value exports on hand-made daily rows."""

import datetime as dt
import json

from playtime.operators import exports, limits, lookups

DAY = dt.date(2024, 1, 1)
NEXT = dt.date(2024, 1, 2)
DAILY_DDL = "user_id string, game_id string, play_date date, distinct_minutes bigint"
REQ_DDL = "request_id bigint, user_id string, game_id string, as_of date"


def daily_rows(spark, rows):
    return spark.createDataFrame(rows, DAILY_DDL)


LIMIT_CASES = [
    # (the user's rows that day, asked game, can_play, current, total)
    ([], "g1", True, 0, 0),
    ([("g1", 59)], "g1", True, 59, 59),
    ([("g1", 60)], "g1", False, 60, 60),
    ([("g1", 60)], "g2", True, 0, 60),
    ([("g1", 59), ("g2", 60)], "g1", True, 59, 119),
    ([("g1", 59), ("g2", 59), ("g3", 2)], "g1", False, 59, 120),
    ([("g1", 59), ("g2", 59), ("g3", 2)], "g4", False, 0, 120),
    ([("g1", 59)], "", True, 0, 59),
]


def test_restriction_check(spark):
    rows, reqs = [], []
    for i, (games, asked, *_) in enumerate(LIMIT_CASES):
        user = f"u{i}"
        rows += [(user, g, DAY, m) for g, m in games]
        reqs.append((i, user, asked, DAY))
    rows.append(("u0", "g1", NEXT - dt.timedelta(days=2), 200))  # another day never counts
    got = lookups.restriction_check(spark.createDataFrame(reqs, REQ_DDL), daily_rows(spark, rows))
    result = {r["request_id"]: (r["can_play"], r["current_game_time"], r["total_play_time"]) for r in got.collect()}
    assert result == {i: tuple(c[2:]) for i, c in enumerate(LIMIT_CASES)}


def test_limits_over_table(spark):
    d = daily_rows(spark, [("u", "g1", DAY, 60), ("u", "g2", DAY, 70), ("v", "g1", DAY, 10)])
    breaches = {(r[0], r[2], r[3], r[4]) for r in limits.limit_breaches(d).collect()}
    assert breaches == {("u", 130, 2, True)}
    verdicts = {r["game_id"]: r["can_play"] for r in limits.can_play_all_keys(d).where("user_id = 'u'").collect()}
    assert verdicts == {"g1": False, "g2": False}


USAGE = [("u", "g1", DAY, 10), ("u", "g2", DAY, 20), ("U", "g1", DAY, 5)]


def test_usage_lookup_branches(spark):
    reqs = spark.createDataFrame(
        [(1, "u", "g1", DAY), (2, "u", None, DAY), (3, "u", "", DAY), (4, "u", "g9", DAY),
         (5, "nobody", "g1", DAY), (6, "u", "g1", NEXT), (6, "u", "g1", NEXT), (7, " u", "g1", DAY)],
        REQ_DDL,
    )
    got = lookups.usage_lookup(lookups.distinct_requests(reqs), daily_rows(spark, USAGE))
    result = sorted((r["request_id"], r["game_id"], r["distinct_minutes"], r["match"]) for r in got.collect())
    assert result == [
        (1, "g1", 10, "game"),
        (2, "g1", 10, "all"), (2, "g2", 20, "all"),
        (3, "g1", 10, "all"), (3, "g2", 20, "all"),
        (4, "g1", 10, "fallback"), (4, "g2", 20, "fallback"),
    ]


def test_point_and_day_lookups(spark):
    reqs = spark.createDataFrame([(1, "u", "g1", DAY), (2, "u", None, DAY), (3, "u", "G1", DAY)], REQ_DDL)
    d = daily_rows(spark, USAGE)
    assert [(r[0], r[4]) for r in lookups.lookup_user_game(reqs, d).collect()] == [(1, 10)]
    day = sorted((r[0], r[2]) for r in lookups.lookup_user_day(reqs, d).collect())
    assert day == [(1, "g1"), (1, "g2"), (2, "g1"), (2, "g2"), (3, "g1"), (3, "g2")]


def test_exports(spark):
    d = daily_rows(spark, [("u", "g1", DAY, 10), ('q"é', "g:2", DAY, 3)])
    counters = {r["key"]: (r["value"], r["ttl_seconds"]) for r in exports.counter_entries(d).collect()}
    assert counters["game_time:u:g1:2024-01-01"] == ("10", 86400)
    assert counters['game_time:q"é:g:2:2024-01-01'] == ("3", 86400)
    docs = {r["key"]: r["value"] for r in exports.document_entries(d).collect()}
    assert docs["user_game_time:u:g1:2024-01-01"] == '{"user_id":"u","game_id":"g1","distinct_minutes":10}'
    odd = json.loads(docs['user_game_time:q"é:g:2:2024-01-01'])
    assert odd == {"user_id": 'q"é', "game_id": "g:2", "distinct_minutes": 3}
    both = exports.all_entries(d)
    assert both.count() == 4 and both.select("key").distinct().count() == 4
