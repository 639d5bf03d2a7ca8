"""Audits and live checks on hand-made input."""

import datetime as dt
import random

from pyspark.sql import functions as F

from playtime.operators import activity, audits, live, replay
from playtime.sinks import daily_table
from playtime.sources.schemas import DAILY_SCHEMA, ENVELOPE_SCHEMA, PLAY_CHECK_SCHEMA, UPDATE_SCHEMA

DAY = dt.date(2024, 1, 1)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def topic(spark, values, offsets=None, minutes=None):
    """Made-up records of one partition, a minute apart."""
    places = offsets or range(len(values))
    times = minutes or range(len(values))
    rows = [(b"k", v, "t", 0, o, T0 + dt.timedelta(minutes=m), 0) for v, o, m in zip(values, places, times)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_fields_escaped_repeated_nested(spark):
    values = [
        b'{"a": 1, "a": "x", "\\u0062": {"c": [1]}, "d": null, "e": [true], "f": false}',
        b' {"b": 2.5}\n', b'{"b": 1} {"b": 2}', b'{"b": 1},{}', b'[{"b": 1}]', b"{'b': 1}", b'{"b": "\xff"}', b"", None, b"null", b"{}",
    ]
    messages = topic(spark, values)
    rows = audits.payload_fields(messages.union(messages)).collect()
    found = {(r["field"], r["json_type"], r["records"]) for r in rows}
    assert found == {("a", "string", 1), ("b", "object", 1), ("b", "number", 1), ("d", "null", 1), ("e", "array", 1), ("f", "boolean", 1)}


def test_landing_audit_across_blocks(spark):
    offsets, minutes = [3, 4, 9, 10, 25], [0, 5, 4, 6, 7]
    messages = topic(spark, [b"x"] * 5, offsets, minutes)
    row = audits.landing_audit(messages.union(messages.limit(1)), block=5).first()
    assert (row.landed_rows, row.records, row.first_offset, row.last_offset) == (6, 5, 3, 25)
    assert (row.missing_offsets, row.out_of_order) == (4 + 14, 1)


def test_simultaneous_minutes_equal_a_count_of_sets(spark):
    draw = random.Random(5)
    played = [(f"u{draw.randrange(3)}", f"g{draw.randrange(4)}", DAY, draw.randrange(1440)) for _ in range(900)]
    minutes = spark.createDataFrame(played, "user_id string, game_id string, play_date date, minute_of_day int")
    expected = set()
    for user in {p[0] for p in played}:
        pairs = {(p[1], p[3]) for p in played if p[0] == user}
        real = {m for _, m in pairs}
        shared = sum(sum((g, m) in pairs for g in ("g0", "g1", "g2", "g3")) > 1 for m in real)
        expected.add((user, DAY, shared, len(pairs), len(real), len(pairs) >= 120 > len(real)))
    assert {tuple(r) for r in activity.simultaneous_play(minutes).collect()} == expected


def test_live_checks_equal_a_replay(spark):
    """A third of the made-up records and checks are of one user."""
    draw = random.Random(7)
    users = ["user1", "user1", "a", "b", "c", "d"]
    moments = sorted(draw.sample(range(86400), 4000))
    records = [(draw.choice(users), f"g{draw.randrange(2)}", at, at - draw.randrange(600)) for at in moments]
    time = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    classified = spark.createDataFrame(
        [(u, g, time(at), time(event).replace(tzinfo=None), None) for u, g, at, event in records],
        "user_id string, game_id string, timestamp timestamp, event_time timestamp_ntz, reason string",
    )
    asked = [(i, draw.choice([*users, "nobody"]), draw.choice(["g0", "g1", ""]), draw.choice(moments)) for i in range(300)]
    checks = spark.createDataFrame([(i, u, g, DAY, time(at)) for i, u, g, at in asked], PLAY_CHECK_SCHEMA)
    expected = {}
    for i, user, game, at in asked:
        seen = {(g, event // 60) for u, g, arrived, event in records if u == user and arrived <= at}
        own = sum(g == game for g, _ in seen)
        expected[i] = (own < 60 and len(seen) < 120, own, len(seen))
    got = {r.request_id: (r.can_play, r.current_game_time, r.total_play_time) for r in live.live_restrictions(checks, classified).collect()}
    assert got == expected
    assert {v[0] for v in expected.values()} == {True, False}


def test_replay_resumes_and_keeps_first_bounds(spark, scratch):
    start = dt.datetime(2024, 1, 1)
    bounds = lambda hours: (start + dt.timedelta(hours=hours), start + dt.timedelta(hours=24 + hours))
    stored = spark.createDataFrame([("a", "g", DAY, 50, *bounds(7))], DAILY_SCHEMA)
    updates = [(3, "a", "g", DAY, 10, *bounds(0), T0), (1, "b", "g", DAY, 5, *bounds(0), T0), (2, "b", "g", DAY, 4, *bounds(7), T0)]
    changelog = spark.createDataFrame([*updates, updates[0]], UPDATE_SCHEMA)
    assert replay.replay_changelog(spark, changelog, scratch, upto=1) == 1
    counts = lambda: {r.user_id: (r.distinct_minutes, r.window_start) for r in replay.read_replayed(spark, stored, scratch).collect()}
    assert counts() == {"a": (50, bounds(7)[0]), "b": (5, start)}
    for _ in range(2):
        assert replay.replay_changelog(spark, changelog, scratch) == 3
        assert counts() == {"a": (10, bounds(7)[0]), "b": (4, start)}


def test_lookup_by_game_skips_row_groups(spark, scratch):
    start = dt.datetime(2024, 1, 1)
    rows = spark.range(2000).select(
        F.concat(F.lit("u"), "id").alias("user_id"), F.concat(F.lit("g"), F.col("id") % 50 * 2).alias("game_id"),
        F.lit(DAY).alias("play_date"), F.lit(1).cast("bigint").alias("distinct_minutes"),
        F.lit(start).cast("timestamp_ntz").alias("window_start"), F.lit(start).cast("timestamp_ntz").alias("window_end"),
    )
    daily_table.write_daily(rows, f"{scratch}/daily")

    def rows_read(game):
        found = daily_table.read_daily_table(spark, f"{scratch}/daily").where(F.col("game_id") == game).select("user_id", "game_id")
        plan = found._jdf.queryExecution().executedPlan()
        count = len(found.collect())
        leaf = plan.collectLeaves().head()
        return count, leaf.metrics().apply("numOutputRows").value()

    assert rows_read("g4") == (40, 2000)
    assert rows_read("g5") == (0, 0)  # lies between other ids, so only the bloom filter rules it out


def test_readers_leave_a_begun_replacement_to_the_writer(spark, scratch):
    """Made-up crash: new rows are staged and noted, their date is not yet replaced."""
    start = dt.datetime(2024, 1, 1)
    row = lambda user, n: (user, "g", DAY, n, start, start)
    daily_table.write_daily(spark.createDataFrame([row("a", 1), row("b", 2)], DAILY_SCHEMA), f"{scratch}/daily")
    daily_table.write_daily(spark.createDataFrame([row("a", 9)], DAILY_SCHEMA), f"{scratch}/staged")
    daily_table._write_note(spark, f"{scratch}/daily/_replacements/x.json", f'{{"staged": "{scratch}/staged"}}')
    stored = lambda: {r.user_id: r.distinct_minutes for r in spark.read.parquet(f"{scratch}/daily").collect()}
    seen = lambda: {r.user_id: r.distinct_minutes for r in daily_table.read_daily_table(spark, f"{scratch}/daily").collect()}
    assert seen() == {"a": 9} and stored() == {"a": 1, "b": 2}
    daily_table.merge_into(spark, f"{scratch}/daily", spark.createDataFrame([row("c", 3)], DAILY_SCHEMA))
    assert seen() == stored() == {"a": 9, "c": 3}
