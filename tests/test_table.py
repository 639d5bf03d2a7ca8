"""Resolution of the stored table, merges, staged date replacement and replay."""

import datetime as dt
import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest

from playtime.operators import table
from playtime.operators.replay import read_replayed, replay_changelog
from playtime.sinks import daily_table, jdbc
from playtime.sinks.kv import deliver_entries
from playtime.sources.schemas import DAILY_COLUMNS, DAILY_SCHEMA, UPDATE_SCHEMA

DAY = dt.date(2024, 1, 1)
OTHER = dt.date(2024, 1, 5)
MID = dt.datetime(2024, 1, 1, 0, 0)
SEVEN = dt.datetime(2024, 1, 1, 7, 0)


def row(user, minutes, start, day=DAY, game="g"):
    return (user, game, day, minutes, start, start + dt.timedelta(days=1))


def stored(spark):
    return spark.createDataFrame(
        [row("a", 10, MID), row("b", 10, MID), row("c", 10, MID), row("z", 4, MID, OTHER)], DAILY_SCHEMA
    )


def incoming(spark):
    return spark.createDataFrame([row("a", 12, SEVEN), row("b", 3, MID), row("d", 1, SEVEN)], DAILY_SCHEMA)


def as_map(df):
    return {r["user_id"]: (r["distinct_minutes"], r["window_start"].hour) for r in df.collect()}


def test_upsert_modes(spark):
    count_only = as_map(table.upsert(stored(spark), incoming(spark), table.COUNT_ONLY))
    assert count_only == {"a": (12, 0), "b": (3, 0), "c": (10, 0), "d": (1, 7), "z": (4, 0)}
    full = as_map(table.upsert(stored(spark), incoming(spark), table.FULL_ROW))
    assert full == {"a": (12, 7), "b": (3, 0), "c": (10, 0), "d": (1, 7), "z": (4, 0)}


def test_upsert_is_idempotent(spark):
    for mode in (table.COUNT_ONLY, table.FULL_ROW):
        once = table.upsert(stored(spark), incoming(spark), mode)
        twice = table.upsert(once, incoming(spark), mode)
        assert sorted(once.collect()) == sorted(twice.collect())


def test_clean_and_violations(spark):
    rows = [
        row("a", 10, MID), row("a", 10, MID), row("a", 12, SEVEN), row("a", 12, MID),
        row("b", None, MID), row("b", 5, MID), row("c", 2000, MID), ("d", "g", DAY, 1, MID, None),
    ]
    df = spark.createDataFrame(rows, DAILY_SCHEMA)
    clean = as_map(table.clean_daily(df))
    assert clean == {"a": (12, 0), "b": (5, 0)}
    kinds = sorted((r["user_id"], r["kind"], r["rows"]) for r in table.constraint_violations(df).collect())
    assert kinds == [("a", "duplicate_key", 4), ("b", "duplicate_key", 2), ("b", "not_null", 1), ("d", "not_null", 1)]
    problems = sorted((r["user_id"], r["problem"]) for r in table.value_checks(df).collect())
    assert problems == [("c", "minutes_range")]


def test_latest_updates_and_regressions(spark):
    emitted = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    ups = [
        (1, "a", "g", DAY, 5, MID, MID + dt.timedelta(days=1), emitted),
        (2, "a", "g", DAY, 9, MID, MID + dt.timedelta(days=1), emitted),
        (2, "a", "g", DAY, 9, MID, MID + dt.timedelta(days=1), emitted),
        (4, "a", "g", DAY, 7, MID, MID + dt.timedelta(days=1), emitted),
    ]
    df = spark.createDataFrame(ups, UPDATE_SCHEMA)
    latest = table.latest_updates(df).collect()
    assert [(r["batch_id"], r["distinct_minutes"]) for r in latest] == [(4, 7)]
    reg = [(r["batch_id"], r["previous_minutes"], r["distinct_minutes"]) for r in table.count_regressions(df).collect()]
    assert reg == [(4, 9, 7)]


def _files_by_date(path):
    out = {}
    for d in os.listdir(path):
        if d.startswith("play_date="):
            out[d] = sorted(os.listdir(os.path.join(path, d)))
    return out


def test_merge_rewrites_only_touched_dates(spark, scratch):
    path = os.path.join(scratch, "daily")
    daily_table.write_daily(stored(spark), path)
    before = _files_by_date(path)
    daily_table.merge_into(spark, path, incoming(spark), table.COUNT_ONLY)
    after = _files_by_date(path)
    assert after["play_date=2024-01-05"] == before["play_date=2024-01-05"]
    assert after["play_date=2024-01-01"] != before["play_date=2024-01-01"]
    result = as_map(daily_table.read_daily_table(spark, path))
    assert result == {"a": (12, 0), "b": (3, 0), "c": (10, 0), "d": (1, 7), "z": (4, 0)}
    daily_table.merge_into(spark, path, incoming(spark), table.COUNT_ONLY)
    assert as_map(daily_table.read_daily_table(spark, path)) == result


def test_replay_matches_merge_and_resumes(spark, scratch):
    emitted = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    ups = []
    for batch, (user, minutes, day) in enumerate([("a", 3, DAY), ("b", 20, DAY), ("a", 1, DAY), ("y", 2, OTHER),
                                                  ("b", 25, DAY), ("e", 9, DAY)]):
        start = dt.datetime.combine(day, dt.time())
        ups.append((batch, user, "g", day, minutes, start, start + dt.timedelta(days=1), emitted))
    changelog = spark.createDataFrame(ups + ups[:2], UPDATE_SCHEMA)
    expected = sorted(table.upsert(stored(spark), table.latest_updates(changelog), table.COUNT_ONLY).collect())

    path = os.path.join(scratch, "daily")
    progress = os.path.join(scratch, "progress")
    daily_table.write_daily(stored(spark), path)
    assert replay_changelog(spark, changelog.where("batch_id < 2"), progress) == 1
    assert replay_changelog(spark, changelog, progress) == 5
    assert replay_changelog(spark, changelog, progress) == 5
    replayed = read_replayed(spark, daily_table.read_daily_table(spark, path), progress)
    got = sorted(replayed.select(*DAILY_COLUMNS).collect())
    assert got == expected


def test_merge_statement_modes():
    count_only = jdbc.merge_sql("daily", "staging")
    assert "UPDATE SET distinct_minutes = s.distinct_minutes WHEN" in count_only
    assert "window_start = s.window_start" in jdbc.merge_sql("daily", "staging", jdbc.FULL_ROW)


class _FakeStore:
    """An in-process stand-in for a key-value store client, made up for the test."""

    def __init__(self, folder):
        self.folder = folder

    def set_many(self, entries):
        with open(os.path.join(self.folder, f"{os.getpid()}-{id(self)}-{len(entries)}.txt"), "a") as out:
            for key, value, ttl in entries:
                out.write(f"{key}\t{value}\t{ttl}\n")


def test_deliver_entries(spark, scratch):
    entries = spark.createDataFrame(
        [(f"game_time:u{i}:g:2024-01-01", str(i), 86400) for i in range(50)], "key string, value string, ttl_seconds int"
    ).repartition(4)
    deliver_entries(entries, lambda: _FakeStore(scratch), chunk_size=7)
    lines = []
    for f in os.listdir(scratch):
        with open(os.path.join(scratch, f)) as fh:
            lines += fh.read().splitlines()
    assert sorted(lines) == sorted(f"game_time:u{i}:g:2024-01-01\t{i}\t86400" for i in range(50))


def test_written_table_prunes_dates_and_sorts_rows(spark, scratch):
    from pyspark.sql import functions as F

    from playtime.sources import read_daily

    rows = [(f"u{i % 7}", f"g{i % 3}", DAY if i % 2 else OTHER, i, MID, MID + dt.timedelta(days=1)) for i in range(60)]
    path = os.path.join(scratch, "daily")
    daily_table.write_daily(spark.createDataFrame(rows, DAILY_SCHEMA).dropDuplicates(["user_id", "game_id", "play_date"]), path)
    one_day = read_daily(spark, path, DAY, DAY)
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(play_date" in plan
    files = [r[0] for r in one_day.select(F.input_file_name()).distinct().collect()]
    assert files and all("play_date=2024-01-01" in f for f in files)
    for f in files:
        got = [(r["user_id"], r["game_id"]) for r in spark.read.parquet(f).collect()]
        assert got == sorted(got)


def test_half_done_replacement_loses_no_rows(spark, scratch, monkeypatch):
    """A crash after a date's folder is deleted: the next read completes the swap from the staged rows."""
    path = os.path.join(scratch, "daily")
    daily_table.write_daily(stored(spark), path)
    before = as_map(daily_table.read_daily_table(spark, path))

    def crash(session, staging, target):
        shutil.rmtree(os.path.join(target, f"play_date={DAY}"))
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(daily_table, "_swap_dates", crash)
        with pytest.raises(RuntimeError, match="lost"):
            daily_table.merge_into(spark, path, incoming(spark), table.COUNT_ONLY)
    after = as_map(daily_table.read_daily_table(spark, path))
    assert before.keys() <= after.keys() and after == {"a": (12, 0), "b": (3, 0), "c": (10, 0), "d": (1, 7), "z": (4, 0)}


def test_merged_files_stay_sorted(spark, scratch):
    path = os.path.join(scratch, "daily")
    start = dt.datetime.combine(DAY, dt.time())
    users = [(f"u{i * 7919 % 5000:05}", "g", DAY, i % 90, start, start + dt.timedelta(days=1)) for i in range(5000)]
    rows = spark.createDataFrame(users, DAILY_SCHEMA)
    daily_table.write_daily(rows.limit(2000), path)
    daily_table.merge_into(spark, path, rows, table.FULL_ROW)
    for name in glob.glob(f"{path}/play_date={DAY}/*.parquet"):
        column = pq.read_table(name, partitioning=None)["user_id"].to_pylist()
        assert column == sorted(column)
