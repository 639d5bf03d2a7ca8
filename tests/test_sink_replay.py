"""Replaying a micro-batch into a stream sink leaves every output unchanged."""

import datetime as dt
import json
import os

from playtime.sinks import daily_table
from playtime.sources.schemas import ENVELOPE_SCHEMA
from playtime.streaming import final, running
from playtime.streaming.common import read_batches

ARRIVAL = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)
EMITTED = "user_id string, game_id string, play_date date, distinct_minutes bigint, " \
          "window_start timestamp_ntz, window_end timestamp_ntz"


def batch(spark, events, first_offset):
    """Made-up landed messages for the test."""
    rows = []
    for i, (user, t) in enumerate(events):
        value = json.dumps({"user_id": user, "game_id": "g", "event_time": t})
        off = first_offset + i
        rows.append((user.encode(), value.encode(), "user_game_events", 0, off, ARRIVAL + dt.timedelta(seconds=off), 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def snapshot(spark, root, schema):
    return sorted(read_batches(spark, root, schema).collect())


def test_final_sink_replayed_batch(spark, scratch):
    sink = final.FinalSink(f"{scratch}/state", f"{scratch}/emitted", f"{scratch}/daily")
    daily_table.write_daily(spark.createDataFrame([], EMITTED), f"{scratch}/daily")
    b0 = batch(spark, [("a", "2024-01-01T10:00:00"), ("a", "2024-01-01T11:00:00")], 0)
    b1 = batch(spark, [("a", "2024-01-02T00:10:00"), ("a", "2024-01-01T12:00:00")], 2)
    sink(b0, 0)
    sink(b1, 1)
    first = snapshot(spark, f"{scratch}/emitted", EMITTED)
    table_first = sorted(daily_table.read_daily_table(spark, f"{scratch}/daily").collect())
    sink(b1, 1)
    assert snapshot(spark, f"{scratch}/emitted", EMITTED) == first
    assert sorted(daily_table.read_daily_table(spark, f"{scratch}/daily").collect()) == table_first
    assert [(r["user_id"], r["distinct_minutes"]) for r in first] == [("a", 2)]
    assert final.dropped_late(spark, f"{scratch}/state") == 1
    # Minutes stay until the batch that closed their day is committed, then go.
    sink(batch(spark, [("b", "2024-01-02T01:00:00")], 4), 2)
    assert sorted(n for n in os.listdir(f"{scratch}/state/minutes") if n[0] != ".") == ["batch_id=1", "batch_id=2"]


def test_running_sink_replayed_batch(spark, scratch):
    msgs = batch(spark, [("a", "2024-01-01T10:00:00"), ("a", "2024-01-01T10:07:00")], 0)
    sets = running.running_minute_sets(msgs)
    daily_table.write_daily(spark.createDataFrame([], EMITTED), f"{scratch}/daily")
    sink = running.RunningSink(f"{scratch}/changelog", f"{scratch}/daily", f"{scratch}/kv")
    sink(sets, 0)
    table_first = sorted(daily_table.read_daily_table(spark, f"{scratch}/daily").collect())
    kv_first = sorted(spark.read.parquet(f"{scratch}/kv").collect())
    sink(sets, 0)
    assert sorted(daily_table.read_daily_table(spark, f"{scratch}/daily").collect()) == table_first
    assert sorted(spark.read.parquet(f"{scratch}/kv").collect()) == kv_first
    assert [(r["play_date"], r["distinct_minutes"]) for r in table_first] == [(dt.date(2024, 1, 3), 2)]


class _FileStore:
    """An in-process stand-in for a key-value client, made up for the test: it
    appends each entry to a file in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def set_many(self, entries):
        import os
        import uuid

        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as out:
            for key, value, ttl in entries:
                out.write(f"{key}|{value}|{ttl}\n")


def test_running_sink_delivers_counters_after_table_write(spark, scratch):
    import os

    store = os.path.join(scratch, "store")
    os.makedirs(store)
    msgs = batch(spark, [("a", "2024-01-01T10:00:00"), ("b", "2024-01-01T10:07:00")], 0)
    daily_table.write_daily(spark.createDataFrame([], EMITTED), f"{scratch}/daily")
    sink = running.RunningSink(f"{scratch}/changelog", f"{scratch}/daily", client_factory=lambda: _FileStore(store))
    sink(running.running_minute_sets(msgs), 0)
    lines = sorted(line for f in os.listdir(store) for line in open(os.path.join(store, f)).read().splitlines())
    assert lines == ["game_time:a:g:2024-01-03|1|86400", "game_time:b:g:2024-01-03|1|86400"]
