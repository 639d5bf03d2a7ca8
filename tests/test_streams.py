"""Stream jobs over landed topic files, one file per micro-batch."""

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from playtime.operators import daily, decode, lateness
from playtime.plans import streams
from playtime.sinks import daily_table
from playtime.sources import stream_messages, stream_table
from playtime.sources.schemas import ENVELOPE_SCHEMA, PLAY_CHECK_SCHEMA, VERDICT_SCHEMA
from playtime.streaming import checks, final, running
from playtime.streaming.common import read_batches
from tests.conftest import tables

D = dt.datetime
# Made-up play for the test: event times per landed file, in arrival order.
SEQUENCE = [
    [("a", D(2024, 1, 1, 10, 0, 0)), ("a", D(2024, 1, 1, 10, 0, 30)), ("a", D(2024, 1, 1, 23, 0, 0))],
    [("b", D(2024, 1, 1, 23, 30, 0))],
    [("a", D(2024, 1, 1, 5, 0, 0))],
    [("b", D(2024, 1, 2, 0, 0, 5))],
    [("a", D(2024, 1, 1, 6, 0, 0))],
    [("a", D(2024, 1, 1, 7, 0, 0)), ("a", "not a time")],
]
ARRIVAL = D(2024, 1, 2, 0, 0, 10, tzinfo=dt.timezone.utc)


def land(spark, folder, batches, first_offset=0):
    """Write each batch of events as its own file, oldest first."""
    os.makedirs(folder, exist_ok=True)
    offset = first_offset
    for i, batch in enumerate(batches):
        rows = []
        for user, t in batch:
            value = {"user_id": user, "game_id": "g", "event_time": t if isinstance(t, str) else t.isoformat()}
            rows.append((user.encode(), json.dumps(value).encode(), "user_game_events", 0, offset,
                         ARRIVAL + dt.timedelta(seconds=offset), 0))
            offset += 1
        part = os.path.join(folder, f"chunk-{first_offset + i:04d}")
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(part)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"chunk-{first_offset + i:04d}.parquet")
                os.rename(os.path.join(part, f), target)
                os.utime(target, (1_700_000_000 + offset, 1_700_000_000 + offset))
    return offset


def as_counts(df):
    return {(r["user_id"], str(r["play_date"])): r["distinct_minutes"] for r in df.collect()}


def run_final(spark, folder, work, per_trigger):
    sink = final.FinalSink(f"{work}/state", f"{work}/emitted", quarantine_root=f"{work}/quarantine")
    stream = stream_messages(spark, folder, name=None, max_files_per_trigger=per_trigger)
    final.run_final_stream(stream, f"{work}/checkpoint", sink)
    emitted = read_batches(spark, f"{work}/emitted",
                           "user_id string, game_id string, play_date date, distinct_minutes bigint, "
                           "window_start timestamp_ntz, window_end timestamp_ntz")
    return emitted


def test_final_stream_drops_late_records_per_record(spark, scratch):
    land(spark, f"{scratch}/topic", SEQUENCE)
    emitted = run_final(spark, f"{scratch}/topic", f"{scratch}/w1", 1)
    assert as_counts(emitted) == {("a", "2024-01-01"): 3, ("b", "2024-01-01"): 1}
    assert emitted.where(F.col("user_id") == "a").first()["window_start"] == D(2024, 1, 1, 7)
    assert final.dropped_late(spark, f"{scratch}/w1/state") == 2
    rejected = spark.read.parquet(f"{scratch}/w1/quarantine").collect()
    assert [r["reason"] for r in rejected] == ["bad_time"]


def test_final_stream_does_not_depend_on_batching(spark, scratch):
    land(spark, f"{scratch}/topic", SEQUENCE)
    one_by_one = as_counts(run_final(spark, f"{scratch}/topic", f"{scratch}/w1", 1))
    all_at_once = as_counts(run_final(spark, f"{scratch}/topic", f"{scratch}/w2", None))
    assert one_by_one == all_at_once

    msgs = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{scratch}/topic")
    marked = lateness.mark_late(decode.decode_events(msgs))
    assert marked.where("late").count() == 2


def test_running_stream_restart_matches_uninterrupted_run(spark, scratch):
    # made-up arrival-ordered play spread over two record days
    batches = [[("a", D(2024, 1, 1, 10, m)), ("b", D(2024, 1, 1, 11, m))] for m in range(6)]
    first_half, second_half = batches[:3], batches[3:]

    land(spark, f"{scratch}/full", batches)
    whole = f"{scratch}/whole"
    sink = running.RunningSink(f"{whole}/changelog")
    running.run_running_stream(spark, stream_messages(spark, f"{scratch}/full", name=None,
                                                      max_files_per_trigger=1), f"{whole}/cp", sink)

    resumed = f"{scratch}/resumed"
    offset = land(spark, f"{scratch}/part", first_half)
    sink = running.RunningSink(f"{resumed}/changelog")
    running.run_running_stream(spark, stream_messages(spark, f"{scratch}/part", name=None,
                                                      max_files_per_trigger=1), f"{resumed}/cp", sink)
    land(spark, f"{scratch}/part", second_half, first_offset=offset)
    running.run_running_stream(spark, stream_messages(spark, f"{scratch}/part", name=None,
                                                      max_files_per_trigger=1), f"{resumed}/cp", sink)

    a = streams.final_running_rows(streams.changelog_rows(spark, f"{whole}/changelog"))
    b = streams.final_running_rows(streams.changelog_rows(spark, f"{resumed}/changelog"))
    assert sorted(a.collect()) == sorted(b.collect())
    msgs = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{scratch}/full")
    batch = daily.daily_minutes_record_clock(decode.classify(msgs, decode.STRICT))
    assert sorted(a.collect()) == sorted(batch.collect())
    assert as_counts(a) == {("a", "2024-01-02"): 6, ("b", "2024-01-02"): 6}


def test_running_stream_updates_table_then_counters(spark, scratch):
    land(spark, f"{scratch}/topic", [[("a", D(2024, 1, 1, 10, 0))], [("a", D(2024, 1, 1, 10, 5))]])
    path = f"{scratch}/daily"
    stored = spark.createDataFrame(
        [("a", "g", dt.date(2024, 1, 2), 50, D(2024, 1, 2, 7), D(2024, 1, 3, 7))],
        "user_id string, game_id string, play_date date, distinct_minutes bigint, "
        "window_start timestamp_ntz, window_end timestamp_ntz",
    )
    daily_table.write_daily(stored, path)
    sink = running.RunningSink(f"{scratch}/changelog", path, f"{scratch}/kv")
    running.run_running_stream(spark, stream_messages(spark, f"{scratch}/topic", name=None,
                                                      max_files_per_trigger=1), f"{scratch}/cp", sink)
    rows = daily_table.read_daily_table(spark, path).collect()
    assert [(r["distinct_minutes"], r["window_start"]) for r in rows] == [(2, D(2024, 1, 2, 7))]
    kv = spark.read.parquet(f"{scratch}/kv").orderBy("batch_id").collect()
    assert [r["value"] for r in kv] == ["1", "2"]


def test_check_stream_answers_each_request_once(spark, scratch):
    daily_path = f"{scratch}/daily.parquet"
    spark.createDataFrame(
        [("u", "g", dt.date(2024, 1, 1), 60, D(2024, 1, 1), D(2024, 1, 2))],
        "user_id string, game_id string, play_date date, distinct_minutes bigint, "
        "window_start timestamp_ntz, window_end timestamp_ntz",
    ).write.parquet(daily_path)
    folder = f"{scratch}/checks"
    os.makedirs(folder)
    at = D(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    for i, reqs in enumerate([[(1, "u", "g")], [(1, "u", "g"), (2, "u", "h")]]):
        df = spark.createDataFrame([(r, u, g, dt.date(2024, 1, 1), at) for r, u, g in reqs], PLAY_CHECK_SCHEMA)
        df.coalesce(1).write.parquet(f"{folder}/b{i}")
    stream = stream_table(spark, f"{folder}/*", PLAY_CHECK_SCHEMA, max_files_per_trigger=1)
    checks.run_check_stream(stream, f"{scratch}/cp", checks.CheckSink(daily_path, f"{scratch}/answers"))
    answers = read_batches(spark, f"{scratch}/answers", VERDICT_SCHEMA).collect()
    assert sorted((r["request_id"], r["can_play"], r["total_play_time"]) for r in answers) == [
        (1, False, 60), (2, True, 60)
    ]


def test_streams_read_a_table_of_many_files(spark, scratch):
    source = tables("sf0.001")
    for name in ("game_messages", "daily_game_time", "play_checks"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.stream_daily_running, streams.restriction_stream_job):
        one, many = (sorted(map(str, job(spark, folder).drop("emitted_at").collect())) for folder in (source, scratch))
        assert one and one == many


def test_a_lagging_partition_is_counted(spark, scratch):
    """Made-up records: partition 1 is read a file later, with records of the day before."""
    def land_one(partition, day):
        value = f'{{"user_id": "u{partition}", "game_id": "g", "event_time": "2024-01-{day:02}T10:00"}}'.encode()
        record = (b"k", value, "t", partition, day, dt.datetime(2024, 1, day, 23, tzinfo=dt.timezone.utc), 0)
        spark.createDataFrame([record], ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        time.sleep(1.1)  # files are taken by their time in seconds

    for partition, day in [(0, 1), (0, 2), (1, 1), (1, 2)]:
        land_one(partition, day)
    out = streams.run_record_clock(spark, f"{scratch}/topic", f"{scratch}/work", max_files_per_trigger=1, file_glob=None)
    rows = streams.final_running_rows(streams.changelog_rows(spark, out["changelog"])).collect()
    assert sorted((r.user_id, r.play_date.day) for r in rows) == [("u0", 1), ("u0", 2), ("u1", 1), ("u1", 2)]
