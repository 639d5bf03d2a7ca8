"""Streams over topics landed in any order, in any number of files, and across restarts."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playtime.plans import streams
from playtime.sources import arrival, read_messages, stream_messages
from playtime.sources.arrival import land_in_arrival_order
from playtime.sources.schemas import DAILY_SCHEMA, ENVELOPE_SCHEMA
from playtime.streaming import archive
from tests.conftest import rows_of, tables


def shuffled_topic(spark, scratch, files):
    """A table folder whose topic lies shuffled over many files."""
    topic = read_messages(spark, f"{tables('sf0.001')}/game_messages.parquet")
    topic.repartition(files, F.xxhash64("offset", "partition")).write.parquet(f"{scratch}/game_messages.parquet")
    return scratch


def test_final_counts_do_not_depend_on_files_or_batches(spark, scratch):
    whole = rows_of(streams.stream_daily_final(spark, tables("sf0.001")))
    folder = shuffled_topic(spark, scratch, 40)
    landed = streams.land_topic(spark, folder, f"{scratch}/landed", files=12)
    out = streams.run_event_clock(spark, landed, f"{scratch}/work", max_files_per_trigger=4, file_glob=None, recursive=True)
    emitted = spark.read.parquet(out["emitted"]).select(
        "user_id", "game_id", "play_date", "distinct_minutes", "window_start", "window_end"
    )
    assert whole and rows_of(emitted) == whole


def test_landed_files_follow_arrival_order(spark, scratch):
    folder = shuffled_topic(spark, scratch, 7)
    topic = read_messages(spark, f"{folder}/game_messages.parquet")
    half = topic.selectExpr("percentile_approx(timestamp, 0.5)").first()[0]
    land_in_arrival_order(topic.where(F.col("timestamp") < half), f"{scratch}/landed", files=3)
    land_in_arrival_order(topic.where(F.col("timestamp") >= half), f"{scratch}/landed", files=3)
    files = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/landed").groupBy(
        F.col("_metadata.file_modification_time").alias("at")
    ).agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
          F.max(F.struct("timestamp", "partition", "offset")).alias("last")).orderBy("at").collect()
    assert len(files) == 6
    assert all(one["last"] < two["first"] for one, two in zip(files, files[1:]))


def archived(spark, scratch, landed, name, files_per_batch):
    work = f"{scratch}/{name}"
    streams.run_archive(spark, landed, work, f"{work}/events", files_per_batch)
    return work, rows_of(archive.read_archive(spark, f"{work}/events"))


def test_archive_is_the_same_for_any_batches_restart_replay_or_second_run(spark, scratch):
    landed = streams.land_topic(spark, tables("sf0.001"), scratch, files=6)
    _, whole = archived(spark, scratch, landed, "whole", None)
    work, cut = archived(spark, scratch, landed, "cut", 2)
    assert whole and cut == whole

    # A batch done again, as after a crash before its commit, replaces its own rows.
    last = stream_messages(spark, landed, name=None, recursive=True)
    sink = archive.ArchiveSink(f"{work}/events", f"{work}/quarantine", f"{work}/checkpoint")
    files = sorted(spark.read.option("recursiveFileLookup", "true").parquet(landed).inputFiles())
    assert last.isStreaming
    sink(spark.read.schema(ENVELOPE_SCHEMA).parquet(*files[4:]), 2)
    assert rows_of(archive.read_archive(spark, f"{work}/events")) == whole

    # A second stream over the same topic, from its start, adds nothing.
    streams.run_archive(spark, landed, f"{scratch}/second", f"{work}/events", 3)
    assert rows_of(archive.read_archive(spark, f"{work}/events")) == whole


def message(key, value, offset, at):
    return key, value, "t", 0, offset, at, 0


def test_archive_keeps_the_first_of_equal_events(spark, scratch):
    """Made-up records: a repeat a day later, equal values under other keys, and no key at all."""
    at = dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc)
    value = json.dumps({"user_id": "u", "game_id": "g", "event_time": "2024-01-01T09:00"}).encode()
    rows = [message(b"u", value, 0, at), message(None, value, 1, at), message(b"-", value, 2, at)]
    later = [message(k, value, o + 3, at + dt.timedelta(days=1)) for k, _, _, _, o, _, _ in rows]
    for part in (rows, later):
        land_in_arrival_order(spark.createDataFrame(part, ENVELOPE_SCHEMA), f"{scratch}/topic", files=1)
    _, found = archived(spark, scratch, f"{scratch}/topic", "work", 1)
    assert [row[1] for row in found] == [0, 1, 2]


def test_a_run_that_drops_records_fails(spark, scratch):
    """Made-up records: partition 1 is read two days behind partition 0."""
    for partition, day in [(0, 1), (0, 5), (0, 6), (1, 1), (0, 7)]:
        value = f'{{"user_id": "u{partition}", "game_id": "g", "event_time": "2024-01-{day:02}T10:00"}}'.encode()
        at = dt.datetime(2024, 1, day, 23, tzinfo=dt.timezone.utc)
        row = (b"k", value, "t", partition, day, at, 0)
        land_in_arrival_order(spark.createDataFrame([row], ENVELOPE_SCHEMA), f"{scratch}/topic", files=1)
    with pytest.raises(RuntimeError, match="1 rows came more than"):
        streams.run_record_clock(spark, f"{scratch}/topic", f"{scratch}/work", None, 1, None, True)


def test_a_restarted_stream_reads_a_larger_topic_in_more_files(spark, scratch, monkeypatch):
    """Made-up records: each of 5 players plays 60 minutes on each of 4 days."""
    rows = []
    for k in range(4 * 300):
        day, minute, user = k // 300 + 1, k % 300 // 5, k % 5
        value = f'{{"user_id": "u{user}", "game_id": "g", "event_time": "2024-01-{day:02}T10:{minute:02}"}}'.encode()
        rows.append((b"k", value, "t", 0, k, dt.datetime(2024, 1, day, 10, minute, tzinfo=dt.timezone.utc), 0))
    topic = f"{scratch}/game_messages.parquet"
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(topic)
    midnight = dt.datetime(2023, 12, 1)
    stored = ("u", "g", midnight.date(), 7, midnight, midnight + dt.timedelta(days=1))
    spark.createDataFrame([stored], DAILY_SCHEMA).write.parquet(f"{scratch}/daily_game_time.parquet")
    monkeypatch.setattr(arrival, "BYTES_PER_FILE", sum(f.stat().st_size for f in Path(topic).glob("part-*")) // 8)
    land, folders = streams.land_in_arrival_order, []
    monkeypatch.setattr(streams, "land_in_arrival_order", lambda part, folder, **k: (folders.append(folder), land(part, folder, **k))[1])
    found = {(r.user_id, r.play_date.day): r.distinct_minutes for r in streams.stream_restart(spark, scratch).collect()}
    assert found == {("u", 1): 7} | {(f"u{user}", day): 60 for user in range(5) for day in range(1, 5)}
    landings = [len([*landing.glob("part-*.parquet")]) for landing in Path(folders[0]).glob("landing-*")]
    assert len(landings) == 2 and min(landings) >= 8
