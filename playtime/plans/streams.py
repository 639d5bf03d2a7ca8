"""Stream jobs run over a folder of landed topic files.

Each job lands the folder's `game_messages` table in arrival order, streams the
landed files to the end with an available-now trigger and returns what the stream
produced. With several landed files the stream runs several micro-batches; results
do not depend on how the input is cut.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtime import settings
from playtime.functions.time import utc_date
from playtime.operators import daily, decode, table
from playtime.plans.ingest import messages as batch_messages
from playtime.plans.table import load_clean_table, stored_daily
from playtime.session import new_folder
from playtime.sinks import daily_table
from playtime.sources import stream_messages, stream_table, table_path
from playtime.sources.arrival import land_in_arrival_order
from playtime.sources.schemas import DAILY_COLUMNS, PLAY_CHECK_SCHEMA, VERDICT_SCHEMA
from playtime.streaming import archive, checks, final, running
from playtime.streaming.common import read_batches


FILES_PER_BATCH = 1000
# Merges rewrite whole dates, so the record-clock job leaves them to every n-th micro-batch.
BATCHES_PER_MERGE = 20


def land_topic(spark: SparkSession, tables: str, work: str, files: int | None = None) -> str:
    """Land the folder's topic in arrival order below `work`; returns the landing folder."""
    landed = f"{work}/topic"
    land_in_arrival_order(batch_messages(spark, tables), landed, files)
    return landed


def _message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                    file_glob: str | None = settings.MESSAGES_TABLE, recursive: bool = False) -> DataFrame:
    return stream_messages(spark, source, name=file_glob, max_files_per_trigger=max_files_per_trigger,
                           recursive=recursive)


def run_record_clock(spark: SparkSession, source: str, work: str, table_path_: str | None = None,
                     max_files_per_trigger: int | None = None,
                     file_glob: str | None = settings.MESSAGES_TABLE, recursive: bool = False,
                     merge_every: int = 1) -> dict[str, str]:
    """Run the record-clock stream over `source` with outputs under `work`.

    Reads files named `<file_glob>.parquet` (any Parquet file when None, in
    subfolders too when `recursive`); `merge_every` sets how many micro-batches share
    a merge into the table. Returns the output folders. Running again
    with the same `work` resumes from the stored offsets and state."""
    out = {
        "changelog": f"{work}/changelog",
        "kv": f"{work}/kv",
        "quarantine": f"{work}/quarantine",
        "checkpoint": f"{work}/checkpoint",
    }
    sink = running.RunningSink(out["changelog"], table_path_, out["kv"] if table_path_ else None,
                               merge_every=merge_every)
    running.run_running_stream(
        spark, _message_stream(spark, source, max_files_per_trigger, file_glob, recursive), out["checkpoint"], sink,
        out["quarantine"] if table_path_ else None,
    )
    return out


def changelog_rows(spark: SparkSession, changelog_root: str) -> DataFrame:
    schema = (
        "user_id STRING, game_id STRING, play_date DATE, distinct_minutes BIGINT, "
        "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, emitted_at TIMESTAMP, "
        "minutes ARRAY<INT>, batch_id BIGINT"
    )
    return read_batches(spark, changelog_root, schema)


def final_running_rows(changelog: DataFrame) -> DataFrame:
    """The last running row of every key."""
    return table.latest_updates(changelog.drop("minutes")).select(*DAILY_COLUMNS)


def running_update_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Every running count the record-clock stream emits, with its batch and minute set."""
    work = new_folder(spark, "running")
    out = run_record_clock(spark, land_topic(spark, tables, work), work, None, FILES_PER_BATCH, None, True)
    return changelog_rows(spark, out["changelog"])


def stream_daily_running(spark: SparkSession, tables: str) -> DataFrame:
    """Final running counts per key of the record-clock stream."""
    return final_running_rows(running_update_changelog(spark, tables))


def stream_minute_state(spark: SparkSession, tables: str) -> DataFrame:
    """The minute sets the record-clock stream holds per key when it ends."""
    changelog = running_update_changelog(spark, tables)
    newest = table.latest_updates(changelog.drop("minutes")).select("batch_id", *daily.KEY)
    return changelog.join(newest, ["batch_id", *daily.KEY]).select(
        *daily.KEY, "minutes", "distinct_minutes"
    )


def stream_vs_batch_check(spark: SparkSession, tables: str) -> DataFrame:
    """Keys whose streamed running count differs from the batch record-clock count."""
    streamed = stream_daily_running(spark, tables)
    batch = daily.daily_minutes_record_clock(decode.classify(batch_messages(spark, tables), decode.STRICT))
    return table.compare_counts(streamed, batch, "streamed_minutes", "batch_minutes")


def record_clock_daily_job(spark: SparkSession, tables: str) -> DataFrame:
    """The record-clock deployment end to end: stored table loaded into a date-partitioned
    table, the topic streamed and decoded strictly, running counts merged (count only),
    counter entries written after each table write. Returns the final table."""
    work = new_folder(spark, "record-clock-job")
    path = f"{work}/daily"
    load_clean_table(spark, stored_daily(spark, tables), path, f"{work}/violations")
    run_record_clock(spark, land_topic(spark, tables, work), work, path, FILES_PER_BATCH, None, True, BATCHES_PER_MERGE)
    return daily_table.read_daily_table(spark, path)


def run_event_clock(spark: SparkSession, source: str, work: str, table_path_: str | None = None,
                    max_files_per_trigger: int | None = FILES_PER_BATCH,
                    file_glob: str | None = settings.MESSAGES_TABLE, recursive: bool = False) -> dict[str, str]:
    """Run the event-time stream over `source` with outputs under `work`, at most
    `max_files_per_trigger` files in a micro-batch. Files must hold the topic in arrival
    order, oldest file first, as `land_topic` lays them out."""
    out = {
        "emitted": f"{work}/emitted",
        "state": f"{work}/state",
        "quarantine": f"{work}/quarantine",
        "checkpoint": f"{work}/checkpoint",
    }
    sink = final.FinalSink(out["state"], out["emitted"], table_path_,
                           out["quarantine"] if table_path_ else None)
    messages = _message_stream(spark, source, max_files_per_trigger, file_glob, recursive)
    final.run_final_stream(messages, out["checkpoint"], sink)
    return out


def stream_daily_final(spark: SparkSession, tables: str) -> DataFrame:
    """Final counts of closed event-time days, late records dropped."""
    work = new_folder(spark, "final")
    out = run_event_clock(spark, land_topic(spark, tables, work), work, file_glob=None, recursive=True)
    schema = ", ".join([
        "user_id STRING", "game_id STRING", "play_date DATE", "distinct_minutes BIGINT",
        "window_start TIMESTAMP_NTZ", "window_end TIMESTAMP_NTZ",
    ])
    return read_batches(spark, out["emitted"], schema).select(*DAILY_COLUMNS)


def event_clock_daily_job(spark: SparkSession, tables: str) -> DataFrame:
    """The event-time deployment end to end: final counts of closed days merged as
    whole rows into the date-partitioned table. Returns the final table."""
    work = new_folder(spark, "event-clock-job")
    path = f"{work}/daily"
    load_clean_table(spark, stored_daily(spark, tables), path, f"{work}/violations")
    run_event_clock(spark, land_topic(spark, tables, work), work, path, file_glob=None, recursive=True)
    return daily_table.read_daily_table(spark, path)


def restriction_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """May-I-play checks streamed from the folder's play_checks files, each batch
    answered against the daily table as it stands then."""
    work = new_folder(spark, "check-stream")
    sink = checks.CheckSink(table_path(tables, settings.DAILY_TABLE), f"{work}/answers")
    stream = stream_table(spark, tables, PLAY_CHECK_SCHEMA, settings.PLAY_CHECKS_TABLE)
    checks.run_check_stream(stream, f"{work}/checkpoint", sink)
    return read_batches(spark, f"{work}/answers", VERDICT_SCHEMA).drop("batch_id")


def stream_restart(spark: SparkSession, tables: str) -> DataFrame:
    """The record-clock deployment stopped and resumed: the first half of the arrival days
    is landed and streamed, then the rest lands and the stream goes on from its stored
    offsets and minute sets. Each part takes two micro-batches, in as many files as its
    size asks for. Returns the final table."""
    work = new_folder(spark, "restart-job")
    path, landed = f"{work}/daily", f"{work}/topic"
    load_clean_table(spark, stored_daily(spark, tables), path, f"{work}/violations")
    topic = batch_messages(spark, tables)
    day = utc_date(F.col("timestamp"))
    days = sorted(r[0] for r in topic.select(day).distinct().collect())  # one row per calendar day
    if not days:
        return daily_table.read_daily_table(spark, path)
    half = F.lit(days[len(days) // 2])
    for part in (topic.where(day < half), topic.where(day >= half)):
        files = land_in_arrival_order(part, landed, least=4)
        run_record_clock(spark, landed, work, path, max(1, -(-files // 2)), None, True, BATCHES_PER_MERGE)
    return daily_table.read_daily_table(spark, path)


def run_archive(spark: SparkSession, source: str, work: str, archive_path: str,
                max_files_per_trigger: int | None = FILES_PER_BATCH) -> None:
    """Stream landed topic files into the event table at `archive_path`. Progress and rejected
    records lie under `work`; running again with the same `work` resumes."""
    sink = archive.ArchiveSink(archive_path, f"{work}/quarantine", f"{work}/checkpoint")
    archive.run_archive_stream(
        _message_stream(spark, source, max_files_per_trigger, None, True), f"{work}/checkpoint", sink
    )


def event_archive(spark: SparkSession, tables: str) -> DataFrame:
    """The topic as a durable table of typed events, each event once, read back."""
    work = new_folder(spark, "archive")
    run_archive(spark, land_topic(spark, tables, work), work, f"{work}/events")
    return archive.read_archive(spark, f"{work}/events")
