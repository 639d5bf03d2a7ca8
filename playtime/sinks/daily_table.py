"""The daily table on a file system, split by play_date.

Layout: one folder per play_date, rows sorted by user_id and game_id inside
each file, so reading one date touches only that date's files and a lookup by
user and game skips row groups through their min/max statistics. A lookup by game
alone skips row groups through their bloom filters of game ids.

A merge rewrites only the dates that receive rows. The merged rows of those
dates are first written to a staging folder; only after that write has finished
are the dates replaced, through dynamic partition overwrite. That step deletes a
date's folder before the new one takes its place, so a note in the table's folder
names the staged rows until it has finished. Readers take the noted dates from the
staged rows and change nothing; the next merge completes a replacement that a crash
left half done. One writer at a time may merge into a table.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtime.operators.table import COUNT_ONLY, upsert
from playtime.session import new_folder
from playtime.sources.schemas import DAILY_COLUMNS, DAILY_SCHEMA


def _layout(rows: DataFrame) -> DataFrame:
    """Range-partition rows on (play_date, user_id, game_id) and sort each partition.

    Ranges are balanced by sampling, so a large date is written by several tasks
    into several files, each holding a disjoint, sorted slice of users."""
    key = ["play_date", "user_id", "game_id"]
    return rows.select(*DAILY_COLUMNS).repartitionByRange(*key).sortWithinPartitions(*key)


GAME_FILTER = {"parquet.bloom.filter.enabled#game_id": "true", "parquet.bloom.filter.expected.ndv#game_id": "10000"}


def write_daily(rows: DataFrame, path: str) -> None:
    """Write rows as a new daily table at `path`, one folder per play_date."""
    _layout(rows).write.mode("errorifexists").options(**GAME_FILTER).partitionBy("play_date").parquet(path)


NOTES = "_replacements"  # readers skip names that start with an underscore


def _files(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _write_note(spark: SparkSession, path: str, text: str) -> None:
    target, fs = _files(spark, path)
    out = fs.create(target, True)
    out.write(bytearray(text.encode()))
    out.close()


def _swap_dates(spark: SparkSession, staging: str, path: str) -> None:
    """Replace the table's dates that the staged rows hold; files stay sorted."""
    staged = spark.read.schema(DAILY_SCHEMA).parquet(staging).select(*DAILY_COLUMNS)
    (
        staged.sortWithinPartitions("play_date", "user_id", "game_id")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **GAME_FILTER)
        .partitionBy("play_date")
        .parquet(path)
    )


def _pending(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Notes of replacements begun but not finished, with the folder of their staged rows."""
    folder, fs = _files(spark, f"{path}/{NOTES}")
    if not fs.exists(folder):
        return []
    names = {status.getPath().getName() for status in fs.listStatus(folder)}
    open_notes = sorted(n for n in names if n.endswith(".json") and n.replace(".json", ".done") not in names)
    notes = [f"{path}/{NOTES}/{name}" for name in open_notes]
    return [(note, json.loads(spark.read.text(note, wholetext=True).first()[0])["staged"]) for note in notes]


def finish_replacements(spark: SparkSession, path: str) -> None:
    """Complete replacements that a crash left half done. Only for the table's writer."""
    for note, staged in _pending(spark, path):
        _swap_dates(spark, staged, path)
        _write_note(spark, note.replace(".json", ".done"), "")


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a daily table written by `write_daily`, with its declared schema."""
    table = spark.read.schema(DAILY_SCHEMA).parquet(path).select(*DAILY_COLUMNS)
    for _, staging in _pending(spark, path):
        staged = spark.read.schema(DAILY_SCHEMA).parquet(staging).select(*DAILY_COLUMNS)
        dates = [r[0] for r in staged.select("play_date").distinct().collect()]  # one per calendar day at most
        table = table.where(~F.col("play_date").isin(dates)).union(staged)
    return table


def replace_dates(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Replace the play_date folders present in `rows`, leaving all other dates.

    The rows are staged first, in their final layout, so the replacement never
    reads from the folders it overwrites. The staged copy and its note are removed
    once the dates are in place.
    """
    staging, note = new_folder(spark, "staging"), f"{path}/{NOTES}/{uuid.uuid4().hex}.json"
    _layout(rows).write.mode("errorifexists").partitionBy("play_date").parquet(staging)
    _write_note(spark, note, json.dumps({"staged": staging}))
    _swap_dates(spark, staging, path)
    for made in (note, staging):
        target, fs = _files(spark, made)
        fs.delete(target, True)


def merge_into(spark: SparkSession, path: str, incoming: DataFrame, mode: str = COUNT_ONLY) -> None:
    """Merge incoming rows (one per key) into the table at `path`.

    The incoming rows are staged first, which computes them once and cuts their
    lineage. Only the stored rows of dates that receive rows are read and
    rewritten; the touched dates are few (one per calendar day at most), so they
    are collected and pushed into the scan as a partition filter.
    """
    staging = new_folder(spark, "incoming")
    incoming.select(*DAILY_COLUMNS).write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(DAILY_SCHEMA).parquet(staging)
    dates = [r[0] for r in staged.select("play_date").distinct().collect()]
    if dates:
        finish_replacements(spark, path)
        stored = read_daily_table(spark, path).where(F.col("play_date").isin(dates))
        replace_dates(spark, upsert(stored, staged, mode), path)
    target, fs = _files(spark, staging)
    fs.delete(target, True)
