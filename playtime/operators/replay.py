"""Replaying a changelog batch by batch, as the running stream applied it.

The changelog is written once, ordered by batch. Committing a batch adds one small marker
file, which makes the batch's rows part of the table: readers merge the committed rows
with the stored table, so no batch rewrites stored dates. The newest count of a key wins;
bounds come from the stored row, or from the batch that inserted the key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtime.operators.table import COUNT_ONLY, upsert
from playtime.sources.schemas import DAILY_KEY, UPDATE_SCHEMA

UPDATES, COMMITS = "updates", "commits"


def _folder(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def last_committed(spark: SparkSession, work: str) -> int | None:
    """The newest batch that is part of the table, or None."""
    target, fs = _folder(spark, f"{work}/{COMMITS}")
    done = [int(status.getPath().getName()) for status in fs.listStatus(target)] if fs.exists(target) else []
    return max(done, default=None)


def replay_changelog(spark: SparkSession, changelog: DataFrame, work: str, upto: int | None = None) -> int | None:
    """Commit the changelog's batches one by one in batch order, after those already committed
    in the folder `work`, and stop after batch `upto` if given. Returns the last one."""
    done = last_committed(spark, work)
    pending = changelog if done is None else changelog.where(F.col("batch_id") > done)
    pending = pending if upto is None else pending.where(F.col("batch_id") <= upto)
    # A run that was cut off leaves rows behind that a later run writes again; equal rows do no harm.
    staged = f"{work}/{UPDATES}/{uuid.uuid4().hex[:12]}"
    pending.dropDuplicates(["batch_id", *DAILY_KEY]).repartitionByRange("batch_id", *DAILY_KEY).sortWithinPartitions(
        "batch_id"
    ).write.parquet(staged)
    rows = spark.read.schema(UPDATE_SCHEMA).parquet(staged)
    for batch_id in sorted(r[0] for r in rows.select("batch_id").distinct().collect()):  # one number per batch
        marker, fs = _folder(spark, f"{work}/{COMMITS}/{batch_id}")
        fs.create(marker, True).close()
        done = batch_id
    return done


def read_replayed(spark: SparkSession, stored: DataFrame, work: str) -> DataFrame:
    """The stored rows (one per key) with all committed batches merged in."""
    done = last_committed(spark, work)
    if done is None:
        return stored
    committed = spark.read.schema(UPDATE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{work}/{UPDATES}").where(
        F.col("batch_id") <= done
    )
    merged = committed.groupBy(*DAILY_KEY).agg(
        F.max_by("distinct_minutes", "batch_id").alias("distinct_minutes"),
        F.min_by(F.struct("window_start", "window_end"), "batch_id").alias("_bounds"),
    )
    return upsert(stored, merged.select(*DAILY_KEY, "distinct_minutes", "_bounds.*"), COUNT_ONLY)
