"""The event archive: a stream of the topic into a table of typed events, each event once.

Producers send some events twice, at times hours apart. Records with equal key and value
bytes are one event, kept as its earliest record. Equal values carry equal event times, so a
repeat can only lie on the event's own day: each micro-batch looks for earlier records on
the days it touches and nowhere else, by a digest stored with every event. No state
outside the table is needed, however far apart the repeats are.

The table is split by play_date and, within a day, by the micro-batch that wrote the
rows. A batch that is done again replaces its own rows and compares with all others,
so neither a crash, a restart nor a second stream over the same topic adds anything.
Files must come in arrival order (see `playtime.sources.arrival`).
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtime.operators import decode
from playtime.streaming.common import run_to_end, write_batch

ARCHIVE_SCHEMA = (
    "partition INT, offset BIGINT, record_time TIMESTAMP, user_id STRING, role_id STRING, game_id STRING, "
    "event_time TIMESTAMP_NTZ, digest BINARY, play_date DATE, written_by STRING"
)
EVENT_COLUMNS = ["partition", "offset", "record_time", "user_id", "role_id", "game_id", "event_time", "play_date"]


def event_digest(key: Column, value: Column) -> Column:
    """SHA-256 over a record's key and value bytes; a missing key differs from every other."""
    key_part = F.coalesce(F.sha2(key, 256), F.lit("-")).cast("binary")
    return F.unhex(F.sha2(F.concat(key_part, value), 256))


def first_records(good: DataFrame) -> DataFrame:
    """The earliest record of every event in a set of good records with their digest."""
    arrival = F.struct("timestamp", "partition", "offset")
    event = F.struct("partition", "offset", F.col("timestamp").alias("record_time"), "user_id", "role_id", "game_id", "event_time")
    firsts = good.groupBy(F.to_date("event_time").alias("play_date"), "digest").agg(F.min_by(event, arrival).alias("event"))
    return firsts.select("event.*", "digest", "play_date")


class ArchiveSink:
    """foreachBatch sink of the archive stream (see the module notes)."""

    def __init__(self, archive_path: str, quarantine_root: str, checkpoint: str):
        self.archive_path = archive_path
        self.quarantine_root = quarantine_root
        self.checkpoint = checkpoint
        self._stream: str | None = None

    def _writer(self, spark: SparkSession, batch_id: int) -> str:
        """A name for this batch of this stream; the stream's id is kept in its checkpoint."""
        if self._stream is None:
            self._stream = json.loads(spark.read.text(f"{self.checkpoint}/metadata").first()[0])["id"]
        return f"{self._stream}-{batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        writer = self._writer(spark, batch_id)
        assessed = decode.classify(batch, decode.LENIENT).select(
            "partition", "offset", "timestamp", "user_id", "role_id", "game_id", "event_time", "reason",
            F.when(F.col("reason").isNull(), event_digest(F.col("key"), F.col("value"))).alias("digest"),
            F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        ).persist()  # read for both outputs; every value is parsed once
        try:
            rejected = assessed.where(F.col("reason").isNotNull()).select(
                "partition", "offset", F.lit(decode.LENIENT).alias("mode"), "reason", "value"
            )
            write_batch(rejected.distinct(), f"{self.quarantine_root}/{self._stream}", batch_id)
            good = assessed.where(F.col("reason").isNull())
            # One row per calendar day at most; pushed into the scan as a partition filter.
            days = [r[0] for r in good.select(F.to_date("event_time")).distinct().collect()]
            if days:
                others = read_rows(spark, self.archive_path).where(F.col("play_date").isin(days) & (F.col("written_by") != writer))
                new = first_records(good).join(others.select("play_date", "digest"), ["play_date", "digest"], "left_anti")
                # Rebalancing splits busy days into several files and joins the rest.
                rows = new.withColumn("written_by", F.lit(writer)).hint("rebalance", "play_date")
                rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                    "play_date", "written_by"
                ).parquet(self.archive_path)
        finally:
            assessed.unpersist()


def read_rows(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive as stored; empty before the first batch."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(archive_path)
    if not target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """One row per event, with the place and time of its earliest record."""
    return read_rows(spark, archive_path).select(*EVENT_COLUMNS)


def run_archive_stream(messages: DataFrame, checkpoint: str, sink: ArchiveSink) -> None:
    query = (
        messages.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName("event_archive")
        .start()
    )
    run_to_end(query)
