"""The record-clock stream: running counts per user, game and record-time day.

Messages are decoded strictly. A record whose only fault is its event time
still adds its key, with no minute. The day comes from the record timestamp and
the minute from the payload, so minutes of different event days merge within
one record day. Each key and day keeps its minute set in Spark's state store (a
set holds at most 1,440 minutes), and every micro-batch emits the keys it
updated with their current count. Record times
grow within each topic partition, but one partition may be read later than another,
so a day is closed and its state evicted only `PARTITION_LAG` after its end. Records
of a partition that falls further behind than that are dropped; a run that dropped
any ends with an error that gives their number.

Each micro-batch is handled by one sink function that first persists the
batch's changelog, then merges the counts into the daily table, and only after
that write succeeds writes the counter entries. A merge rewrites whole dates, so
it may be left to every n-th batch and the end of the run; it then takes the newest
count per key from the changelog since the last merge. Every step rewrites the
batch's own output or replaces counts, so a replayed batch gives the same
result, and any failure fails the batch instead of dropping it.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtime.functions.time import minute_of_day, utc_date, utc_wall_clock
from playtime.operators import decode, exports
from playtime.operators.table import COUNT_ONLY, latest_updates
from playtime.sinks import daily_table
from playtime.sinks.kv import deliver_entries
from playtime.streaming.common import DroppedRows, batch_folder, committed_batches_in, run_to_end, write_batch

PARTITION_LAG = "1 day"

CHANGELOG_COLUMNS = [
    "batch_id", "user_id", "game_id", "play_date", "distinct_minutes",
    "window_start", "window_end", "emitted_at", "minutes",
]


def running_minute_sets(messages: DataFrame, lag: str = PARTITION_LAG) -> DataFrame:
    """Streaming aggregate of sorted minute sets per user, game and record-time UTC day.

    Works on a batch DataFrame too, where it gives the final sets at once."""
    classified = decode.classify(messages, decode.STRICT)
    kept = classified.where(F.col("reason").isNull() | (F.col("reason") == "bad_time")).select(
        "user_id",
        "game_id",
        F.col("timestamp").alias("record_time"),
        minute_of_day(F.col("event_time")).alias("minute_of_day"),
    )
    if messages.isStreaming:
        kept = kept.withWatermark("record_time", lag)
    return kept.groupBy("user_id", "game_id", F.window("record_time", "1 day").alias("window")).agg(
        F.sort_array(F.collect_set("minute_of_day")).alias("minutes")
    )


def as_daily_rows(sets: DataFrame) -> DataFrame:
    """Minute sets as daily rows with UTC midnight labels."""
    return sets.select(
        "user_id",
        "game_id",
        utc_date(F.col("window.start")).alias("play_date"),
        F.size("minutes").cast("bigint").alias("distinct_minutes"),
        utc_wall_clock(F.col("window.start")).alias("window_start"),
        utc_wall_clock(F.col("window.end")).alias("window_end"),
        "minutes",
    )


class RunningSink:
    """foreachBatch sink of the record-clock stream.

    Per batch: write the changelog rows (with their minute sets). After every
    `merge_every` batches, and in `finish`: merge the counts into the table at
    `table_path` if given, then write counter entries to `kv_root` and deliver them
    through `client_factory` if given.
    """

    def __init__(self, changelog_root: str, table_path: str | None = None,
                 kv_root: str | None = None, client_factory: Callable[[], Any] | None = None, merge_every: int = 1):
        self.changelog_root = changelog_root
        self.merged_root = f"{changelog_root}/_merged"
        self.table_path = table_path
        self.kv_root = kv_root
        self.client_factory = client_factory
        self.merge_every = merge_every

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        rows = as_daily_rows(updates).withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn(
            "emitted_at", F.current_timestamp()
        )
        write_batch(rows.select(*CHANGELOG_COLUMNS), self.changelog_root, batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            self._merge(updates.sparkSession, batch_id)

    def finish(self, spark: SparkSession) -> None:
        """Merge what batches after the last merge have written."""
        batches = committed_batches_in(spark, self.changelog_root)
        if batches and batches[-1] not in committed_batches_in(spark, self.merged_root):
            self._merge(spark, batches[-1])

    def _merge(self, spark: SparkSession, upto: int) -> None:
        """Merge the changelog after the last merge up to batch `upto`; a repeated merge changes nothing."""
        earlier = [b for b in committed_batches_in(spark, self.merged_root) if b < upto]
        done = earlier[-1] if earlier else -1
        since = [b for b in committed_batches_in(spark, self.changelog_root) if done < b <= upto]
        newest = latest_updates(spark.read.parquet(*[batch_folder(self.changelog_root, b) for b in since]))
        if self.table_path is not None:
            daily_table.merge_into(spark, self.table_path, newest, COUNT_ONLY)
        if self.kv_root is not None or self.client_factory is not None:
            entries = exports.counter_entries(newest)
            if self.kv_root is not None:
                write_batch(entries, self.kv_root, upto)
            if self.client_factory is not None:
                deliver_entries(entries, self.client_factory)
        write_batch(spark.createDataFrame([(upto,)], "merged_upto BIGINT").coalesce(1), self.merged_root, upto)


def quarantine_stream(messages: DataFrame, mode: str, lag: str = PARTITION_LAG) -> DataFrame:
    """Rejected records of a message stream with their reason.

    Landed copies share partition, offset and record time; deduplicating on all
    three under a record-time watermark removes them while the state of closed
    times is evicted."""
    rejected = decode.classify(messages, mode).where(F.col("reason").isNotNull()).select(
        "partition", "offset", F.lit(mode).alias("mode"), "reason", "value",
        F.col("timestamp").alias("record_time"),
    )
    return rejected.withWatermark("record_time", lag).dropDuplicates(
        ["partition", "offset", "record_time"]
    )


def start_running_stream(
    spark: SparkSession,
    messages: DataFrame,
    checkpoint: str,
    sink: RunningSink,
    quarantine_path: str | None = None,
    available_now: bool = True,
    query_name: str = "record_clock_daily",
) -> list:
    """Start the running-count query, and a quarantine query writing records that
    strict decoding rejects with their reason. Both keep their progress under
    `checkpoint`, so a restart resumes from the stored offsets and state."""
    started = []
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    if quarantine_path is not None:
        rejected = quarantine_stream(messages, decode.STRICT)
        started.append(
            rejected.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint}/quarantine")
            .option("path", quarantine_path)
            .trigger(**trigger)
            .queryName(f"{query_name}_quarantine")
            .start()
        )
    started.append(
        running_minute_sets(messages)
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{checkpoint}/counts")
        .trigger(**trigger)
        .queryName(query_name)
        .start()
    )
    return started


def run_running_stream(spark: SparkSession, messages: DataFrame, checkpoint: str, sink: RunningSink,
                       quarantine_path: str | None = None) -> None:
    """Process everything available, then stop. Raises an error if records of closed days were dropped."""
    dropped = DroppedRows()
    spark.streams.addListener(dropped)
    try:
        queries = start_running_stream(spark, messages, checkpoint, sink, quarantine_path)
        for query in queries:
            run_to_end(query)
        sink.finish(spark)
        lost = sum(dropped.of(query) for query in queries)
    finally:
        spark.streams.removeListener(dropped)
    if lost:
        raise RuntimeError(f"{lost} rows came more than {PARTITION_LAG} behind the stream and were dropped; recount their days")
