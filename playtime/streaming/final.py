"""The event-time stream: one final count per key once its UTC day closes.

The watermark is the largest event time seen minus 5 seconds. Spark's own
watermark only advances between micro-batches, so which records it drops would
depend on where the stream is cut into batches. This stream instead decides
lateness per record, in arrival order, with the maximum carried over from
earlier batches (see `playtime.operators.lateness`); its results are the same
however the input is batched.

Each micro-batch, in a foreachBatch sink:

1. decodes leniently and writes rejected records with their reason;
2. marks late records against the carried maximum and drops them, counting them;
3. appends the minutes it keeps, one set per key, in a folder of its own by day;
4. counts the days that the new watermark closes, labelled 07:00 to 07:00, from the
   minutes of all batches, and merges them into the daily table as whole rows;
5. writes the new maximum and the dropped count.

Only those two values pass from batch to batch; no batch rewrites what another wrote.
A batch's values are written last, so a replayed batch starts from those of the batch
before and rewrites its own outputs. Minutes of closed days are removed by the run
that wrote them, once the batch that closed them is committed.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtime.operators import decode
from playtime.operators.daily import KEY, LABELS_SHIFTED, window_labels, with_minutes
from playtime.operators.lateness import mark_late
from playtime.operators.table import FULL_ROW
from playtime.settings import WATERMARK_DELAY_SECONDS
from playtime.sinks import daily_table
from playtime.sources.schemas import DAILY_COLUMNS
from playtime.streaming.common import batch_folder, committed_batches_in, remove_folder, run_to_end, write_batch

META_SCHEMA = "batch_id BIGINT, max_event_time TIMESTAMP_NTZ, dropped_late BIGINT"
MINUTES_SCHEMA = "user_id STRING, game_id STRING, minutes ARRAY<INT>, play_date DATE"


def _ntz(value) -> F.Column:
    """A wall-clock literal, passed as text so no local zone is applied to it."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def committed_batches(spark: SparkSession, state_root: str) -> list[int]:
    """Batch ids whose state was committed (metadata written)."""
    return committed_batches_in(spark, state_root, "meta")


class FinalSink:
    """foreachBatch sink of the event-time stream (see the module notes)."""

    def __init__(self, state_root: str, emitted_root: str, table_path: str | None = None,
                 quarantine_root: str | None = None, delay_seconds: int = WATERMARK_DELAY_SECONDS):
        self.state_root = state_root
        self.minutes_root = f"{state_root}/minutes"
        self.emitted_root = emitted_root
        self.table_path = table_path
        self.quarantine_root = quarantine_root
        self.delay_seconds = delay_seconds
        self._last = None  # (batch, largest event time, dropped records) of this run's newest batch
        self._kept: dict[int, dt.date] = {}  # this run's batches with minutes, and the newest day in them

    def _previous(self, spark: SparkSession, batch_id: int) -> tuple[dt.datetime | None, int]:
        """The largest event time and the dropped records before this batch."""
        if self._last is not None and self._last[0] == batch_id - 1:
            return self._last[1:]
        # First batch of this run, or a replay: find the values on storage.
        earlier = [b for b in committed_batches(spark, self.state_root) if b < batch_id]
        if not earlier:
            return None, 0
        meta = spark.read.schema(META_SCHEMA).parquet(f"{batch_folder(self.state_root, earlier[-1])}/meta").first()
        return meta["max_event_time"], meta["dropped_late"]

    def _open_day(self, largest: dt.datetime | None) -> dt.date:
        """The earliest day that is still open once this event time was seen."""
        return dt.date.min if largest is None else (largest - dt.timedelta(seconds=self.delay_seconds)).date()

    def _write_rejected(self, batch: DataFrame, batch_id: int) -> None:
        assessed = decode.classify(batch, decode.LENIENT)
        rejected = assessed.where(F.col("reason").isNotNull()).select(
            "partition", "offset", F.lit(decode.LENIENT).alias("mode"), "reason", "value"
        )
        write_batch(rejected.distinct(), self.quarantine_root, batch_id)

    def _closed_counts(self, spark: SparkSession, first: dt.date, end: dt.date) -> DataFrame:
        """Counts of the days from `first` up to, not including, `end`, over all batches' minutes."""
        minutes = spark.read.schema(MINUTES_SCHEMA).parquet(self.minutes_root)
        first_day, end_day = (F.lit(day.isoformat()).cast("date") for day in (first, end))
        closed = minutes.where((F.col("play_date") >= first_day) & (F.col("play_date") < end_day))
        distinct = F.size(F.array_distinct(F.flatten(F.collect_list("minutes"))))
        counts = closed.groupBy(*KEY).agg(distinct.cast("bigint").alias("distinct_minutes"))
        return window_labels(counts, LABELS_SHIFTED).select(*DAILY_COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.quarantine_root is not None:
            self._write_rejected(batch, batch_id)
        before, dropped = self._previous(spark, batch_id)
        first_open = self._open_day(before)
        for done in [b for b, newest in self._kept.items() if newest < first_open]:
            remove_folder(spark, batch_folder(self.minutes_root, done))
            del self._kept[done]

        columns = ["partition", "offset", "record_time", "user_id", "game_id", "event_time"]
        # Several steps read the typed events; the raw values are not kept.
        good = decode.decode_events(batch, decode.LENIENT, columns).persist()
        try:
            marked = mark_late(good, self.delay_seconds, None if before is None else _ntz(before))
            stats = marked.agg(F.max("event_time").alias("m"), F.count(F.when(F.col("late"), 1)).alias("d")).first()
            kept = with_minutes(marked.where(~F.col("late"))).groupBy(*KEY).agg(
                F.collect_set("minute_of_day").alias("minutes")
            )
            folder = batch_folder(self.minutes_root, batch_id)
            kept.write.mode("overwrite").partitionBy("play_date").parquet(folder)
        finally:
            good.unpersist()
        largest = max((t for t in (before, stats["m"]) if t is not None), default=None)
        dropped += stats["d"]
        if largest is not None:
            self._kept[batch_id] = largest.date()

        write_batch(self._closed_counts(spark, first_open, self._open_day(largest)), self.emitted_root, batch_id)
        if self.table_path is not None:
            emitted = spark.read.parquet(batch_folder(self.emitted_root, batch_id))
            daily_table.merge_into(spark, self.table_path, emitted, FULL_ROW)
        meta = spark.createDataFrame([(batch_id, largest, dropped)], META_SCHEMA)
        meta.coalesce(1).write.mode("overwrite").parquet(f"{batch_folder(self.state_root, batch_id)}/meta")
        self._last = (batch_id, largest, dropped)


def start_final_stream(messages: DataFrame, checkpoint: str, sink: FinalSink,
                       available_now: bool = True, query_name: str = "event_clock_daily"):
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (
        messages.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .queryName(query_name)
        .start()
    )


def run_final_stream(messages: DataFrame, checkpoint: str, sink: FinalSink) -> None:
    run_to_end(start_final_stream(messages, checkpoint, sink))


def dropped_late(spark: SparkSession, state_root: str) -> int:
    """Records dropped as late so far."""
    ids = committed_batches(spark, state_root)
    if not ids:
        return 0
    meta = spark.read.schema(META_SCHEMA).parquet(f"{batch_folder(state_root, ids[-1])}/meta").first()
    return int(meta["dropped_late"])
