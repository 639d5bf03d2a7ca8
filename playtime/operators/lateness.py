"""Which events a watermark would drop, decided per record in arrival order.

A record's watermark is the largest event time among strictly earlier records
(in arrival order: record timestamp, then partition, then offset) minus a delay.
The record is late when that watermark is at or after the end of its UTC day.

Whether a record is late needs no ordering of records: a day closes with the
earliest record whose event time lies past the day's end by the delay, which one
aggregate per day finds. Only the watermark's value needs a running maximum. It is
taken over ranges of the arrival order, balanced by a sample: a maximum per range,
a prefix maximum over the ranges, and a window inside each range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtime.settings import WATERMARK_DELAY_SECONDS

SAMPLES_PER_RANGE = 50


def day_end(t: F.Column) -> F.Column:
    """The next UTC midnight after a time: its date plus one day, at 00:00."""
    return F.date_add(F.to_date(t), 1).cast("timestamp_ntz")


def _delay(seconds: int) -> F.Column:
    return F.make_dt_interval(secs=F.lit(seconds))


def _arrival() -> F.Column:
    """The place of a record in arrival order."""
    return F.struct(
        F.unix_micros("record_time").alias("time"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
    )


def mark_late(events: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
              prior_max: F.Column | None = None) -> DataFrame:
    """Add `late`: whether the record's day had closed when it arrived. `events` has one
    row per distinct record. `prior_max` is the largest event time of records before
    these, as a stream carries it across batches."""
    day = F.to_date("event_time")
    closes = F.date_sub(F.to_date(F.col("event_time") - _delay(delay_seconds)), 1)
    # Few rows per calendar day: a record closes the day before its own, or the one before that.
    first = events.groupBy(day.alias("_day"), closes.alias("_closes")).agg(F.min(_arrival()).alias("_at"))
    nothing = F.when(F.lit(False), F.col("_at"))
    per_day = first.select(
        F.inline(F.array(
            F.struct(F.col("_day"), nothing.alias("_at")),
            F.struct(F.col("_closes").alias("_day"), F.col("_at")),
        ))
    ).groupBy("_day").agg(F.min("_at").alias("_at"))
    # Closing a day closes all earlier ones, so a day's own first closing is the least of later days'.
    later = Window.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closed = per_day.select("_day", F.min("_at").over(later).alias("_closed_at"))
    # One row per calendar date at most, so broadcasting it is bounded.
    late = F.coalesce(_arrival() > F.col("_closed_at"), F.lit(False))
    if prior_max is not None:
        late = late | F.coalesce(prior_max - _delay(delay_seconds) >= day_end(F.col("event_time")), F.lit(False))
    return (
        events.withColumn("_day", day)
        .join(F.broadcast(closed), "_day", "left")
        .withColumn("late", late)
        .drop("_day", "_closed_at")
    )


def _range_number(events: DataFrame, ranges: int) -> F.Column:
    """The number of the arrival range a record lies in; ranges hold about equally many
    records. The bounds come from a sample whose size depends on `ranges` alone."""
    share = min(1.0, ranges * SAMPLES_PER_RANGE / max(events.count(), 1))
    sample = sorted(tuple(r[0]) for r in events.select(_arrival()).sample(share, seed=1).collect())
    bounds = sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    if not bounds:
        return F.lit(0)
    known = F.array(*[
        F.struct(F.lit(t).cast("long").alias("time"), F.lit(p).cast("int").alias("partition"),
                 F.lit(o).cast("long").alias("offset"))
        for t, p, o in bounds
    ])
    # Binary search for the number of bounds at or before the record.
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= _arrival(), at + step).otherwise(at)
    )


def record_watermarks(events: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                      ranges: int | None = None) -> DataFrame:
    """Add `watermark`: the largest event time among strictly earlier records minus the
    delay (NULL for the first record). `events` has one row per distinct record and is
    read several times, so it should be stored. `ranges` defaults to the shuffle partitions."""
    ranges = ranges or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = events.withColumn("_range", _range_number(events, ranges))
    earlier = (Window.unboundedPreceding, -1)
    # One row per range: the only window without a partition stays small, and so does the broadcast.
    before = rows.groupBy("_range").agg(F.max("event_time").alias("_max")).select(
        "_range", F.max("_max").over(Window.orderBy("_range").rowsBetween(*earlier)).alias("_before")
    )
    inside = Window.partitionBy("_range").orderBy("record_time", "partition", "offset").rowsBetween(*earlier)
    latest = F.greatest(F.max("event_time").over(inside), F.col("_before"))  # skips NULLs
    return (
        rows.join(F.broadcast(before), "_range")
        .withColumn("watermark", latest - _delay(delay_seconds))
        .drop("_range", "_before")
    )


def late_event_audit(events: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                     ranges: int | None = None) -> DataFrame:
    """Late records: partition, offset, user_id, game_id, event_time, play_date, watermark."""
    marked = record_watermarks(events, delay_seconds, ranges)
    return marked.where(F.col("watermark") >= day_end(F.col("event_time"))).select(
        "partition",
        "offset",
        "user_id",
        "game_id",
        "event_time",
        F.to_date("event_time").alias("play_date"),
        "watermark",
    )


def late_events_per_day(events: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Per event day with late records: late records, late users and all good records."""
    marked = mark_late(events, delay_seconds).withColumn("play_date", F.to_date("event_time"))
    per_day = marked.groupBy("play_date").agg(
        F.count(F.when(F.col("late"), 1)).alias("late_records"),
        F.count_distinct(F.when(F.col("late"), F.col("user_id"))).alias("late_users"),
        F.count(F.lit(1)).alias("good_records"),
    )
    return per_day.where(F.col("late_records") > 0).select(
        "play_date", "late_records", "late_users", "good_records"
    )
