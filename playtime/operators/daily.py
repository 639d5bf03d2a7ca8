"""Daily distinct-minute counts.

A user's play time in a game on a UTC day is the number of distinct minutes of
the day in which at least one event arrived; one event marks a whole minute and
gaps are not filled. Minute numbers are read on the UTC+7 clock, which only
rotates them, so the count equals a count on the UTC clock.

All aggregates here are insensitive to repeated or reordered records, so they
run on good events without first removing landed copies. Partial aggregation
bounds a key's state at 1,440 minutes per map task, which keeps a hot user or
game from piling raw rows onto one reducer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtime.functions.time import date_start, minute_of_day, to_local_time, utc_date
from playtime.settings import LOCAL_OFFSET_HOURS, SHIFTED_LABEL_HOURS

KEY = ["user_id", "game_id", "play_date"]

LABELS_SHIFTED = "shifted"
LABELS_UTC = "utc"


def with_minutes(events: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Add play_date (UTC date of event_time) and minute_of_day (UTC+7 clock)."""
    return events.withColumn("play_date", F.to_date("event_time")).withColumn(
        "minute_of_day", minute_of_day(F.col("event_time"), offset_hours)
    )


def events_with_minutes(events: DataFrame) -> DataFrame:
    """Typed events with their minute of day and UTC play date."""
    return with_minutes(events).select(
        "partition", "offset", "user_id", "game_id", "event_time", "play_date", "minute_of_day"
    )


def window_labels(counts: DataFrame, labels: str = LABELS_SHIFTED, day_col: str = "play_date") -> DataFrame:
    """Add window_start and window_end for each day.

    'shifted' labels a day 07:00 to 07:00 the next day; 'utc' labels it midnight to midnight.
    """
    hours = {LABELS_SHIFTED: SHIFTED_LABEL_HOURS, LABELS_UTC: 0}[labels]
    start = date_start(F.col(day_col), hours)
    return counts.withColumn("window_start", start).withColumn(
        "window_end", start + F.make_dt_interval(days=F.lit(1))
    )


def count_minutes(minutes: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Exact distinct minute_of_day per key as a BIGINT distinct_minutes.

    The count is the size of the key's minute set: a set holds at most 1,440
    minutes, map tasks pre-aggregate into sets, and one shuffle carries them,
    where a distinct count would shuffle twice. A NULL minute adds its key with
    no minute, so a count can be 0.
    """
    return minutes.groupBy(*key).agg(
        F.size(F.collect_set("minute_of_day")).cast("bigint").alias("distinct_minutes")
    )


def minute_sets(minutes: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Ascending list of distinct minutes per key, and its length."""
    return (
        minutes.groupBy(*key)
        .agg(F.sort_array(F.collect_set("minute_of_day")).alias("minutes"))
        .withColumn("distinct_minutes", F.size("minutes").cast("bigint"))
    )


def daily_distinct_minutes(events: DataFrame, labels: str = LABELS_SHIFTED) -> DataFrame:
    """Distinct minutes per user, game and UTC day, labelled with the chosen window."""
    counts = count_minutes(with_minutes(events).select(*KEY, "minute_of_day"))
    return window_labels(counts, labels).select(
        *KEY, "distinct_minutes", "window_start", "window_end"
    )


def daily_minute_sets(events: DataFrame) -> DataFrame:
    """Sorted minute set per user, game and UTC day, with its size."""
    return minute_sets(with_minutes(events).select(*KEY, "minute_of_day"))


def daily_minutes_local_day(events: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Distinct minutes per user and game over the local (UTC+offset) day.

    The window runs from local midnight, which is offset hours before that date's
    UTC midnight.
    """
    local = to_local_time(F.col("event_time"), offset_hours)
    minutes = events.select(
        "user_id",
        "game_id",
        F.to_date(local).alias("local_date"),
        minute_of_day(F.col("event_time"), offset_hours).alias("minute_of_day"),
    )
    counts = count_minutes(minutes, ["user_id", "game_id", "local_date"])
    start = date_start(F.col("local_date")) - F.make_dt_interval(hours=F.lit(offset_hours))
    return counts.select(
        "user_id",
        "game_id",
        "local_date",
        "distinct_minutes",
        start.alias("window_start"),
        (start + F.make_dt_interval(days=F.lit(1))).alias("window_end"),
    )


def record_clock_minutes(classified: DataFrame, *more: str) -> DataFrame:
    """Minutes keyed by the UTC date of the record timestamp, from strictly classified
    records: good ones with their payload minute, 'bad_time' ones with a NULL minute
    (they add the key but no minute). Input must hold one row per distinct record
    only if record counts matter; minute counts do not need it. `more` names further
    columns to keep."""
    kept = classified.where(F.col("reason").isNull() | (F.col("reason") == "bad_time"))
    return kept.select(
        "user_id",
        "game_id",
        utc_date(F.col("timestamp")).alias("play_date"),
        minute_of_day(F.col("event_time")).alias("minute_of_day"),
        *more,
    )


def daily_minutes_record_clock(classified: DataFrame) -> DataFrame:
    """Record-clock daily counts with UTC midnight labels."""
    counts = count_minutes(record_clock_minutes(classified))
    return window_labels(counts, LABELS_UTC).select(
        *KEY, "distinct_minutes", "window_start", "window_end"
    )


def clock_disagreement(strict_events: DataFrame) -> DataFrame:
    """Keys whose event-day count differs from their record-day count (a missing side is 0).

    Both counts come from one pass: each event contributes its minute to the key of
    its event day and, tagged separately, to the key of its record day.
    """
    minute = minute_of_day(F.col("event_time"))
    tagged = strict_events.select(
        "user_id",
        "game_id",
        minute.alias("minute_of_day"),
        F.explode(
            F.array(
                F.struct(F.lit("event").alias("clock"), F.to_date("event_time").alias("play_date")),
                F.struct(F.lit("record").alias("clock"), utc_date(F.col("record_time")).alias("play_date")),
            )
        ).alias("d"),
    ).select("user_id", "game_id", "d.play_date", "d.clock", "minute_of_day")
    # Two conditional minute sets in one aggregate, so the tagged rows are shuffled once.
    counts = tagged.groupBy(*KEY).agg(
        F.size(F.collect_set(F.when(F.col("clock") == "event", F.col("minute_of_day")))).cast("bigint")
        .alias("event_minutes"),
        F.size(F.collect_set(F.when(F.col("clock") == "record", F.col("minute_of_day")))).cast("bigint")
        .alias("record_minutes"),
    )
    return counts.where(F.col("event_minutes") != F.col("record_minutes"))
