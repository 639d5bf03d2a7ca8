"""Declared schemas. Nothing is inferred: every read states the columns it expects."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The message envelope of the event topic, as a Kafka source or a landed copy presents it.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# A decoded event: ids as text, event time as a UTC wall-clock value.
EVENT_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("record_time", TimestampType()),
        StructField("user_id", StringType()),
        StructField("role_id", StringType()),
        StructField("game_id", StringType()),
        StructField("event_time", TimestampNTZType()),
    ]
)

# The daily table; (user_id, game_id, play_date) is its key.
DAILY_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("game_id", StringType()),
        StructField("play_date", DateType()),
        StructField("distinct_minutes", LongType()),
        StructField("window_start", TimestampNTZType()),
        StructField("window_end", TimestampNTZType()),
    ]
)
DAILY_COLUMNS = [f.name for f in DAILY_SCHEMA.fields]
DAILY_KEY = ["user_id", "game_id", "play_date"]

# Running counts emitted batch by batch by a stream, to be merged into the daily table.
UPDATE_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("user_id", StringType()),
        StructField("game_id", StringType()),
        StructField("play_date", DateType()),
        StructField("distinct_minutes", LongType()),
        StructField("window_start", TimestampNTZType()),
        StructField("window_end", TimestampNTZType()),
        StructField("emitted_at", TimestampType()),
    ]
)

# A usage lookup; game_id is optional.
USAGE_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("user_id", StringType()),
        StructField("game_id", StringType()),
        StructField("as_of", DateType()),
        StructField("requested_at", TimestampType()),
    ]
)

# A may-I-play check.
PLAY_CHECK_SCHEMA = USAGE_REQUEST_SCHEMA

# Minute sets per key and day.
MINUTE_SET_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("game_id", StringType()),
        StructField("play_date", DateType()),
        StructField("minutes", ArrayType(IntegerType())),
        StructField("distinct_minutes", LongType()),
    ]
)

# Verdict of a may-I-play check.
VERDICT_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("user_id", StringType()),
        StructField("game_id", StringType()),
        StructField("as_of", DateType()),
        StructField("can_play", BooleanType()),
        StructField("current_game_time", LongType()),
        StructField("total_play_time", LongType()),
    ]
)
