"""Jobs over the landed event topic: scanning, decoding, quarantine and message audits."""

from pyspark.sql import DataFrame, SparkSession

from playtime import settings
from playtime.operators import audits, decode
from playtime.operators.daily import events_with_minutes as add_minutes
from playtime.session import new_folder
from playtime.sinks.topic import write_messages
from playtime.sources import read_messages, table_path

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def messages(spark: SparkSession, tables: str) -> DataFrame:
    """The landed topic, as stored."""
    return read_messages(spark, table_path(tables, settings.MESSAGES_TABLE))


def message_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every record of the topic once, envelope as stored, nothing decoded."""
    return decode.distinct_records(messages(spark, tables)).select(*ENVELOPE_COLUMNS)


def decode_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """Good records under lenient decoding, one row per record."""
    return decode.decode_events(messages(spark, tables), decode.LENIENT)


def decode_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Good records under strict decoding, one row per record."""
    return decode.decode_events(messages(spark, tables), decode.STRICT)


def quarantine_events(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Rejected records per mode with the first reason that applies, written to
    their own table at `path` (a new folder by default) and read back."""
    path = path or new_folder(spark, "quarantine")
    rejected = decode.quarantine(messages(spark, tables)).select("partition", "offset", "mode", "reason", "value")
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def quarantine_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected records per mode, reason and UTC record date."""
    return decode.quarantine_summary(decode.quarantine(messages(spark, tables)))


def event_time_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Raw event time text and its strict parse, per record with a string event_time."""
    return decode.event_time_parse(messages(spark, tables))


def events_with_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """Good lenient events with UTC play date and UTC+7 minute of day."""
    columns = ["partition", "offset", "user_id", "game_id", "event_time"]
    return add_minutes(decode.decode_events(messages(spark, tables), decode.LENIENT, columns))


def register_views(spark: SparkSession, tables: str) -> None:
    """Register the decoded topic for SQL users: `events` (good lenient records)
    and `events_with_minutes` (with play_date and minute_of_day)."""
    decode_lenient(spark, tables).createOrReplaceTempView("events")
    events_with_minutes(spark, tables).createOrReplaceTempView("events_with_minutes")


def duplicate_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of records sent more than once with the same key and value bytes."""
    return audits.duplicate_messages(messages(spark, tables))


def composite_key_report(spark: SparkSession, tables: str) -> DataFrame:
    """User and game pairs that a hyphen-joined key would not carry."""
    columns = ["partition", "offset", "user_id", "game_id"]
    return audits.composite_key_report(decode.decode_events(messages(spark, tables), decode.LENIENT, columns))


def event_republish(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Good events rendered back into the producer's wire format, keyed by user,
    written as messages to a folder (a new one by default) and read back.
    `playtime.sinks.topic.publish` sends the same messages to a live topic."""
    path = path or new_folder(spark, "republished")
    out = audits.republish_messages(decode_lenient(spark, tables))
    write_messages(out, path)
    return spark.read.schema(out.schema).parquet(path)


def payload_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Fields and JSON types the payloads carry each day."""
    return audits.payload_fields(messages(spark, tables))


def landing_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Missing offsets, repeated rows and disorder per partition and day."""
    return audits.landing_audit(messages(spark, tables))
