"""JSON rendering of events and usage answers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtime.functions.time import epoch_micros


def iso_event_time(t: Column) -> Column:
    """YYYY-MM-DDTHH:MM:SS, followed by .ffffff unless the microseconds are zero.

    Built from the wall-clock fields, so no session time zone is applied."""
    base = F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d",
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t),
    )
    micros = F.pmod(epoch_micros(t), F.lit(1_000_000))
    return F.when(micros == 0, base).otherwise(F.concat(base, F.format_string(".%06d", micros)))


def event_json(user_id: Column, role_id: Column, game_id: Column, event_time: Column) -> Column:
    """Compact JSON event with fields in wire order; an absent role_id is JSON null."""
    body = F.struct(
        user_id.alias("user_id"),
        role_id.alias("role_id"),
        game_id.alias("game_id"),
        iso_event_time(event_time).alias("event_time"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def usage_document_json(user_id: Column, game_id: Column, distinct_minutes: Column) -> Column:
    """Compact usage answer {"user_id":…,"game_id":…,"distinct_minutes":N}."""
    body = F.struct(
        user_id.alias("user_id"),
        game_id.alias("game_id"),
        distinct_minutes.cast("bigint").alias("distinct_minutes"),
    )
    return F.to_json(body)


USAGE_DOCUMENT_SCHEMA = "user_id STRING, game_id STRING, distinct_minutes BIGINT"


def parse_usage_document(text: Column) -> Column:
    """Read a stored usage answer back into (user_id, game_id, distinct_minutes)."""
    return F.from_json(text, USAGE_DOCUMENT_SCHEMA)
