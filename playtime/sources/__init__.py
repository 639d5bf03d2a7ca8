"""Readers for the landed topic, the stored daily table, the changelog and request tables."""

from playtime.sources.schemas import (
    DAILY_SCHEMA,
    ENVELOPE_SCHEMA,
    PLAY_CHECK_SCHEMA,
    UPDATE_SCHEMA,
    USAGE_REQUEST_SCHEMA,
)
from playtime.sources.tables import (
    read_daily,
    read_messages,
    read_play_checks,
    read_updates,
    read_usage_requests,
    stream_messages,
    stream_table,
    table_path,
)

__all__ = [
    "DAILY_SCHEMA",
    "ENVELOPE_SCHEMA",
    "PLAY_CHECK_SCHEMA",
    "UPDATE_SCHEMA",
    "USAGE_REQUEST_SCHEMA",
    "read_daily",
    "read_messages",
    "read_play_checks",
    "read_updates",
    "read_usage_requests",
    "stream_messages",
    "stream_table",
    "table_path",
]
