"""Column expressions: time parsing and clocks, composite keys, JSON rendering."""

from playtime.functions.keys import cache_key, composite_key, split_composite_key
from playtime.functions.text import event_json, parse_usage_document, usage_document_json
from playtime.functions.time import (
    ISO_LOCAL_TIME_PATTERN,
    as_of_date,
    date_start,
    epoch_micros,
    minute_of_day,
    parse_event_time,
    to_local_time,
    utc_date,
    utc_instant,
    utc_wall_clock,
)

__all__ = [
    "ISO_LOCAL_TIME_PATTERN",
    "as_of_date",
    "cache_key",
    "composite_key",
    "date_start",
    "epoch_micros",
    "event_json",
    "minute_of_day",
    "parse_event_time",
    "parse_usage_document",
    "split_composite_key",
    "to_local_time",
    "usage_document_json",
    "utc_date",
    "utc_instant",
    "utc_wall_clock",
]
