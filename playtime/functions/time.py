"""Time expressions.

Event times arrive as zone-less ISO-8601 text that means UTC. Minute numbers are
taken on a UTC+7 wall clock, while days are UTC days; the offset only rotates
minute numbers, so it never changes a count. Record times are zoned instants and
are turned into UTC wall-clock values that do not depend on the session zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtime.settings import LOCAL_OFFSET_HOURS

# Zone-less ISO-8601: date, 'T', hours and minutes, optional seconds, optional 1-9 digit fraction.
ISO_LOCAL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"


def parse_event_time(text: Column) -> Column:
    """Strictly parse zone-less ISO-8601 text into TIMESTAMP_NTZ, else NULL.

    The pattern rejects a trailing zone or offset, a space separator and a bare
    date, which a plain cast would accept; the cast then rejects impossible
    calendar values such as 30 February or hour 24. Fractions beyond
    microseconds are cut.
    """
    return F.when(text.rlike(ISO_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def to_local_time(t: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Move a UTC wall-clock time to a fixed offset (UTC+7 by default)."""
    return t + F.make_dt_interval(hours=F.lit(offset_hours))


def minute_of_day(t: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """hour * 60 + minute of the time on the offset clock, 0 to 1439."""
    local = to_local_time(t, offset_hours)
    return (F.hour(local) * 60 + F.minute(local)).cast("int")


def utc_wall_clock(instant: Column) -> Column:
    """A zoned instant as its UTC wall-clock TIMESTAMP_NTZ, whatever the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), instant)


def utc_date(instant: Column) -> Column:
    """UTC calendar date of a zoned instant."""
    return F.to_date(utc_wall_clock(instant))


def date_start(day: Column, hours: int = 0) -> Column:
    """TIMESTAMP_NTZ of a date at 00:00 plus a whole number of hours."""
    start = day.cast("timestamp_ntz")
    return start if hours == 0 else start + F.make_dt_interval(hours=F.lit(hours))


def epoch_micros(wall_clock: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall_clock)


def utc_instant(wall_clock: Column) -> Column:
    """A UTC wall-clock TIMESTAMP_NTZ as the zoned instant it names, whatever the
    session zone (watermarks and time windows need zoned instants)."""
    return F.timestamp_micros(epoch_micros(wall_clock))


def as_of_date(day=None) -> Column:
    """The day a lookup asks about: the given date, or today's UTC date."""
    if day is not None:
        return F.lit(day).cast("date")
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), F.current_timestamp()))
