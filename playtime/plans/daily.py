"""Daily count jobs over the landed topic."""

from pyspark.sql import DataFrame, SparkSession

from playtime.operators import activity, daily, decode, lateness, refresh
from playtime.operators.daily import LABELS_SHIFTED, LABELS_UTC
from playtime.plans.ingest import messages
from playtime.session import materialize, new_folder


def good_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """Good lenient events, landed copies included (counts of distinct minutes ignore them)."""
    return decode.good_events(messages(spark, tables), decode.LENIENT)


def daily_distinct_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct active minutes per user, game and UTC day, 07:00-to-07:00 labels."""
    return daily.daily_distinct_minutes(good_lenient(spark, tables), LABELS_SHIFTED)


def daily_minutes_utc_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The same counts labelled midnight to midnight UTC."""
    return daily.daily_distinct_minutes(good_lenient(spark, tables), LABELS_UTC)


def daily_minute_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Sorted minute sets per user, game and UTC day."""
    return daily.daily_minute_sets(good_lenient(spark, tables))


def daily_minutes_local_day(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct minutes per user and game over the UTC+7 day."""
    return daily.daily_minutes_local_day(good_lenient(spark, tables))


def daily_minutes_record_clock(spark: SparkSession, tables: str) -> DataFrame:
    """Strict decoding, day from the record time, minute from the payload."""
    return daily.daily_minutes_record_clock(decode.classify(messages(spark, tables), decode.STRICT))


def clock_disagreement(spark: SparkSession, tables: str) -> DataFrame:
    """Keys whose event-day and record-day counts differ."""
    strict = decode.good_events(messages(spark, tables), decode.STRICT)
    return daily.clock_disagreement(strict)


def events_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """Good lenient events (copies included) with play_date and minute_of_day."""
    return daily.with_minutes(good_lenient(spark, tables))


def daily_active_players(spark: SparkSession, tables: str) -> DataFrame:
    """Per game and day: players, summed minutes and the largest count."""
    return activity.daily_active_players(daily_distinct_minutes(spark, tables))


def players_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct players in each minute of each day, per game."""
    return activity.players_per_minute(events_minutes(spark, tables))


def approx_daily_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct minutes per user, game and day."""
    return activity.approx_daily_minutes(events_minutes(spark, tables))


def approx_daily_active_players(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct players per game and day."""
    return activity.approx_daily_active_players(events_minutes(spark, tables))


def daily_minutes_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median and 90th percentile of players' daily minutes per game and day."""
    return activity.daily_minutes_quantiles(daily_distinct_minutes(spark, tables))


def block_times(spark: SparkSession, tables: str) -> DataFrame:
    """When each user's game first becomes blocked by a daily limit."""
    return activity.block_times(events_minutes(spark, tables))


def good_records(spark: SparkSession, tables: str) -> DataFrame:
    """Good lenient records, one per distinct record, written once for jobs that
    read them in several branches."""
    columns = ["partition", "offset", "record_time", "user_id", "game_id", "event_time"]
    return materialize(decode.decode_events(messages(spark, tables), decode.LENIENT, columns))


def late_event_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Good events that arrive after a 5 second event-time watermark closed their day."""
    return lateness.late_event_audit(good_records(spark, tables))


def late_events_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Late and all good events per event day."""
    return lateness.late_events_per_day(good_records(spark, tables))


def player_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Per game and first day of play: new players, and how many came back on each later day."""
    return activity.player_retention(events_minutes(spark, tables))


def play_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's stretches of continuous play, across games and midnight."""
    return activity.play_sessions(events_minutes(spark, tables))


def limit_impact(spark: SparkSession, tables: str) -> DataFrame:
    """What the daily limits would cut per game and day."""
    return activity.limit_impact(events_minutes(spark, tables))


def simultaneous_play(spark: SparkSession, tables: str) -> DataFrame:
    """User-days with minutes in several games at once, and the blocks this causes."""
    return activity.simultaneous_play(events_minutes(spark, tables))


def game_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How many players each pair of games shares."""
    return activity.game_overlap(events_minutes(spark, tables))


def daily_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Every change of a daily count, by the day whose landed records changed it. The counts
    are kept under a new folder; `refresh.refresh_counts` goes on with one after each landing."""
    work = new_folder(spark, "refresh")
    refresh.refresh_counts(messages(spark, tables), work)
    return refresh.read_log(spark, work)
