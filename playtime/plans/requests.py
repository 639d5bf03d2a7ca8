"""Jobs answering usage lookups and may-I-play checks, and daily totals."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtime import settings
from playtime.operators import decode, limits, live, lookups
from playtime.operators.table import clean_daily
from playtime.plans.ingest import messages
from playtime.plans.table import daily_table_clean, stored_daily
from playtime.session import materialize
from playtime.sources import read_play_checks, read_usage_requests, table_path


def usage_requests(spark: SparkSession, tables: str) -> DataFrame:
    return lookups.distinct_requests(
        read_usage_requests(spark, table_path(tables, settings.USAGE_REQUESTS_TABLE))
    )


def play_checks(spark: SparkSession, tables: str) -> DataFrame:
    return lookups.distinct_requests(read_play_checks(spark, table_path(tables, settings.PLAY_CHECKS_TABLE)))


def daily_for_requests(spark: SparkSession, tables: str, requests: DataFrame) -> DataFrame:
    """The resolved daily table, read only on the dates the requests ask about."""
    dates = lookups.asked_dates(requests)
    return clean_daily(lookups.restrict_to_dates(stored_daily(spark, tables), dates))


def lookup_user_game(spark: SparkSession, tables: str) -> DataFrame:
    """Point lookups: the asked game's minutes on the asked day."""
    req = usage_requests(spark, tables)
    return lookups.lookup_user_game(req, daily_for_requests(spark, tables, req))


def lookup_user_day(spark: SparkSession, tables: str) -> DataFrame:
    """All of the asked user's games on the asked day."""
    req = usage_requests(spark, tables)
    return lookups.lookup_user_day(req, daily_for_requests(spark, tables, req))


def usage_lookup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Usage answers with the branch taken: game, all or fallback."""
    req = usage_requests(spark, tables)
    return lookups.usage_lookup(req, daily_for_requests(spark, tables, req))


def game_minutes_or_zero(spark: SparkSession, tables: str) -> DataFrame:
    """The asked game's minutes per may-I-play check, or 0."""
    checks = play_checks(spark, tables)
    return lookups.game_minutes_or_zero(checks, daily_for_requests(spark, tables, checks))


def restriction_check_job(spark: SparkSession, tables: str) -> DataFrame:
    """May-I-play verdicts for a table of checks."""
    checks = play_checks(spark, tables)
    return lookups.restriction_check(checks, daily_for_requests(spark, tables, checks))


def user_daily_total(spark: SparkSession, tables: str) -> DataFrame:
    """Per user and day, the summed minutes that the total limit is checked against."""
    return limits.user_daily_total(daily_table_clean(spark, tables))


def can_play_all_keys(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict for every stored key."""
    return limits.can_play_all_keys(daily_table_clean(spark, tables))


def limit_breaches(spark: SparkSession, tables: str) -> DataFrame:
    """User-days that reached a daily limit."""
    return limits.limit_breaches(daily_table_clean(spark, tables))


def user_period_totals(
    spark: SparkSession, tables: str, date_from: dt.date | None = None, date_to: dt.date | None = None
) -> DataFrame:
    """Per user over an inclusive date range (all dates when no range)."""
    daily = clean_daily(stored_daily(spark, tables, date_from, date_to))
    return limits.user_period_totals(limits.user_daily_total(daily))


def live_restriction(spark: SparkSession, tables: str) -> DataFrame:
    """May-I-play verdicts from the topic, each with the records that had arrived when it was asked."""
    checks = read_play_checks(spark, table_path(tables, settings.PLAY_CHECKS_TABLE)).select(*live.CHECK).distinct()
    return live.live_restrictions(checks, decode.classify(messages(spark, tables), decode.STRICT))


def refused_play(spark: SparkSession, tables: str) -> DataFrame:
    """How long players went on with a game after a refused check."""
    refused = materialize(live_restriction(spark, tables).where(~F.col("can_play")))
    return live.refused_play(refused, decode.good_events(messages(spark, tables), decode.LENIENT))
