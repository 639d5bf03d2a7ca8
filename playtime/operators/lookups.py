"""Usage lookups and may-I-play checks for whole tables of requests.

Requests carry (request_id, user_id, game_id, as_of). Ids match exactly: case,
spaces and Unicode form all matter. A logged retry repeats a request row, so
requests are reduced to one row per request_id first. Only the asked dates of
the daily table are read: the distinct dates are at most one per calendar day,
so they are collected and pushed into the scan as a filter on play_date.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtime.operators.limits import can_play
from playtime.settings import GAME_LIMIT_MINUTES, TOTAL_LIMIT_MINUTES


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request. Rows sharing a request_id are logged copies, so a
    plain distinct over the request's columns (a hash aggregate) keeps one."""
    return requests.select("request_id", "user_id", "game_id", "as_of").distinct()


def asked_dates(requests: DataFrame) -> list[dt.date]:
    """Distinct asked dates; one per calendar day at most."""
    return [r[0] for r in requests.select("as_of").distinct().collect() if r[0] is not None]


def restrict_to_dates(daily: DataFrame, dates: list[dt.date]) -> DataFrame:
    return daily.where(F.col("play_date").isin(dates))


def _has_game() -> F.Column:
    return F.col("game_id").isNotNull() & (F.col("game_id") != "")


def lookup_user_game(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """The asked game's row on the asked day, at most one per request; requests
    without a game or a match give nothing."""
    r = requests.where(_has_game())
    d = daily.select("user_id", "game_id", F.col("play_date").alias("as_of"), "distinct_minutes")
    return r.join(d, ["user_id", "game_id", "as_of"]).select(
        "request_id", "user_id", "game_id", "as_of", "distinct_minutes"
    )


def _user_days(daily: DataFrame) -> DataFrame:
    """One row per user and day: the total, and a map from game to minutes (as many
    entries as the user has games that day). `daily` has one row per key."""
    return daily.groupBy("user_id", F.col("play_date").alias("as_of")).agg(
        F.sum("distinct_minutes").cast("bigint").alias("_total"),
        F.map_from_entries(F.collect_list(F.struct("game_id", "distinct_minutes"))).alias("_games"),
    )


def lookup_user_day(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Every game the asked user has on the asked day, whatever game was asked."""
    r = requests.select("request_id", "user_id", "as_of")
    d = daily.select("user_id", F.col("play_date").alias("as_of"), "game_id", "distinct_minutes")
    return r.join(d, ["user_id", "as_of"]).select("request_id", "user_id", "game_id", "distinct_minutes")


def usage_lookup(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Answer sets per request, with the branch taken in `match`:
    'game' the asked game's row; 'all' every game when no game was asked (NULL or
    empty); 'fallback' every game when the asked game has no row that day.
    Each request meets one row per user and day; only answers are expanded."""
    found = requests.join(_user_days(daily), ["user_id", "as_of"]).withColumn(
        "_minutes", F.when(_has_game(), F.try_element_at("_games", F.col("game_id")))
    )
    hit = F.col("_minutes").isNotNull()
    match = F.when(hit, F.lit("game")).when(_has_game(), F.lit("fallback")).otherwise(F.lit("all"))
    games = F.when(hit, F.create_map("game_id", "_minutes")).otherwise(F.col("_games"))
    return found.select(
        "request_id", "user_id", match.alias("match"), F.explode(games).alias("game_id", "distinct_minutes")
    ).select("request_id", "user_id", "game_id", "distinct_minutes", "match")


def game_minutes_or_zero(checks: DataFrame, daily: DataFrame) -> DataFrame:
    """The asked game's count on the asked day, 0 when there is none or no game."""
    d = daily.select(
        "user_id", "game_id", F.col("play_date").alias("as_of"), F.col("distinct_minutes").alias("_m")
    )
    return (
        checks.join(d, ["user_id", "game_id", "as_of"], "left")
        .select(
            "request_id",
            "user_id",
            "game_id",
            "as_of",
            F.when(_has_game(), F.coalesce(F.col("_m"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
            .alias("current_game_time"),
        )
    )


def restriction_check(checks: DataFrame, daily: DataFrame,
                      game_limit: int = GAME_LIMIT_MINUTES,
                      total_limit: int = TOTAL_LIMIT_MINUTES) -> DataFrame:
    """One verdict per request: the asked game's minutes, the user's total that day
    (0 when none; a minute in two games counts twice) and can_play."""
    answered = checks.join(_user_days(daily), ["user_id", "as_of"], "left").withColumns({
        "_current": F.coalesce(F.when(_has_game(), F.try_element_at("_games", F.col("game_id"))), F.lit(0)).cast("bigint"),
        "_total": F.coalesce(F.col("_total"), F.lit(0)).cast("bigint"),
    })
    return answered.select(
        "request_id",
        "user_id",
        "game_id",
        "as_of",
        can_play(F.col("_current"), F.col("_total"), game_limit, total_limit).alias("can_play"),
        F.col("_current").alias("current_game_time"),
        F.col("_total").alias("total_play_time"),
    )
