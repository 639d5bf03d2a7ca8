"""Daily totals and may-I-play verdicts over the resolved daily table.

A user's daily total is the sum of per-game counts, so a minute played in two
games counts twice. A check answers yes only while the asked game is under 60
minutes and the total under 120; reaching a limit exactly blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtime.settings import GAME_LIMIT_MINUTES, TOTAL_LIMIT_MINUTES


def can_play(game_minutes: Column, total_minutes: Column,
             game_limit: int = GAME_LIMIT_MINUTES, total_limit: int = TOTAL_LIMIT_MINUTES) -> Column:
    return (game_minutes < game_limit) & (total_minutes < total_limit)


def user_daily_total(daily: DataFrame) -> DataFrame:
    """Per user and day: total_play_time and the number of games."""
    return daily.groupBy("user_id", "play_date").agg(
        F.sum("distinct_minutes").cast("bigint").alias("total_play_time"),
        F.count(F.lit(1)).alias("games"),
    )


def can_play_all_keys(daily: DataFrame, game_limit: int = GAME_LIMIT_MINUTES,
                      total_limit: int = TOTAL_LIMIT_MINUTES) -> DataFrame:
    """The verdict for every stored key; the day's total comes from a window over
    (user, day), so the table is shuffled once and never joined to itself."""
    day = Window.partitionBy("user_id", "play_date")
    return daily.select(
        "user_id",
        "game_id",
        "play_date",
        F.col("distinct_minutes").alias("current_game_time"),
        F.sum("distinct_minutes").over(day).cast("bigint").alias("total_play_time"),
    ).withColumn(
        "can_play", can_play(F.col("current_game_time"), F.col("total_play_time"), game_limit, total_limit)
    )


def limit_breaches(daily: DataFrame, game_limit: int = GAME_LIMIT_MINUTES,
                   total_limit: int = TOTAL_LIMIT_MINUTES) -> DataFrame:
    """User-days that reached a limit: total at least 120 or a game at least 60."""
    per_day = daily.groupBy("user_id", "play_date").agg(
        F.sum("distinct_minutes").cast("bigint").alias("total_play_time"),
        F.count(F.when(F.col("distinct_minutes") >= game_limit, 1)).alias("games_at_limit"),
    )
    return per_day.where(
        (F.col("total_play_time") >= total_limit) | (F.col("games_at_limit") > 0)
    ).withColumn("total_reached", F.col("total_play_time") >= total_limit)


def user_period_totals(totals: DataFrame, total_limit: int = TOTAL_LIMIT_MINUTES) -> DataFrame:
    """Per user over the given daily totals: days, total minutes, days over the
    total limit and the largest daily total."""
    return totals.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("total_play_time").cast("bigint").alias("total_minutes"),
        F.count(F.when(F.col("total_play_time") >= total_limit, 1)).alias("days_over_total"),
        F.max("total_play_time").alias("max_day_total"),
    )
