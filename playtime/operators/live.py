"""May-I-play checks answered from the events themselves, as of the moment each was asked.

A minute counts from its first record on, so a key's record minutes shrink to one first
time per minute. Those times are held sorted, one list per user and day with at most
1,440 entries a game, and a check finds its count by binary search. Checks are never
gathered by user: they meet the lists in an ordinary join, whose busy keys Spark splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtime.functions.time import utc_wall_clock
from playtime.operators.daily import KEY, record_clock_minutes, with_minutes
from playtime.operators.limits import can_play

CHECK = ["request_id", "user_id", "game_id", "as_of", "requested_at"]


def count_until(times: str, moment: str) -> Column:
    """How many entries of the ascending array `times` are at or before `moment`."""
    steps = f"reverse(sequence(0, CAST(log2(size({times}) + 1) AS INT)))"
    longer = "at + shiftleft(1, step)"
    found = f"aggregate({steps}, 0, (at, step) -> CASE WHEN get({times}, {longer} - 1) <= {moment} THEN {longer} ELSE at END)"
    return F.expr(f"CASE WHEN {times} IS NULL THEN 0L ELSE CAST({found} AS BIGINT) END")


def first_minute_times(classified: DataFrame) -> DataFrame:
    """Per user and record day: `times`, the first record time of every game's minutes, and
    `games`, the same by game. `classified` holds strictly classified records."""
    minutes = record_clock_minutes(classified, "timestamp").where(F.col("minute_of_day").isNotNull())
    firsts = minutes.groupBy(*KEY, "minute_of_day").agg(F.min("timestamp").alias("first"))
    games = firsts.groupBy(*KEY).agg(F.sort_array(F.collect_list("first")).alias("times"))
    return games.groupBy("user_id", "play_date").agg(
        F.sort_array(F.flatten(F.collect_list("times"))).alias("times"),
        F.map_from_entries(F.collect_list(F.struct("game_id", "times"))).alias("games"),
    )


def live_restrictions(checks: DataFrame, classified: DataFrame) -> DataFrame:
    """One verdict per check from the records that had arrived when it was asked.

    `checks` holds one row per request. Unknown users and games have no minutes."""
    days = first_minute_times(classified).withColumnRenamed("play_date", "as_of")
    met = checks.select(*CHECK).join(days, ["user_id", "as_of"], "left").withColumn(
        "game_times", F.try_element_at("games", F.col("game_id"))
    )
    counted = met.withColumn("current_game_time", count_until("game_times", "requested_at")).withColumn(
        "total_play_time", count_until("times", "requested_at")
    )
    verdict = can_play(F.col("current_game_time"), F.col("total_play_time")).alias("can_play")
    return counted.select(*CHECK, verdict, "current_game_time", "total_play_time")


def refused_play(refused: DataFrame, events: DataFrame) -> DataFrame:
    """How long players went on after a refusal: per refused check, the minutes of the asked
    game with an event after it on the asked day, and the last such event's time.

    A minute counts when its last event lies after the check, so each minute's last event
    time is enough."""
    lasts = with_minutes(events).groupBy(*KEY, "minute_of_day").agg(F.max("event_time").alias("last"))
    games = lasts.groupBy(*KEY).agg(F.sort_array(F.collect_list("last")).alias("times"))
    games = games.withColumnRenamed("play_date", "as_of")
    met = refused.select(*CHECK, utc_wall_clock(F.col("requested_at")).alias("asked")).join(
        games, ["user_id", "game_id", "as_of"], "left"
    )
    after = F.coalesce(F.size("times"), F.lit(0)).cast("bigint")
    after = F.when(F.col("times").isNull(), F.lit(0).cast("bigint")).otherwise(after - count_until("times", "asked"))
    return met.withColumn("minutes_after", after).select(
        *CHECK, "minutes_after", F.when(F.col("minutes_after") > 0, F.element_at("times", -1)).alias("last_played")
    )
