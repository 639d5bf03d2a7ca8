"""Activity reports built on the daily counts and per-minute events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtime.settings import GAME_LIMIT_MINUTES, MINUTES_PER_DAY, TOTAL_LIMIT_MINUTES


def daily_active_players(daily: DataFrame) -> DataFrame:
    """Per game and UTC day: players, their summed minutes and the largest count."""
    return daily.groupBy("game_id", "play_date").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("distinct_minutes").cast("bigint").alias("total_minutes"),
        F.max("distinct_minutes").alias("max_minutes"),
    )


def players_per_minute(minutes: DataFrame) -> DataFrame:
    """Distinct users active in each minute of each day, per game."""
    return minutes.groupBy("game_id", "play_date", "minute_of_day").agg(
        F.count_distinct("user_id").alias("players")
    )


def approx_daily_minutes(minutes: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct minutes per key, kept within 1 to 1,440.
    For dashboards only: limits must use the exact count."""
    est = F.approx_count_distinct("minute_of_day", rsd)
    return minutes.groupBy("user_id", "game_id", "play_date").agg(
        F.least(F.greatest(est, F.lit(1)), F.lit(MINUTES_PER_DAY)).cast("bigint").alias("approx_minutes")
    )


def approx_daily_active_players(minutes: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct players per game and day."""
    return minutes.groupBy("game_id", "play_date").agg(
        F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).cast("bigint").alias("approx_players")
    )


def daily_minutes_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Players and approximate median and 90th percentile of daily minutes per game and day.
    The sketch's rank error is at most players / accuracy."""
    q = F.percentile_approx("distinct_minutes", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        daily.groupBy("game_id", "play_date")
        .agg(F.count(F.lit(1)).alias("players"), q.alias("_q"))
        .select(
            "game_id",
            "play_date",
            "players",
            F.get("_q", 0).cast("bigint").alias("p50"),
            F.get("_q", 1).cast("bigint").alias("p90"),
        )
    )


def _limit_times(minutes: DataFrame, game_limit: int, total_limit: int) -> DataFrame:
    """First-seen minutes of each user, day and game, with the times at which the game
    (`_game_at`) and the user's day (`_total_at`) reach their limits."""
    firsts = minutes.groupBy("user_id", "play_date", "game_id", "minute_of_day").agg(
        F.min("event_time").alias("first_time")
    )
    user_day = Window.partitionBy("user_id", "play_date")
    user_game = Window.partitionBy("user_id", "play_date", "game_id")
    return firsts.withColumn("_t", F.row_number().over(user_day.orderBy("first_time"))).withColumn(
        "_total_at", F.max(F.when(F.col("_t") == total_limit, F.col("first_time"))).over(user_day)
    ).withColumn("_g", F.row_number().over(user_game.orderBy("first_time"))).withColumn(
        "_game_at", F.max(F.when(F.col("_g") == game_limit, F.col("first_time"))).over(user_game)
    )


def block_times(minutes: DataFrame, game_limit: int = GAME_LIMIT_MINUTES,
                total_limit: int = TOTAL_LIMIT_MINUTES) -> DataFrame:
    """First event time from which a may-I-play check for a game would answer no.

    Counts only grow when a minute is seen for the first time, so each
    (user, game, day, minute) is reduced to its first event time. A game reaches
    its limit at the time of its 60th first-seen minute; the user's total, which
    sums game counts, reaches 120 at the 120th first-seen (game, minute) pair of
    the day. A key is blocked at the earlier of the two; `reason` names the limit
    or limits reached at that time. Window partitions hold at most 1,440 rows per
    game of a user's day; all windows share one shuffle by user and day.
    """
    joined = _limit_times(minutes, game_limit, total_limit).groupBy("user_id", "play_date", "game_id").agg(
        F.max("_game_at").alias("_game_at"), F.max("_total_at").alias("_total_at")
    )
    at = F.least("_game_at", "_total_at")
    game_hit = F.col("_game_at").isNotNull() & (F.col("_game_at") <= at)
    total_hit = F.col("_total_at").isNotNull() & (F.col("_total_at") <= at)
    reason = F.when(game_hit & total_hit, "both").when(game_hit, "game").otherwise("total")
    return joined.where(at.isNotNull()).select(
        "user_id", "game_id", "play_date", at.alias("blocked_at"), reason.alias("reason")
    )


def limit_impact(minutes: DataFrame, game_limit: int = GAME_LIMIT_MINUTES,
                 total_limit: int = TOTAL_LIMIT_MINUTES) -> DataFrame:
    """Per game and day: players and minutes, how many players the limits block, and the
    minutes those played after their block."""
    at = F.least("_game_at", "_total_at")
    per_key = _limit_times(minutes, game_limit, total_limit).groupBy("user_id", "game_id", "play_date").agg(
        F.count(F.lit(1)).alias("_minutes"),
        F.max(at.isNotNull().cast("int")).alias("_blocked"),
        F.count(F.when(F.col("first_time") > at, 1)).alias("_over"),
    )
    return per_key.groupBy("game_id", "play_date").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("_minutes").alias("total_minutes"),
        F.sum("_blocked").alias("blocked_players"),
        F.sum("_over").alias("minutes_over"),
    )


def player_retention(minutes: DataFrame) -> DataFrame:
    """Per game and first day of play: how many of that day's new players also played
    `days_after` days later. A user's days in a game are one set, bounded by the calendar."""
    players = minutes.groupBy("user_id", "game_id").agg(F.collect_set("play_date").alias("_days"))
    returns = players.select("game_id", F.array_min("_days").alias("cohort_date"), F.explode("_days").alias("_day"))
    days_after = F.date_diff("_day", "cohort_date").alias("days_after")
    counted = returns.groupBy("game_id", "cohort_date", days_after).agg(F.count(F.lit(1)).alias("returned_players"))
    cohort = Window.partitionBy("game_id", "cohort_date")  # one row per later day
    return counted.select(
        "game_id", "cohort_date", "days_after",
        F.max("returned_players").over(cohort).alias("cohort_players"),
        "returned_players",
    )


def play_sessions(minutes: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's stretches of play across games and midnight: a pause of more than
    `gap_minutes` (at least 1) ends one. Events are first reduced to one row per user and
    calendar minute, which no pause can split, so a busy user's rows are bounded by time."""
    if gap_minutes < 1:
        raise ValueError("gap_minutes must be at least 1")
    active = minutes.groupBy("user_id", "play_date", "minute_of_day").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"), F.collect_set("game_id").alias("_games")
    )
    in_order = Window.partitionBy("user_id").orderBy("_first")
    pause_ends = F.lag("_last").over(in_order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    starts = active.withColumn("_new", F.coalesce(F.col("_first") > pause_ends, F.lit(True)).cast("int"))
    return (
        starts.withColumn("_session", F.sum("_new").over(in_order))
        .groupBy("user_id", "_session")
        .agg(
            F.min("_first").alias("session_start"),
            F.max("_last").alias("session_end"),
            F.size(F.array_distinct(F.flatten(F.collect_list("_games")))).cast("bigint").alias("games"),
            F.count(F.lit(1)).alias("active_minutes"),
        )
        .drop("_session")
    )


def simultaneous_play(minutes: DataFrame, total_limit: int = TOTAL_LIMIT_MINUTES) -> DataFrame:
    """User-days with minutes in two or more games at once, which the total limit counts
    once per game, and whether that alone reaches the limit.

    A game's minutes within an hour are the bits of one number, so a user-day has at most
    24 numbers per game. Going through an hour's games, one number holds the minutes
    seen so far and another those seen again."""
    hour = F.floor(F.col("minute_of_day") / 60).cast("int").alias("_hour")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("minute_of_day") % 60)
    per_game = minutes.groupBy("user_id", "play_date", "game_id", hour).agg(F.bit_or(bit).alias("_bits"))
    nothing = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(0).cast("bigint").alias("again"))
    seen = F.aggregate(
        F.collect_list("_bits"), nothing,
        lambda so_far, bits: F.struct(
            so_far["seen"].bitwiseOR(bits).alias("seen"),
            so_far["again"].bitwiseOR(so_far["seen"].bitwiseAND(bits)).alias("again"),
        ),
    )
    # Placed by user and day once; both aggregates below then work without another shuffle.
    hours = per_game.repartition("user_id", "play_date").groupBy("user_id", "play_date", "_hour").agg(
        seen.alias("_minutes"), F.sum(F.bit_count("_bits")).alias("_total")
    )
    days = hours.groupBy("user_id", "play_date").agg(
        F.sum(F.bit_count("_minutes.again")).alias("shared_minutes"),
        F.sum("_total").alias("total_play_time"),
        F.sum(F.bit_count("_minutes.seen")).alias("real_minutes"),
    )
    blocked = (F.col("total_play_time") >= total_limit) & (F.col("real_minutes") < total_limit)
    return days.where("shared_minutes > 0").withColumn("blocked_by_overlap", blocked)


def game_overlap(events: DataFrame) -> DataFrame:
    """For each pair of games with a common player: the players of each, of both, and their
    share of the players of either. Users with the same games are counted together
    first, so pairs are made once per combination of games, not per user."""
    combinations = events.groupBy("user_id").agg(F.sort_array(F.collect_set("game_id")).alias("_games")).groupBy(
        "_games"
    ).agg(F.count(F.lit(1)).alias("_users"))
    first = combinations.select("_users", "_games", F.posexplode("_games").alias("_at", "game_a"))
    players = first.groupBy("game_a").agg(F.sum("_users").alias("players_a"))
    later = F.explode(F.slice("_games", F.col("_at") + 2, F.size("_games"))).alias("game_b")
    pairs = first.select("_users", "game_a", later).groupBy("game_a", "game_b").agg(F.sum("_users").alias("shared_players"))
    other = players.select(F.col("game_a").alias("game_b"), F.col("players_a").alias("players_b"))
    either = F.col("players_a") + F.col("players_b") - F.col("shared_players")
    return pairs.join(players, "game_a").join(other, "game_b").select(
        "game_a", "game_b", "players_a", "players_b", "shared_players", (F.col("shared_players") / either).alias("overlap")
    )
