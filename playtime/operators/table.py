"""The stored daily table: validation, resolution to one row per key, and merges.

The table's key is (user_id, game_id, play_date) and its six columns must not be
NULL, but a stored copy can break both. Every reader resolves it first: rows
with a NULL or a count outside 0 to 1,440 are dropped, and of several rows for
a key the one with the largest count wins, then the earliest window start.

Merges replace counts; they never add or keep the larger, so retrying a merge
with the same input is harmless and a recount can lower a stored value.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtime.functions.time import epoch_micros
from playtime.settings import MINUTES_PER_DAY
from playtime.sources.schemas import DAILY_COLUMNS, DAILY_KEY


def _not_null(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _any_null(cols: list[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def clean_daily(stored: DataFrame) -> DataFrame:
    """One valid row per key: no NULLs, count within a day, largest count wins,
    then the earliest window start (then the earliest window end).

    The winner is the largest (count, -start, -end) per key, an aggregate that
    map tasks pre-reduce, so a key stored many times never reaches one task whole.
    """
    valid = stored.where(
        _not_null(DAILY_COLUMNS) & F.col("distinct_minutes").between(0, MINUTES_PER_DAY)
    )
    rank = F.struct(
        F.col("distinct_minutes").alias("m"),
        (-epoch_micros(F.col("window_start"))).alias("s"),
        (-epoch_micros(F.col("window_end"))).alias("e"),
    )
    best = valid.groupBy(*DAILY_KEY).agg(
        F.max_by(F.struct("distinct_minutes", "window_start", "window_end"), rank).alias("_best")
    )
    return best.select(*DAILY_KEY, "_best.distinct_minutes", "_best.window_start", "_best.window_end")


def constraint_violations(stored: DataFrame) -> DataFrame:
    """Keys with rows that break NOT NULL ('not_null', counting those rows) or that are
    held by two or more rows ('duplicate_key', counting all the key's rows).
    One aggregation computes both."""
    per_key = stored.groupBy(*DAILY_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(_any_null(DAILY_COLUMNS), 1)).alias("_null_rows"),
    )
    kinds = F.array(
        F.struct(F.lit("not_null").alias("kind"), F.col("_null_rows").alias("rows")),
        F.struct(F.lit("duplicate_key").alias("kind"), F.col("_rows").alias("rows")),
    )
    exploded = per_key.where((F.col("_null_rows") > 0) | (F.col("_rows") > 1)).select(
        *DAILY_KEY, "_rows", F.inline(kinds)
    )
    return exploded.where(
        ((F.col("kind") == "not_null") & (F.col("rows") > 0))
        | ((F.col("kind") == "duplicate_key") & (F.col("_rows") > 1))
    ).select(*DAILY_KEY, "kind", "rows")


def value_checks(stored: DataFrame) -> DataFrame:
    """Rows with impossible values and the first failing check:
    'minutes_range', 'window_length', 'window_date'. NULLs pass checks they block."""
    day = F.col("play_date").cast("timestamp_ntz")
    problem = (
        F.when(
            F.col("distinct_minutes").isNotNull()
            & ~F.col("distinct_minutes").between(0, MINUTES_PER_DAY),
            F.lit("minutes_range"),
        )
        .when(
            F.col("window_start").isNotNull()
            & F.col("window_end").isNotNull()
            & (F.col("window_end") != F.col("window_start") + F.make_dt_interval(days=F.lit(1))),
            F.lit("window_length"),
        )
        .when(
            F.col("window_start").isNotNull()
            & F.col("play_date").isNotNull()
            & (F.col("window_start") != day)
            & (F.col("window_start") != day + F.make_dt_interval(hours=F.lit(7))),
            F.lit("window_date"),
        )
    )
    return stored.withColumn("problem", problem).where(F.col("problem").isNotNull())


def latest_updates(updates: DataFrame) -> DataFrame:
    """Newest changelog row per key (highest batch_id), all columns as emitted.
    Replayed copies share a batch_id and are equal, so they collapse. An
    aggregate rather than a window, so map tasks pre-reduce each key."""
    cols = ["batch_id", "distinct_minutes", "window_start", "window_end", "emitted_at"]
    newest = updates.groupBy(*DAILY_KEY).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_n"))
    return newest.select(
        "_n.batch_id", *DAILY_KEY, "_n.distinct_minutes", "_n.window_start", "_n.window_end", "_n.emitted_at"
    )


def count_regressions(updates: DataFrame) -> DataFrame:
    """Updates whose count is lower than the key's update in the nearest earlier batch."""
    distinct = updates.dropDuplicates(["batch_id", *DAILY_KEY])
    order = Window.partitionBy(*DAILY_KEY).orderBy("batch_id")
    return (
        distinct.withColumn("previous_minutes", F.lag("distinct_minutes").over(order))
        .where(F.col("distinct_minutes") < F.col("previous_minutes"))
        .select(*DAILY_KEY, "batch_id", "previous_minutes", "distinct_minutes")
    )


COUNT_ONLY = "count_only"
FULL_ROW = "full_row"


def upsert(stored: DataFrame, incoming: DataFrame, mode: str = COUNT_ONLY) -> DataFrame:
    """Merge incoming rows (one per key) into stored rows (one per key).

    count_only: a key in both takes the incoming count and keeps the stored
    window bounds. full_row: an incoming key replaces every non-key column.
    New keys are inserted as they come; keys only stored stay unchanged.
    """
    s = stored.select(*DAILY_COLUMNS).alias("s")
    i = incoming.select(*DAILY_COLUMNS).alias("i")
    joined = s.join(i, on=DAILY_KEY, how="full_outer")
    incoming_present = F.col("i.distinct_minutes").isNotNull()
    if mode == COUNT_ONLY:
        bounds = [
            F.coalesce(F.col("s.window_start"), F.col("i.window_start")).alias("window_start"),
            F.coalesce(F.col("s.window_end"), F.col("i.window_end")).alias("window_end"),
        ]
    elif mode == FULL_ROW:
        bounds = [
            F.when(incoming_present, F.col("i.window_start")).otherwise(F.col("s.window_start")).alias("window_start"),
            F.when(incoming_present, F.col("i.window_end")).otherwise(F.col("s.window_end")).alias("window_end"),
        ]
    else:
        raise ValueError(f"unknown merge mode {mode!r}")
    return joined.select(
        *DAILY_KEY,
        F.coalesce(F.col("i.distinct_minutes"), F.col("s.distinct_minutes")).alias("distinct_minutes"),
        *bounds,
    )


def lowered_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keys in both whose incoming count is lower than the stored one."""
    return (
        stored.select(*DAILY_KEY, F.col("distinct_minutes").alias("stored_minutes"))
        .join(incoming.select(*DAILY_KEY, F.col("distinct_minutes").alias("incoming_minutes")), DAILY_KEY)
        .where(F.col("incoming_minutes") < F.col("stored_minutes"))
    )


def changed_keys(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows (one per key) that add a key or change its count. A merge leaves
    all other keys as they are, so only incoming keys are looked up."""
    b = stored.select(*DAILY_KEY, F.col("distinct_minutes").alias("_before"))
    return (
        incoming.join(b, DAILY_KEY, "left")
        .where(F.col("_before").isNull() | (F.col("_before") != F.col("distinct_minutes")))
        .drop("_before")
    )


def compare_counts(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Keys present on either side whose counts differ; a missing side is NULL."""
    lhs = left.select(*DAILY_KEY, F.col("distinct_minutes").alias(left_name))
    rhs = right.select(*DAILY_KEY, F.col("distinct_minutes").alias(right_name))
    return lhs.join(rhs, DAILY_KEY, "full_outer").where(
        ~F.col(left_name).eqNullSafe(F.col(right_name))
    )
