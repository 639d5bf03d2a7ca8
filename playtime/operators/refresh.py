"""Keeping daily counts current as the topic grows, without counting a record twice.

A run decodes only records beyond the offsets that earlier runs counted, merges their minutes
into the stored minute sets of the days they touch, and logs every changed count per landing
day. Any number of landings can be taken in one run; the log is the same as after a run each.

Each run writes under its own number: the new state of the days it touched, its part of the
log, the records it rejected, and last the offsets counted so far. Only that last file
makes the run count. A run that was cut off is done again from the start and replaces what
it left. The newest counted run that holds a day has the day's current state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtime.functions.time import utc_date
from playtime.operators import decode
from playtime.operators.daily import KEY, with_minutes

STATE_SCHEMA = (
    "user_id STRING, game_id STRING, minutes ARRAY<INT>, distinct_minutes BIGINT, added ARRAY<DATE>, play_date DATE, run INT"
)
LOG_SCHEMA = (
    "landing_date DATE, user_id STRING, game_id STRING, play_date DATE, previous_minutes BIGINT, distinct_minutes BIGINT, run INT"
)
OFFSETS_SCHEMA = "partition INT, last_offset BIGINT"


def _counted_runs(spark: SparkSession, work: str) -> list[int]:
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(f"{work}/offsets")
    fs = folder.getFileSystem(conf)
    if not fs.exists(folder):
        return []
    runs = [status.getPath() for status in fs.listStatus(folder) if status.getPath().getName().startswith("run=")]
    return sorted(int(p.getName()[4:]) for p in runs if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def counted_offsets(spark: SparkSession, work: str) -> dict[int, int]:
    """The last counted offset of every topic partition."""
    runs = _counted_runs(spark, work)
    rows = spark.read.schema(OFFSETS_SCHEMA).parquet(f"{work}/offsets/run={runs[-1]}").collect() if runs else []
    return {r["partition"]: r["last_offset"] for r in rows}


def _not_counted(counted: dict[int, int]) -> Column:
    """Records beyond the counted offsets; simple enough for the scan to skip row groups."""
    beyond = ~F.col("partition").isin(list(counted))
    for partition, last in counted.items():
        beyond |= (F.col("partition") == partition) & (F.col("offset") > last)
    return beyond


def _state(spark: SparkSession, work: str, days: list[dt.date] | None = None) -> DataFrame:
    """Current minute sets and counts, of the given days or of all."""
    runs = _counted_runs(spark, work)
    if not runs:
        return spark.createDataFrame([], STATE_SCHEMA)
    rows = spark.read.schema(STATE_SCHEMA).parquet(f"{work}/daily").where(F.col("run") <= runs[-1])
    if days is not None:
        rows = rows.where(F.col("play_date").isin(days))
    newest = rows.groupBy("play_date").agg(F.max("run")).collect()  # one row per calendar day
    current = F.lit(False)
    for day, run in newest:
        current |= (F.col("play_date") == F.lit(day)) & (F.col("run") == run)
    return rows.where(current)


def read_counts(spark: SparkSession, work: str) -> DataFrame:
    """The daily table: distinct minutes per user, game and day over all counted records."""
    return _state(spark, work).select(*KEY, "distinct_minutes")


def read_log(spark: SparkSession, work: str) -> DataFrame:
    """Every changed count, by the landing day that changed it."""
    runs = _counted_runs(spark, work)
    if not runs:
        return spark.createDataFrame([], LOG_SCHEMA).drop("run")
    return spark.read.schema(LOG_SCHEMA).parquet(f"{work}/log").where(F.col("run") <= runs[-1]).drop("run")


def _changes(state: DataFrame) -> DataFrame:
    """Log rows of one run: counts grow by the minutes that each landing day added."""
    key = Window.partitionBy(*KEY).orderBy("landing_date")
    before = F.col("distinct_minutes") - F.size("added")
    grown = state.select(*KEY, before.alias("_before"), F.explode("added").alias("landing_date")).groupBy(
        *KEY, "_before", "landing_date"
    ).agg(F.count(F.lit(1)).alias("_new"))
    after = F.col("_before") + F.sum("_new").over(key)
    return grown.withColumn("distinct_minutes", after).select(
        "landing_date", *KEY,
        F.nullif(F.col("distinct_minutes") - F.col("_new"), F.lit(0).cast("bigint")).alias("previous_minutes"),
        "distinct_minutes",
    )


def refresh_counts(messages: DataFrame, work: str) -> int:
    """Count the topic's new records into the tables below `work`; returns the number of
    topic partitions that had any. Offsets of a partition must have landed in order."""
    spark = messages.sparkSession
    counted, run = counted_offsets(spark, work), len(_counted_runs(spark, work))
    assessed = decode.classify(messages.where(_not_counted(counted)), decode.LENIENT).select(
        "partition", "offset", "timestamp", "user_id", "game_id", "event_time", "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
    ).persist()  # read for each output; every value is parsed once
    try:
        last = {r[0]: r[1] for r in assessed.groupBy("partition").agg(F.max("offset")).collect()}
        if not last:
            return 0
        rejected = assessed.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")
        rejected.distinct().write.mode("overwrite").parquet(f"{work}/quarantine/run={run}")
        minutes = with_minutes(assessed.where(F.col("reason").isNull()))
        firsts = minutes.groupBy(*KEY, "minute_of_day").agg(F.min(utc_date(F.col("timestamp"))).alias("landed"))
        days = [r[0] for r in minutes.select("play_date").distinct().collect()]  # one row per calendar day
        new = firsts.groupBy(*KEY).agg(F.collect_list(F.struct("minute_of_day", "landed")).alias("_new"))
        known = _state(spark, work, days).select(*KEY, F.col("minutes").alias("_known"))
        both = new.join(known, KEY, "full_outer").withColumn("_known", F.coalesce("_known", F.expr("CAST(array() AS ARRAY<INT>)")))
        both = both.withColumn("_new", F.expr("filter(_new, m -> NOT array_contains(_known, m.minute_of_day))"))
        both = both.withColumn("_new", F.coalesce("_new", F.expr("filter(array(struct(0 AS minute_of_day, DATE'1970-01-01' AS landed)), m -> false)")))
        state = both.select(
            *KEY,
            F.concat("_known", F.col("_new.minute_of_day")).alias("minutes"),
            (F.size("_known") + F.size("_new")).cast("bigint").alias("distinct_minutes"),
            F.col("_new.landed").alias("added"),
        )
        # Rebalancing splits busy days into several files and joins the rest.
        state.hint("rebalance", "play_date").write.mode("overwrite").partitionBy("play_date").parquet(f"{work}/daily/run={run}")
    finally:
        assessed.unpersist()
    written = spark.read.schema(STATE_SCHEMA).parquet(f"{work}/daily/run={run}")
    _changes(written).write.mode("overwrite").parquet(f"{work}/log/run={run}")
    offsets = spark.createDataFrame(sorted({**counted, **last}.items()), OFFSETS_SCHEMA)
    offsets.coalesce(1).write.mode("overwrite").parquet(f"{work}/offsets/run={run}")
    return len(last)
