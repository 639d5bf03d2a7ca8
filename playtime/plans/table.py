"""Jobs over the stored daily table and the changelog of running counts."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtime import settings
from playtime.operators import replay
from playtime.operators import table as ops
from playtime.sinks import daily_table
from playtime.session import materialize, new_folder
from playtime.sources import read_daily, read_updates, table_path


def stored_daily(spark: SparkSession, tables: str, date_from=None, date_to=None) -> DataFrame:
    return read_daily(spark, table_path(tables, settings.DAILY_TABLE), date_from, date_to)


def updates(spark: SparkSession, tables: str) -> DataFrame:
    return read_updates(spark, table_path(tables, settings.UPDATES_TABLE))


def daily_table_clean(spark: SparkSession, tables: str) -> DataFrame:
    """The stored table resolved to one valid row per key."""
    return ops.clean_daily(stored_daily(spark, tables))


def daily_table_scan(
    spark: SparkSession, tables: str, date_from: dt.date | None = None, date_to: dt.date | None = None
) -> DataFrame:
    """Stored rows of an inclusive date range, exactly as stored (all rows when no range)."""
    return stored_daily(spark, tables, date_from, date_to)


def constraint_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Keys breaking NOT NULL or the primary key."""
    return ops.constraint_violations(stored_daily(spark, tables))


def daily_value_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Stored rows with impossible values."""
    return ops.value_checks(stored_daily(spark, tables))


def latest_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Newest changelog row per key."""
    return ops.latest_updates(updates(spark, tables))


def count_regressions(spark: SparkSession, tables: str) -> DataFrame:
    """Changelog updates lower than the key's previous update."""
    return ops.count_regressions(updates(spark, tables))


def merge_lowered_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stored keys whose count a merge of the changelog would lower."""
    return ops.lowered_counts(daily_table_clean(spark, tables), latest_updates(spark, tables))


def _merged_table(spark: SparkSession, tables: str, mode: str) -> DataFrame:
    """Load the stored table into a date-partitioned table, merge the newest
    changelog row per key into it (staged, touched dates only) and read it back."""
    work = new_folder(spark, "upsert")
    path = f"{work}/daily"
    load_clean_table(spark, stored_daily(spark, tables), path, f"{work}/violations")
    daily_table.merge_into(spark, path, latest_updates(spark, tables), mode)
    return daily_table.read_daily_table(spark, path)


def upsert_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """Changelog merged into the stored table, count only (stored bounds stay)."""
    return _merged_table(spark, tables, ops.COUNT_ONLY)


def upsert_full_row(spark: SparkSession, tables: str) -> DataFrame:
    """Changelog merged into the stored table, every non-key column replaced."""
    return _merged_table(spark, tables, ops.FULL_ROW)


def load_clean_table(spark: SparkSession, stored: DataFrame, path: str, violations_path: str) -> None:
    """Start a date-partitioned table at `path` from a stored copy: rows that break
    NOT NULL or the key are reported to `violations_path` and left out, and each
    key's best row is kept."""
    ops.constraint_violations(stored).write.mode("errorifexists").parquet(violations_path)
    daily_table.write_daily(ops.clean_daily(stored), path)


def apply_changelog(spark: SparkSession, path: str, changelog: DataFrame) -> None:
    """Apply a changelog to the table at `path`: newest count per key wins, stored
    window bounds stay, only dates with updates are rewritten."""
    daily_table.merge_into(spark, path, ops.latest_updates(changelog), ops.COUNT_ONLY)


def changelog_merge_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load the stored table into a date-partitioned table, apply the changelog,
    and return the table as it stands after the merge."""
    path = new_folder(spark, "daily")
    load_clean_table(spark, stored_daily(spark, tables), path, new_folder(spark, "violations"))
    apply_changelog(spark, path, updates(spark, tables))
    return daily_table.read_daily_table(spark, path)


def stored_vs_recomputed(spark: SparkSession, tables: str) -> DataFrame:
    """Keys whose stored and recounted minutes differ, on dates both cover."""
    from playtime.plans.daily import daily_distinct_minutes

    stored = daily_table_clean(spark, tables)
    recomputed = materialize(daily_distinct_minutes(spark, tables))
    # One row per calendar date at most, so broadcasting the common dates is bounded.
    common = stored.select("play_date").distinct().join(
        recomputed.select("play_date").distinct(), "play_date"
    )

    def on_common(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(common), "play_date", "left_semi")

    return ops.compare_counts(
        on_common(stored), on_common(recomputed), "stored_minutes", "recomputed_minutes"
    )


def daily_table_write(spark: SparkSession, tables: str) -> DataFrame:
    """Write the flagship daily counts as a date-partitioned table and read it back."""
    from playtime.plans.daily import daily_distinct_minutes

    path = new_folder(spark, "daily")
    daily_table.write_daily(daily_distinct_minutes(spark, tables), path)
    return daily_table.read_daily_table(spark, path)


def run_backfill(spark: SparkSession, topic_path: str, path: str, quarantine_path: str) -> None:
    """Recompute daily counts from a landed topic and merge them as whole rows into
    the table at `path`; records rejected by lenient decoding go to `quarantine_path`
    with their reason. Only recomputed dates are rewritten, after staging."""
    from playtime.operators import daily, decode
    from playtime.sources import read_messages

    topic = read_messages(spark, topic_path)
    decode.quarantine(topic, (decode.LENIENT,)).write.mode("errorifexists").parquet(quarantine_path)
    counts = daily.daily_distinct_minutes(decode.good_events(topic, decode.LENIENT))
    daily_table.merge_into(spark, path, counts, ops.FULL_ROW)


def daily_backfill_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load the stored table into a date-partitioned table, backfill it from the
    whole landed topic, and return the table after the merge."""
    work = new_folder(spark, "backfill")
    path = f"{work}/daily"
    load_clean_table(spark, stored_daily(spark, tables), path, f"{work}/violations")
    run_backfill(spark, table_path(tables, settings.MESSAGES_TABLE), path, f"{work}/quarantine")
    return daily_table.read_daily_table(spark, path)


def changelog_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Load the stored table, replay the changelog with one commit per batch in batch
    order, and return the table after the last applied batch."""
    work = new_folder(spark, "replay")
    path = f"{work}/daily"
    load_clean_table(spark, stored_daily(spark, tables), path, f"{work}/violations")
    replay.replay_changelog(spark, updates(spark, tables), work)
    return replay.read_replayed(spark, daily_table.read_daily_table(spark, path), work)


def lookup_game(spark: SparkSession, tables: str, game_id: str = "game1") -> DataFrame:
    """Who played one game, on which days and for how long, found in a stored table by the
    game's id alone: row groups whose bloom filter lacks the id are skipped."""
    work = new_folder(spark, "lookup")
    load_clean_table(spark, stored_daily(spark, tables), f"{work}/daily", f"{work}/violations")
    stored = daily_table.read_daily_table(spark, f"{work}/daily")
    return stored.where(F.col("game_id") == game_id).select("user_id", "game_id", "play_date", "distinct_minutes")
