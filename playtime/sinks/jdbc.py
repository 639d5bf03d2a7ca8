"""Delivery of daily rows to a relational table.

Incoming rows are loaded in parallel into a staging table with Spark's JDBC
writer, then applied in one set-based statement run by a single connection, so
the target changes all at once or not at all. A write error fails the job
rather than dropping rows, and repeating the job gives the same target rows
because the statement replaces values instead of adding to them.

The statement is ANSI MERGE; `merge_sql` can be swapped for a dialect's upsert,
such as INSERT ... ON CONFLICT for PostgreSQL.
"""

from pyspark.sql import DataFrame, SparkSession

COUNT_ONLY = "count_only"
FULL_ROW = "full_row"


def merge_sql(target: str, staging: str, mode: str = COUNT_ONLY) -> str:
    """MERGE applying staged rows to the target keyed by (user_id, game_id, play_date)."""
    if mode == COUNT_ONLY:
        update = "distinct_minutes = s.distinct_minutes"
    elif mode == FULL_ROW:
        update = (
            "distinct_minutes = s.distinct_minutes, window_start = s.window_start, "
            "window_end = s.window_end"
        )
    else:
        raise ValueError(f"unknown merge mode {mode!r}")
    return (
        f"MERGE INTO {target} t USING {staging} s "
        "ON t.user_id = s.user_id AND t.game_id = s.game_id AND t.play_date = s.play_date "
        f"WHEN MATCHED THEN UPDATE SET {update} "
        "WHEN NOT MATCHED THEN INSERT (user_id, game_id, play_date, distinct_minutes, window_start, window_end) "
        "VALUES (s.user_id, s.game_id, s.play_date, s.distinct_minutes, s.window_start, s.window_end)"
    )


def upsert_jdbc(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    target: str,
    staging: str,
    properties: dict[str, str],
    mode: str = COUNT_ONLY,
    num_partitions: int = 8,
) -> None:
    """Stage `rows` (one per key) in parallel, then merge them into `target` at once."""
    (
        rows.select("user_id", "game_id", "play_date", "distinct_minutes", "window_start", "window_end")
        .repartition(num_partitions)
        .write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(url, staging, properties=properties)
    )
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_sql(target, staging, mode))
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
