"""Expected-result SQL (DuckDB dialect) stating what the daily-table jobs return."""

from playtime.plans.ingest_sql import CLASSIFIED_RECORDS_SQL

# The stored table resolved to one valid row per key, and the changelog reduced
# to the newest row per key.
RESOLVED_TABLES_SQL = """
WITH clean AS (
    SELECT user_id, game_id, play_date, distinct_minutes, window_start, window_end FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, game_id, play_date
                                     ORDER BY distinct_minutes DESC, window_start, window_end) AS rn
        FROM daily_game_time
        WHERE user_id IS NOT NULL AND game_id IS NOT NULL AND play_date IS NOT NULL
          AND distinct_minutes IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
          AND distinct_minutes BETWEEN 0 AND 1440
    ) WHERE rn = 1
),
latest AS (
    SELECT batch_id, user_id, game_id, play_date, distinct_minutes, window_start, window_end, emitted_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, game_id, play_date ORDER BY batch_id DESC) AS rn
        FROM minute_updates
    ) WHERE rn = 1
),
upsert_count AS (
    SELECT user_id, game_id, play_date,
           coalesce(l.distinct_minutes, c.distinct_minutes) AS distinct_minutes,
           coalesce(c.window_start, l.window_start) AS window_start,
           coalesce(c.window_end, l.window_end) AS window_end
    FROM clean c FULL OUTER JOIN latest l USING (user_id, game_id, play_date)
),
upsert_full AS (
    SELECT user_id, game_id, play_date, distinct_minutes, window_start, window_end FROM latest
    UNION ALL
    SELECT * FROM clean c WHERE NOT EXISTS (
        SELECT 1 FROM latest l WHERE l.user_id = c.user_id AND l.game_id = c.game_id AND l.play_date = c.play_date)
)
"""

DAILY_TABLE_CLEAN_SQL = RESOLVED_TABLES_SQL + "SELECT * FROM clean"

DAILY_TABLE_SCAN_SQL = "SELECT * FROM daily_game_time"

CONSTRAINT_VIOLATIONS_SQL = """
SELECT user_id, game_id, play_date, 'not_null' AS kind, count(*) AS rows FROM daily_game_time
WHERE user_id IS NULL OR game_id IS NULL OR play_date IS NULL OR distinct_minutes IS NULL
   OR window_start IS NULL OR window_end IS NULL
GROUP BY ALL
UNION ALL
SELECT user_id, game_id, play_date, 'duplicate_key', count(*) FROM daily_game_time
GROUP BY ALL HAVING count(*) > 1
"""

DAILY_VALUE_CHECKS_SQL = """
SELECT * FROM (
    SELECT *, CASE
        WHEN distinct_minutes IS NOT NULL AND (distinct_minutes < 0 OR distinct_minutes > 1440) THEN 'minutes_range'
        WHEN window_start IS NOT NULL AND window_end IS NOT NULL
             AND window_end <> window_start + INTERVAL 1 DAY THEN 'window_length'
        WHEN window_start IS NOT NULL AND play_date IS NOT NULL
             AND window_start <> CAST(play_date AS TIMESTAMP)
             AND window_start <> CAST(play_date AS TIMESTAMP) + INTERVAL 7 HOUR THEN 'window_date'
    END AS problem FROM daily_game_time
) WHERE problem IS NOT NULL
"""

LATEST_UPDATES_SQL = RESOLVED_TABLES_SQL + "SELECT * FROM latest"

COUNT_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM minute_updates),
l AS (
    SELECT *, lag(distinct_minutes) OVER (PARTITION BY user_id, game_id, play_date ORDER BY batch_id) AS prev
    FROM d
)
SELECT user_id, game_id, play_date, batch_id, prev AS previous_minutes, distinct_minutes
FROM l WHERE distinct_minutes < prev
"""

MERGE_LOWERED_COUNTS_SQL = RESOLVED_TABLES_SQL + """
SELECT user_id, game_id, play_date, c.distinct_minutes AS stored_minutes, l.distinct_minutes AS incoming_minutes
FROM clean c JOIN latest l USING (user_id, game_id, play_date)
WHERE l.distinct_minutes < c.distinct_minutes
"""

UPSERT_MINUTES_SQL = RESOLVED_TABLES_SQL + "SELECT * FROM upsert_count"

UPSERT_FULL_ROW_SQL = RESOLVED_TABLES_SQL + "SELECT * FROM upsert_full"

CHANGELOG_MERGE_JOB_SQL = UPSERT_MINUTES_SQL

# Replaying batches in order with replace semantics leaves each key at its newest update.
CHANGELOG_REPLAY_SQL = UPSERT_MINUTES_SQL

# Recomputed daily counts next to the resolved stored table.
_RECOUNT_AND_CLEAN_SQL = CLASSIFIED_RECORDS_SQL + "," + RESOLVED_TABLES_SQL.strip()[len("WITH"):]

STORED_VS_RECOMPUTED_SQL = _RECOUNT_AND_CLEAN_SQL + """,
dates AS (SELECT DISTINCT play_date FROM clean INTERSECT SELECT DISTINCT play_date FROM ddm),
s AS (SELECT user_id, game_id, play_date, distinct_minutes AS stored_minutes FROM clean
      WHERE play_date IN (SELECT play_date FROM dates)),
r AS (SELECT user_id, game_id, play_date, distinct_minutes AS recomputed_minutes FROM ddm
      WHERE play_date IN (SELECT play_date FROM dates))
SELECT user_id, game_id, play_date, stored_minutes, recomputed_minutes
FROM s FULL OUTER JOIN r USING (user_id, game_id, play_date)
WHERE stored_minutes IS DISTINCT FROM recomputed_minutes
"""

DAILY_TABLE_WRITE_SQL = CLASSIFIED_RECORDS_SQL + "SELECT * FROM ddm"

DAILY_BACKFILL_JOB_SQL = _RECOUNT_AND_CLEAN_SQL + """
SELECT * FROM ddm
UNION ALL
SELECT * FROM clean c WHERE NOT EXISTS (
    SELECT 1 FROM ddm d WHERE d.user_id = c.user_id AND d.game_id = c.game_id AND d.play_date = c.play_date)
"""

RECORD_CLOCK_DAILY_JOB_SQL = _RECOUNT_AND_CLEAN_SQL + """
SELECT user_id, game_id, play_date,
       coalesce(r.distinct_minutes, c.distinct_minutes) AS distinct_minutes,
       coalesce(c.window_start, CAST(play_date AS TIMESTAMP)) AS window_start,
       coalesce(c.window_end, CAST(play_date AS TIMESTAMP) + INTERVAL 1 DAY) AS window_end
FROM clean c FULL OUTER JOIN rclock r USING (user_id, game_id, play_date)
"""

EVENT_CLOCK_DAILY_JOB_SQL = _RECOUNT_AND_CLEAN_SQL + """,
final AS (
    SELECT user_id, game_id, CAST(event_time AS DATE) AS play_date,
           CAST(count(DISTINCT hour(event_time + INTERVAL 7 HOUR) * 60 + minute(event_time + INTERVAL 7 HOUR))
                AS BIGINT) AS distinct_minutes,
           CAST(CAST(event_time AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS window_start,
           CAST(CAST(event_time AS DATE) AS TIMESTAMP) + INTERVAL 31 HOUR AS window_end
    FROM marked WHERE NOT late
      AND CAST(CAST(event_time AS DATE) + 1 AS TIMESTAMP) <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM lenient)
    GROUP BY ALL
)
SELECT * FROM final
UNION ALL
SELECT * FROM clean c WHERE NOT EXISTS (
    SELECT 1 FROM final d WHERE d.user_id = c.user_id AND d.game_id = c.game_id AND d.play_date = c.play_date)
"""

LOOKUP_GAME_SQL = RESOLVED_TABLES_SQL + """
SELECT user_id, game_id, play_date, distinct_minutes FROM clean WHERE game_id = 'game1'
"""
