"""Expected-result SQL (DuckDB dialect) stating what the request and export jobs return."""

from playtime.plans.ingest_sql import CLASSIFIED_RECORDS_SQL
from playtime.plans.table_sql import RESOLVED_TABLES_SQL

_REQUESTS_SQL = RESOLVED_TABLES_SQL + """,
ureq AS (SELECT DISTINCT request_id, user_id, game_id, as_of FROM usage_requests),
chk AS (SELECT DISTINCT request_id, user_id, game_id, as_of FROM play_checks),
totals AS (SELECT user_id, play_date, CAST(sum(distinct_minutes) AS BIGINT) AS total_play_time, count(*) AS games
           FROM clean GROUP BY ALL)
"""

LOOKUP_USER_GAME_SQL = _REQUESTS_SQL + """
SELECT r.request_id, r.user_id, r.game_id, r.as_of, c.distinct_minutes
FROM ureq r JOIN clean c ON c.user_id = r.user_id AND c.game_id = r.game_id AND c.play_date = r.as_of
WHERE r.game_id IS NOT NULL AND r.game_id <> ''
"""

LOOKUP_USER_DAY_SQL = _REQUESTS_SQL + """
SELECT r.request_id, c.user_id, c.game_id, c.distinct_minutes
FROM ureq r JOIN clean c ON c.user_id = r.user_id AND c.play_date = r.as_of
"""

USAGE_LOOKUP_JOB_SQL = _REQUESTS_SQL + """,
hits AS (
    SELECT r.request_id, c.user_id, c.game_id, c.distinct_minutes
    FROM ureq r JOIN clean c ON c.user_id = r.user_id AND c.game_id = r.game_id AND c.play_date = r.as_of
    WHERE r.game_id IS NOT NULL AND r.game_id <> ''
)
SELECT request_id, user_id, game_id, distinct_minutes, 'game' AS match FROM hits
UNION ALL
SELECT r.request_id, c.user_id, c.game_id, c.distinct_minutes,
       CASE WHEN r.game_id IS NULL OR r.game_id = '' THEN 'all' ELSE 'fallback' END
FROM ureq r JOIN clean c ON c.user_id = r.user_id AND c.play_date = r.as_of
WHERE r.request_id NOT IN (SELECT request_id FROM hits)
"""

GAME_MINUTES_OR_ZERO_SQL = _REQUESTS_SQL + """
SELECT r.request_id, r.user_id, r.game_id, r.as_of,
       CAST(CASE WHEN r.game_id = '' THEN 0 ELSE coalesce(c.distinct_minutes, 0) END AS BIGINT) AS current_game_time
FROM chk r LEFT JOIN clean c ON c.user_id = r.user_id AND c.game_id = r.game_id AND c.play_date = r.as_of
"""

RESTRICTION_CHECK_JOB_SQL = _REQUESTS_SQL + """
SELECT request_id, user_id, game_id, as_of,
       current_game_time < 60 AND total_play_time < 120 AS can_play, current_game_time, total_play_time
FROM (
    SELECT r.request_id, r.user_id, r.game_id, r.as_of,
           CAST(CASE WHEN r.game_id = '' THEN 0 ELSE coalesce(c.distinct_minutes, 0) END AS BIGINT)
               AS current_game_time,
           CAST(coalesce(t.total_play_time, 0) AS BIGINT) AS total_play_time
    FROM chk r
    LEFT JOIN clean c ON c.user_id = r.user_id AND c.game_id = r.game_id AND c.play_date = r.as_of
    LEFT JOIN totals t ON t.user_id = r.user_id AND t.play_date = r.as_of
)
"""

RESTRICTION_STREAM_JOB_SQL = RESTRICTION_CHECK_JOB_SQL

USER_DAILY_TOTAL_SQL = _REQUESTS_SQL + "SELECT * FROM totals"

CAN_PLAY_ALL_KEYS_SQL = _REQUESTS_SQL + """
SELECT c.user_id, c.game_id, c.play_date, c.distinct_minutes AS current_game_time, t.total_play_time,
       c.distinct_minutes < 60 AND t.total_play_time < 120 AS can_play
FROM clean c JOIN totals t USING (user_id, play_date)
"""

LIMIT_BREACHES_SQL = _REQUESTS_SQL + """
SELECT user_id, play_date, CAST(sum(distinct_minutes) AS BIGINT) AS total_play_time,
       count(*) FILTER (WHERE distinct_minutes >= 60) AS games_at_limit,
       sum(distinct_minutes) >= 120 AS total_reached
FROM clean GROUP BY ALL
HAVING sum(distinct_minutes) >= 120 OR count(*) FILTER (WHERE distinct_minutes >= 60) > 0
"""

USER_PERIOD_TOTALS_SQL = _REQUESTS_SQL + """
SELECT user_id, count(*) AS days, CAST(sum(total_play_time) AS BIGINT) AS total_minutes,
       count(*) FILTER (WHERE total_play_time >= 120) AS days_over_total, max(total_play_time) AS max_day_total
FROM totals GROUP BY ALL
"""

_COUNTER = """'game_time:' || user_id || ':' || game_id || ':' || strftime(play_date, '%Y-%m-%d')"""
_DOCUMENT = """'user_game_time:' || user_id || ':' || game_id || ':' || strftime(play_date, '%Y-%m-%d')"""
_DOC_VALUE = "json_object('user_id', user_id, 'game_id', game_id, 'distinct_minutes', distinct_minutes)::VARCHAR"

KV_COUNTER_EXPORT_SQL = RESOLVED_TABLES_SQL + f"""
SELECT {_COUNTER} AS key, CAST(distinct_minutes AS VARCHAR) AS value, 86400 AS ttl_seconds FROM clean
"""

KV_DOCUMENT_EXPORT_SQL = RESOLVED_TABLES_SQL + f"""
SELECT {_DOCUMENT} AS key, {_DOC_VALUE} AS value, 86400 AS ttl_seconds FROM clean
"""

KV_REFRESH_AFTER_UPSERT_SQL = RESOLVED_TABLES_SQL + f"""
SELECT {_COUNTER} AS key, CAST(u.distinct_minutes AS VARCHAR) AS value, 86400 AS ttl_seconds
FROM upsert_count u LEFT JOIN clean c USING (user_id, game_id, play_date)
WHERE c.distinct_minutes IS NULL OR c.distinct_minutes <> u.distinct_minutes
"""

CACHE_EXPORT_JOB_SQL = RESOLVED_TABLES_SQL + f"""
SELECT 'counter' AS family, {_COUNTER} AS key, CAST(distinct_minutes AS VARCHAR) AS value, 86400 AS ttl_seconds
FROM clean
UNION ALL
SELECT 'document', {_DOCUMENT}, {_DOC_VALUE}, 86400 FROM clean
"""

LIVE_RESTRICTION_SQL = CLASSIFIED_RECORDS_SQL + """,
counted AS (
    SELECT user_id, game_id, record_time, CAST(timezone('UTC', record_time) AS DATE) AS play_date,
           hour(event_time + INTERVAL 7 HOUR) * 60 + minute(event_time + INTERVAL 7 HOUR) AS minute_of_day
    FROM classified WHERE strict_reason IS NULL
),
firsts AS (
    SELECT user_id, game_id, play_date, minute_of_day, min(record_time) AS first_time FROM counted GROUP BY ALL
),
checks AS (SELECT DISTINCT * FROM play_checks),
answers AS (
    SELECT c.request_id, c.user_id, c.game_id, c.as_of, c.requested_at,
           count(f.first_time) FILTER (WHERE f.game_id = c.game_id) AS current_game_time,
           count(f.first_time) AS total_play_time
    FROM checks c LEFT JOIN firsts f
      ON f.user_id = c.user_id AND f.play_date = c.as_of AND f.first_time <= c.requested_at
    GROUP BY ALL
)
SELECT request_id, user_id, game_id, as_of, requested_at,
       current_game_time < 60 AND total_play_time < 120 AS can_play, current_game_time, total_play_time
FROM answers
"""

REFUSED_PLAY_SQL = f"""
WITH refused AS (SELECT * FROM ({LIVE_RESTRICTION_SQL}) WHERE NOT can_play)
SELECT r.request_id, r.user_id, r.game_id, r.as_of, r.requested_at,
       count(DISTINCT e.minute_of_day) AS minutes_after, max(e.event_time) AS last_played
FROM refused r LEFT JOIN ({CLASSIFIED_RECORDS_SQL} SELECT * FROM ewm) e
  ON e.user_id = r.user_id AND e.game_id = r.game_id AND e.play_date = r.as_of
 AND e.event_time > timezone('UTC', r.requested_at)
GROUP BY ALL
"""
