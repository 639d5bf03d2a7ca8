"""Expected-result SQL (DuckDB dialect) stating what the daily count jobs return.

Lateness and block times are computed by brute force here: a single ordered
window over all records, and a join of every record with all earlier records
of the user's day.
"""

from playtime.plans.ingest_sql import CLASSIFIED_RECORDS_SQL

DAILY_DISTINCT_MINUTES_SQL = CLASSIFIED_RECORDS_SQL + "SELECT * FROM ddm"

DAILY_MINUTES_UTC_LABELS_SQL = CLASSIFIED_RECORDS_SQL + """
SELECT user_id, game_id, play_date, distinct_minutes,
       CAST(play_date AS TIMESTAMP) AS window_start, CAST(play_date AS TIMESTAMP) + INTERVAL 1 DAY AS window_end
FROM ddm
"""

DAILY_MINUTE_SETS_SQL = CLASSIFIED_RECORDS_SQL + """
SELECT user_id, game_id, play_date, list_sort(list_distinct(list(minute_of_day))) AS minutes,
       CAST(count(DISTINCT minute_of_day) AS BIGINT) AS distinct_minutes
FROM ewm GROUP BY ALL
"""

DAILY_MINUTES_LOCAL_DAY_SQL = CLASSIFIED_RECORDS_SQL + """
SELECT user_id, game_id, CAST(event_time + INTERVAL 7 HOUR AS DATE) AS local_date,
       CAST(count(DISTINCT minute_of_day) AS BIGINT) AS distinct_minutes,
       CAST(CAST(event_time + INTERVAL 7 HOUR AS DATE) AS TIMESTAMP) - INTERVAL 7 HOUR AS window_start,
       CAST(CAST(event_time + INTERVAL 7 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 17 HOUR AS window_end
FROM ewm GROUP BY ALL
"""

DAILY_MINUTES_RECORD_CLOCK_SQL = CLASSIFIED_RECORDS_SQL + """
SELECT user_id, game_id, play_date, distinct_minutes,
       CAST(play_date AS TIMESTAMP) AS window_start, CAST(play_date AS TIMESTAMP) + INTERVAL 1 DAY AS window_end
FROM rclock
"""

CLOCK_DISAGREEMENT_SQL = CLASSIFIED_RECORDS_SQL + """,
m AS (
    SELECT user_id, game_id, event_time, CAST(timezone('UTC', record_time) AS DATE) AS record_date,
           hour(event_time + INTERVAL 7 HOUR) * 60 + minute(event_time + INTERVAL 7 HOUR) AS minute_of_day
    FROM strict
),
ev AS (SELECT user_id, game_id, CAST(event_time AS DATE) AS play_date,
              count(DISTINCT minute_of_day) AS event_minutes FROM m GROUP BY ALL),
rc AS (SELECT user_id, game_id, record_date AS play_date,
              count(DISTINCT minute_of_day) AS record_minutes FROM m GROUP BY ALL)
SELECT user_id, game_id, play_date, coalesce(event_minutes, 0) AS event_minutes,
       coalesce(record_minutes, 0) AS record_minutes
FROM ev FULL OUTER JOIN rc USING (user_id, game_id, play_date)
WHERE coalesce(event_minutes, 0) <> coalesce(record_minutes, 0)
"""

DAILY_ACTIVE_PLAYERS_SQL = CLASSIFIED_RECORDS_SQL + """
SELECT game_id, play_date, count(*) AS players, CAST(sum(distinct_minutes) AS BIGINT) AS total_minutes,
       max(distinct_minutes) AS max_minutes
FROM ddm GROUP BY ALL
"""

PLAYERS_PER_MINUTE_SQL = CLASSIFIED_RECORDS_SQL + """
SELECT game_id, play_date, minute_of_day, count(DISTINCT user_id) AS players FROM ewm GROUP BY ALL
"""

BLOCK_TIMES_SQL = CLASSIFIED_RECORDS_SQL + """,
times AS (SELECT DISTINCT user_id, play_date, event_time AS t FROM ewm),
games AS (SELECT DISTINCT user_id, play_date, game_id FROM ewm),
counts AS (
    SELECT tm.user_id, tm.play_date, tm.t, e.game_id, count(DISTINCT e.minute_of_day) AS c
    FROM times tm JOIN ewm e
      ON e.user_id = tm.user_id AND e.play_date = tm.play_date AND e.event_time <= tm.t
    GROUP BY ALL
),
totals AS (SELECT user_id, play_date, t, sum(c) AS total FROM counts GROUP BY ALL),
state AS (
    SELECT g.user_id, g.game_id, g.play_date, tt.t,
           coalesce(c.c, 0) >= 60 AS game_hit, tt.total >= 120 AS total_hit
    FROM games g JOIN totals tt ON tt.user_id = g.user_id AND tt.play_date = g.play_date
    LEFT JOIN counts c ON c.user_id = g.user_id AND c.play_date = g.play_date
                      AND c.game_id = g.game_id AND c.t = tt.t
),
first_block AS (
    SELECT user_id, game_id, play_date, min(t) AS blocked_at FROM state
    WHERE game_hit OR total_hit GROUP BY ALL
)
SELECT f.user_id, f.game_id, f.play_date, f.blocked_at,
       CASE WHEN s.game_hit AND s.total_hit THEN 'both' WHEN s.game_hit THEN 'game' ELSE 'total' END AS reason
FROM first_block f JOIN state s
  ON s.user_id = f.user_id AND s.game_id = f.game_id AND s.play_date = f.play_date AND s.t = f.blocked_at
"""

LATE_EVENT_AUDIT_SQL = CLASSIFIED_RECORDS_SQL + """
SELECT "partition", "offset", user_id, game_id, event_time, CAST(event_time AS DATE) AS play_date, watermark
FROM marked WHERE late
"""

LATE_EVENTS_PER_DAY_SQL = CLASSIFIED_RECORDS_SQL + """
SELECT CAST(event_time AS DATE) AS play_date, count(*) FILTER (WHERE late) AS late_records,
       count(DISTINCT user_id) FILTER (WHERE late) AS late_users, count(*) AS good_records
FROM marked GROUP BY ALL HAVING count(*) FILTER (WHERE late) > 0
"""

STREAM_DAILY_FINAL_SQL = CLASSIFIED_RECORDS_SQL + """,
kept AS (
    SELECT user_id, game_id, CAST(event_time AS DATE) AS play_date,
           hour(event_time + INTERVAL 7 HOUR) * 60 + minute(event_time + INTERVAL 7 HOUR) AS minute_of_day
    FROM marked WHERE NOT late
)
SELECT user_id, game_id, play_date, CAST(count(DISTINCT minute_of_day) AS BIGINT) AS distinct_minutes,
       CAST(play_date AS TIMESTAMP) + INTERVAL 7 HOUR AS window_start,
       CAST(play_date AS TIMESTAMP) + INTERVAL 31 HOUR AS window_end
FROM kept
WHERE CAST(play_date + 1 AS TIMESTAMP) <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM lenient)
GROUP BY ALL
"""

STREAM_DAILY_RUNNING_SQL = DAILY_MINUTES_RECORD_CLOCK_SQL

STREAM_MINUTE_STATE_SQL = CLASSIFIED_RECORDS_SQL + """
SELECT user_id, game_id, play_date, minutes, distinct_minutes FROM rclock
"""

PLAYER_RETENTION_SQL = CLASSIFIED_RECORDS_SQL + """,
firsts AS (SELECT user_id, game_id, min(play_date) AS cohort_date FROM ddm GROUP BY ALL),
sizes AS (SELECT game_id, cohort_date, count(*) AS cohort_players FROM firsts GROUP BY ALL)
SELECT game_id, cohort_date, CAST(play_date - cohort_date AS INT) AS days_after, cohort_players,
       count(*) AS returned_players
FROM ddm JOIN firsts USING (user_id, game_id) JOIN sizes USING (game_id, cohort_date) GROUP BY ALL
"""

PLAY_SESSIONS_SQL = CLASSIFIED_RECORDS_SQL + """,
steps AS (
    SELECT user_id, game_id, event_time,
           CASE WHEN event_time <= lag(event_time) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM ewm WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time, starts DESC ROWS UNBOUNDED PRECEDING) AS n
    FROM steps
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(DISTINCT game_id) AS games, count(DISTINCT date_trunc('minute', event_time)) AS active_minutes
FROM numbered GROUP BY user_id, n
"""

LIMIT_IMPACT_SQL = f"""
WITH blocks AS ({BLOCK_TIMES_SQL}),
per_key AS (
    SELECT d.user_id, d.game_id, d.play_date, any_value(b.blocked_at) AS blocked_at,
           count(DISTINCT e.minute_of_day) AS minutes,
           count(DISTINCT e.minute_of_day) FILTER (WHERE e.event_time <= b.blocked_at) AS allowed
    FROM ({DAILY_DISTINCT_MINUTES_SQL}) d
    JOIN ({CLASSIFIED_RECORDS_SQL} SELECT * FROM ewm) e USING (user_id, game_id, play_date)
    LEFT JOIN blocks b USING (user_id, game_id, play_date) GROUP BY ALL
)
SELECT game_id, play_date, count(*) AS players, CAST(sum(minutes) AS BIGINT) AS total_minutes,
       count(blocked_at) AS blocked_players,
       CAST(coalesce(sum(minutes - allowed) FILTER (WHERE blocked_at IS NOT NULL), 0) AS BIGINT) AS minutes_over
FROM per_key GROUP BY ALL
"""

SIMULTANEOUS_PLAY_SQL = CLASSIFIED_RECORDS_SQL + """,
per_minute AS (
    SELECT user_id, play_date, minute_of_day, count(DISTINCT game_id) AS games FROM ewm GROUP BY ALL
)
SELECT user_id, play_date, count(*) FILTER (WHERE games > 1) AS shared_minutes,
       CAST(sum(games) AS BIGINT) AS total_play_time, count(*) AS real_minutes,
       sum(games) >= 120 AND count(*) < 120 AS blocked_by_overlap
FROM per_minute GROUP BY ALL HAVING count(*) FILTER (WHERE games > 1) > 0
"""

GAME_OVERLAP_SQL = CLASSIFIED_RECORDS_SQL + """,
plays AS (SELECT DISTINCT user_id, game_id FROM ewm),
sizes AS (SELECT game_id, count(*) AS n FROM plays GROUP BY ALL)
SELECT a.game_id AS game_a, b.game_id AS game_b, any_value(sa.n) AS players_a, any_value(sb.n) AS players_b,
       count(*) AS shared_players, count(*) / (any_value(sa.n) + any_value(sb.n) - count(*)) AS overlap
FROM plays a JOIN plays b ON a.user_id = b.user_id AND a.game_id < b.game_id
JOIN sizes sa ON sa.game_id = a.game_id JOIN sizes sb ON sb.game_id = b.game_id
GROUP BY a.game_id, b.game_id
"""

DAILY_REFRESH_SQL = CLASSIFIED_RECORDS_SQL + """,
firsts AS (
    SELECT user_id, game_id, play_date, minute_of_day, min(CAST(timezone('UTC', record_time) AS DATE)) AS landing_date
    FROM ewm JOIN lenient USING ("partition", "offset", user_id, game_id, event_time) GROUP BY ALL
),
added AS (SELECT landing_date, user_id, game_id, play_date, count(*) AS n FROM firsts GROUP BY ALL),
counts AS (
    SELECT *, sum(n) OVER (PARTITION BY user_id, game_id, play_date ORDER BY landing_date) AS total FROM added
)
SELECT landing_date, user_id, game_id, play_date, CAST(nullif(total - n, 0) AS BIGINT) AS previous_minutes,
       CAST(total AS BIGINT) AS distinct_minutes
FROM counts
"""
