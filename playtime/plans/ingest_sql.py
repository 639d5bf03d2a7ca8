"""Expected-result SQL (DuckDB dialect) stating what the topic jobs return.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare them with the Spark jobs. They are written plainly,
with no regard for scale.
"""

# Decodes every distinct record in both modes. Columns: partition, offset,
# record_time, value, user_id, role_id, game_id, raw_time, event_time,
# lenient_reason, strict_reason (NULL when good).
CLASSIFIED_RECORDS_SQL = r"""
WITH rec AS (
    SELECT DISTINCT "partition", "offset", "timestamp" AS record_time, value FROM game_messages
),
p AS (
    SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                    AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM rec
),
f AS (
    SELECT *,
        CASE WHEN coalesce(json_type(j, '$.user_id'), 'NULL') = 'NULL' THEN NULL
             ELSE json_extract_string(j, '$.user_id') END AS user_id,
        CASE WHEN coalesce(json_type(j, '$.role_id'), 'NULL') = 'NULL' THEN NULL
             ELSE json_extract_string(j, '$.role_id') END AS role_id,
        CASE WHEN coalesce(json_type(j, '$.game_id'), 'NULL') = 'NULL' THEN NULL
             ELSE json_extract_string(j, '$.game_id') END AS game_id,
        CASE WHEN json_type(j, '$.event_time') = 'VARCHAR'
             THEN json_extract_string(j, '$.event_time') END AS raw_time,
        list_bool_or(list_transform(json_keys(j),
            lambda k: json_type(j, '$."' || k || '"') IN ('OBJECT', 'ARRAY'))) AS nested,
        len(list_filter(json_keys(j),
            lambda k: k NOT IN ('user_id', 'role_id', 'game_id', 'event_time'))) > 0 AS unknown
    FROM p
),
t AS (
    SELECT *,
        CASE WHEN regexp_full_match(raw_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
                  AND substr(raw_time, 12, 2) <= '23'
             THEN try_cast(raw_time AS TIMESTAMP) END AS event_time
    FROM f
),
classified AS (
    SELECT "partition", "offset", record_time, value, user_id, role_id, game_id, raw_time, event_time,
        CASE WHEN j IS NULL THEN 'malformed'
             WHEN coalesce(user_id, '') = '' OR coalesce(game_id, '') = '' THEN 'missing_id'
             WHEN event_time IS NULL THEN 'bad_time' END AS lenient_reason,
        CASE WHEN j IS NULL OR nested THEN 'malformed'
             WHEN unknown THEN 'unknown_field'
             WHEN coalesce(user_id, '') = '' OR coalesce(game_id, '') = '' THEN 'missing_id'
             WHEN event_time IS NULL THEN 'bad_time' END AS strict_reason
    FROM t
),
lenient AS (
    SELECT "partition", "offset", record_time, user_id, role_id, game_id, event_time
    FROM classified WHERE lenient_reason IS NULL
),
strict AS (
    SELECT "partition", "offset", record_time, user_id, role_id, game_id, event_time
    FROM classified WHERE strict_reason IS NULL
),
ewm AS (
    SELECT "partition", "offset", user_id, game_id, event_time,
           CAST(event_time AS DATE) AS play_date,
           CAST(hour(event_time + INTERVAL 7 HOUR) * 60 + minute(event_time + INTERVAL 7 HOUR) AS INTEGER)
               AS minute_of_day
    FROM lenient
),
ddm AS (
    SELECT user_id, game_id, play_date, CAST(count(DISTINCT minute_of_day) AS BIGINT) AS distinct_minutes,
           CAST(play_date AS TIMESTAMP) + INTERVAL 7 HOUR AS window_start,
           CAST(play_date AS TIMESTAMP) + INTERVAL 31 HOUR AS window_end
    FROM ewm GROUP BY user_id, game_id, play_date
),
rclock AS (
    SELECT user_id, game_id, CAST(timezone('UTC', record_time) AS DATE) AS play_date,
           CAST(count(DISTINCT hour(event_time + INTERVAL 7 HOUR) * 60 + minute(event_time + INTERVAL 7 HOUR))
                AS BIGINT) AS distinct_minutes,
           list_sort(list_distinct(list(CAST(hour(event_time + INTERVAL 7 HOUR) * 60
                + minute(event_time + INTERVAL 7 HOUR) AS INTEGER)))) AS minutes
    FROM classified WHERE strict_reason IS NULL OR strict_reason = 'bad_time'
    GROUP BY user_id, game_id, CAST(timezone('UTC', record_time) AS DATE)
),
arrival AS (
    SELECT *, max(event_time) OVER (ORDER BY record_time, "partition", "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 5 SECOND AS watermark
    FROM lenient
),
marked AS (
    SELECT *, coalesce(watermark >= CAST(CAST(event_time AS DATE) + 1 AS TIMESTAMP), false) AS late
    FROM arrival
)
"""

MESSAGE_SCAN_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM game_messages
"""

DECODE_LENIENT_SQL = CLASSIFIED_RECORDS_SQL + "SELECT * FROM lenient"

DECODE_STRICT_SQL = CLASSIFIED_RECORDS_SQL + "SELECT * FROM strict"

QUARANTINE_EVENTS_SQL = CLASSIFIED_RECORDS_SQL + """
SELECT "partition", "offset", 'lenient' AS mode, lenient_reason AS reason, value
FROM classified WHERE lenient_reason IS NOT NULL
UNION ALL
SELECT "partition", "offset", 'strict' AS mode, strict_reason AS reason, value
FROM classified WHERE strict_reason IS NOT NULL
"""

QUARANTINE_SUMMARY_SQL = CLASSIFIED_RECORDS_SQL + """
SELECT mode, reason, record_date, count(*) AS records FROM (
    SELECT 'lenient' AS mode, lenient_reason AS reason, CAST(timezone('UTC', record_time) AS DATE) AS record_date
    FROM classified WHERE lenient_reason IS NOT NULL
    UNION ALL
    SELECT 'strict', strict_reason, CAST(timezone('UTC', record_time) AS DATE)
    FROM classified WHERE strict_reason IS NOT NULL
) GROUP BY ALL
"""

EVENT_TIME_PARSE_SQL = CLASSIFIED_RECORDS_SQL + """
SELECT "partition", "offset", raw_time, event_time FROM classified WHERE raw_time IS NOT NULL
"""

EVENTS_WITH_MINUTES_SQL = CLASSIFIED_RECORDS_SQL + "SELECT * FROM ewm"

DUPLICATE_MESSAGES_SQL = """
WITH rec AS (
    SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM game_messages WHERE value IS NOT NULL
)
SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
       count(*) AS copies, max("timestamp") AS last_time
FROM rec GROUP BY key, value HAVING count(*) >= 2
"""

COMPOSITE_KEY_REPORT_SQL = CLASSIFIED_RECORDS_SQL + """
SELECT user_id, game_id,
       string_split(user_id || '-' || game_id, '-')[1] AS split_user,
       string_split(user_id || '-' || game_id, '-')[2] AS split_game,
       count(*) AS events
FROM lenient WHERE contains(user_id, '-') OR contains(game_id, '-')
GROUP BY user_id, game_id
"""

EVENT_REPUBLISH_SQL = CLASSIFIED_RECORDS_SQL + """
SELECT "partition" AS src_partition, "offset" AS src_offset, user_id AS key,
       json_object('user_id', user_id, 'role_id', role_id, 'game_id', game_id,
                   'event_time', CASE WHEN microsecond(event_time) % 1000000 = 0
                                      THEN strftime(event_time, '%Y-%m-%dT%H:%M:%S')
                                      ELSE strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f') END)::VARCHAR AS value
FROM lenient
"""

EVENT_ARCHIVE_SQL = CLASSIFIED_RECORDS_SQL + """,
keyed AS (
    SELECT l.*, m.key, m.value
    FROM lenient l JOIN (SELECT DISTINCT "partition", "offset", key, value FROM game_messages) m
      USING ("partition", "offset")
)
SELECT "partition", "offset", record_time, user_id, role_id, game_id, event_time, CAST(event_time AS DATE) AS play_date
FROM keyed
QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY record_time, "partition", "offset") = 1
"""

PAYLOAD_FIELD_PROFILE_SQL = CLASSIFIED_RECORDS_SQL + """,
fields AS (SELECT record_time, j, unnest(json_keys(j)) AS field FROM p WHERE j IS NOT NULL),
typed AS (SELECT record_time, field, json_type(j, '$."' || field || '"') AS t FROM fields)
SELECT CAST(timezone('UTC', record_time) AS DATE) AS record_date, field,
       CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
              WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS records, min(record_time) AS first_time
FROM typed GROUP BY ALL
"""

LANDING_AUDIT_SQL = """
WITH rec AS (
    SELECT topic, "partition", "offset", "timestamp", count(*) AS landed FROM game_messages GROUP BY ALL
),
seen AS (
    SELECT *, lag("offset") OVER w AS before, lag("timestamp") OVER w AS before_time
    FROM rec WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", CAST(timezone('UTC', "timestamp") AS DATE) AS record_date,
       CAST(sum(landed) AS BIGINT) AS landed_rows, count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, CAST(coalesce(sum("offset" - before - 1), 0) AS BIGINT) AS missing_offsets,
       count(*) FILTER (WHERE "timestamp" < before_time) AS out_of_order
FROM seen GROUP BY ALL
"""
