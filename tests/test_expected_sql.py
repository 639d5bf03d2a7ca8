"""Every deterministic job against expected-result SQL run by DuckDB on the same tables."""

import pytest

from playtime.plans import (
    daily,
    daily_sql,
    exports,
    ingest,
    ingest_sql,
    requests,
    requests_sql,
    streams,
    table,
    table_sql,
)
from tests.conftest import duck_rows, rows_of, tables

CASES = {
    "message_scan": (ingest.message_scan, ingest_sql.MESSAGE_SCAN_SQL),
    "decode_lenient": (ingest.decode_lenient, ingest_sql.DECODE_LENIENT_SQL),
    "decode_strict": (ingest.decode_strict, ingest_sql.DECODE_STRICT_SQL),
    "quarantine_events": (ingest.quarantine_events, ingest_sql.QUARANTINE_EVENTS_SQL),
    "quarantine_summary": (ingest.quarantine_summary, ingest_sql.QUARANTINE_SUMMARY_SQL),
    "event_time_parse": (ingest.event_time_parse, ingest_sql.EVENT_TIME_PARSE_SQL),
    "events_with_minutes": (ingest.events_with_minutes, ingest_sql.EVENTS_WITH_MINUTES_SQL),
    "duplicate_messages": (ingest.duplicate_messages, ingest_sql.DUPLICATE_MESSAGES_SQL),
    "composite_key_report": (ingest.composite_key_report, ingest_sql.COMPOSITE_KEY_REPORT_SQL),
    "event_republish": (ingest.event_republish, ingest_sql.EVENT_REPUBLISH_SQL),
    "daily_distinct_minutes": (daily.daily_distinct_minutes, daily_sql.DAILY_DISTINCT_MINUTES_SQL),
    "daily_minutes_utc_labels": (daily.daily_minutes_utc_labels, daily_sql.DAILY_MINUTES_UTC_LABELS_SQL),
    "daily_minute_sets": (daily.daily_minute_sets, daily_sql.DAILY_MINUTE_SETS_SQL),
    "daily_minutes_local_day": (daily.daily_minutes_local_day, daily_sql.DAILY_MINUTES_LOCAL_DAY_SQL),
    "daily_minutes_record_clock": (daily.daily_minutes_record_clock, daily_sql.DAILY_MINUTES_RECORD_CLOCK_SQL),
    "clock_disagreement": (daily.clock_disagreement, daily_sql.CLOCK_DISAGREEMENT_SQL),
    "daily_active_players": (daily.daily_active_players, daily_sql.DAILY_ACTIVE_PLAYERS_SQL),
    "players_per_minute": (daily.players_per_minute, daily_sql.PLAYERS_PER_MINUTE_SQL),
    "block_times": (daily.block_times, daily_sql.BLOCK_TIMES_SQL),
    "player_retention": (daily.player_retention, daily_sql.PLAYER_RETENTION_SQL),
    "play_sessions": (daily.play_sessions, daily_sql.PLAY_SESSIONS_SQL),
    "limit_impact": (daily.limit_impact, daily_sql.LIMIT_IMPACT_SQL),
    "late_event_audit": (daily.late_event_audit, daily_sql.LATE_EVENT_AUDIT_SQL),
    "late_events_per_day": (daily.late_events_per_day, daily_sql.LATE_EVENTS_PER_DAY_SQL),
    "stream_daily_final": (streams.stream_daily_final, daily_sql.STREAM_DAILY_FINAL_SQL),
    "stream_daily_running": (streams.stream_daily_running, daily_sql.STREAM_DAILY_RUNNING_SQL),
    "stream_minute_state": (streams.stream_minute_state, daily_sql.STREAM_MINUTE_STATE_SQL),
    "daily_table_clean": (table.daily_table_clean, table_sql.DAILY_TABLE_CLEAN_SQL),
    "daily_table_scan": (table.daily_table_scan, table_sql.DAILY_TABLE_SCAN_SQL),
    "constraint_violations": (table.constraint_violations, table_sql.CONSTRAINT_VIOLATIONS_SQL),
    "daily_value_checks": (table.daily_value_checks, table_sql.DAILY_VALUE_CHECKS_SQL),
    "latest_updates": (table.latest_updates, table_sql.LATEST_UPDATES_SQL),
    "count_regressions": (table.count_regressions, table_sql.COUNT_REGRESSIONS_SQL),
    "merge_lowered_counts": (table.merge_lowered_counts, table_sql.MERGE_LOWERED_COUNTS_SQL),
    "upsert_minutes": (table.upsert_minutes, table_sql.UPSERT_MINUTES_SQL),
    "upsert_full_row": (table.upsert_full_row, table_sql.UPSERT_FULL_ROW_SQL),
    "changelog_merge_job": (table.changelog_merge_job, table_sql.CHANGELOG_MERGE_JOB_SQL),
    "stored_vs_recomputed": (table.stored_vs_recomputed, table_sql.STORED_VS_RECOMPUTED_SQL),
    "daily_table_write": (table.daily_table_write, table_sql.DAILY_TABLE_WRITE_SQL),
    "daily_backfill_job": (table.daily_backfill_job, table_sql.DAILY_BACKFILL_JOB_SQL),
    "record_clock_daily_job": (streams.record_clock_daily_job, table_sql.RECORD_CLOCK_DAILY_JOB_SQL),
    "event_clock_daily_job": (streams.event_clock_daily_job, table_sql.EVENT_CLOCK_DAILY_JOB_SQL),
    "lookup_user_game": (requests.lookup_user_game, requests_sql.LOOKUP_USER_GAME_SQL),
    "lookup_user_day": (requests.lookup_user_day, requests_sql.LOOKUP_USER_DAY_SQL),
    "usage_lookup_job": (requests.usage_lookup_job, requests_sql.USAGE_LOOKUP_JOB_SQL),
    "game_minutes_or_zero": (requests.game_minutes_or_zero, requests_sql.GAME_MINUTES_OR_ZERO_SQL),
    "restriction_check_job": (requests.restriction_check_job, requests_sql.RESTRICTION_CHECK_JOB_SQL),
    "restriction_stream_job": (streams.restriction_stream_job, requests_sql.RESTRICTION_STREAM_JOB_SQL),
    "user_daily_total": (requests.user_daily_total, requests_sql.USER_DAILY_TOTAL_SQL),
    "can_play_all_keys": (requests.can_play_all_keys, requests_sql.CAN_PLAY_ALL_KEYS_SQL),
    "limit_breaches": (requests.limit_breaches, requests_sql.LIMIT_BREACHES_SQL),
    "user_period_totals": (requests.user_period_totals, requests_sql.USER_PERIOD_TOTALS_SQL),
    "kv_counter_export": (exports.kv_counter_export, requests_sql.KV_COUNTER_EXPORT_SQL),
    "kv_document_export": (exports.kv_document_export, requests_sql.KV_DOCUMENT_EXPORT_SQL),
    "kv_refresh_after_upsert": (exports.kv_refresh_after_upsert, requests_sql.KV_REFRESH_AFTER_UPSERT_SQL),
    "cache_export_job": (exports.cache_export_job, requests_sql.CACHE_EXPORT_JOB_SQL),
    "event_archive": (streams.event_archive, ingest_sql.EVENT_ARCHIVE_SQL),
    "stream_restart": (streams.stream_restart, table_sql.RECORD_CLOCK_DAILY_JOB_SQL),
    "changelog_replay": (table.changelog_replay, table_sql.CHANGELOG_REPLAY_SQL),
    "lookup_game": (table.lookup_game, table_sql.LOOKUP_GAME_SQL),
    "live_restriction": (requests.live_restriction, requests_sql.LIVE_RESTRICTION_SQL),
    "refused_play": (requests.refused_play, requests_sql.REFUSED_PLAY_SQL),
    "simultaneous_play": (daily.simultaneous_play, daily_sql.SIMULTANEOUS_PLAY_SQL),
    "game_overlap": (daily.game_overlap, daily_sql.GAME_OVERLAP_SQL),
    "daily_refresh": (daily.daily_refresh, daily_sql.DAILY_REFRESH_SQL),
    "payload_field_profile": (ingest.payload_field_profile, ingest_sql.PAYLOAD_FIELD_PROFILE_SQL),
    "landing_audit": (ingest.landing_audit, ingest_sql.LANDING_AUDIT_SQL),
}

# The small scale for everything; the dirty copy (nulls, repeated rows and keys)
# for the jobs that read the dirtiest inputs.
DIRTY = [
    "decode_lenient", "decode_strict", "quarantine_events", "event_time_parse", "duplicate_messages",
    "daily_distinct_minutes", "daily_minutes_record_clock", "late_event_audit", "block_times",
    "daily_table_clean", "constraint_violations", "daily_value_checks", "latest_updates",
    "count_regressions", "upsert_minutes", "upsert_full_row", "usage_lookup_job", "restriction_check_job",
    "event_archive", "changelog_replay", "live_restriction", "refused_play", "simultaneous_play", "game_overlap",
    "daily_refresh",
    "payload_field_profile", "landing_audit",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name):
    job, sql = CASES[name]
    folder = tables("sf0.001")
    assert rows_of(job(spark, folder)) == duck_rows(folder, sql)


@pytest.mark.parametrize("name", DIRTY)
def test_matches_expected_sql_on_dirty_tables(spark, name):
    job, sql = CASES[name]
    folder = tables("odd")
    assert rows_of(job(spark, folder)) == duck_rows(folder, sql)


# Jobs that handle times, checked in a session whose zone has a daylight-saving
# change inside the data's span.
ZONED = [
    "daily_minutes_record_clock", "late_event_audit", "event_republish", "quarantine_summary",
    "stream_daily_final", "kv_counter_export", "clock_disagreement",
]


@pytest.mark.parametrize("name", ZONED)
def test_results_do_not_depend_on_session_zone(spark, name):
    job, sql = CASES[name]
    folder = tables("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows_of(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == duck_rows(folder, sql)
