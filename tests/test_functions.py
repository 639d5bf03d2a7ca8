"""Column functions: keys, JSON rendering and reading, dates."""

import datetime as dt

from pyspark.sql import functions as F

from playtime.functions import (
    as_of_date,
    composite_key,
    event_json,
    parse_usage_document,
    split_composite_key,
    usage_document_json,
    utc_date,
    utc_instant,
)


def test_composite_key_round_trip(spark):
    df = spark.createDataFrame([("user1", "game1"), ("user17-eu", "game1"), ("u", "game7-beta")], "u string, g string")
    su, sg = split_composite_key(composite_key(F.col("u"), F.col("g")))
    got = [tuple(r) for r in df.select(su, sg).collect()]
    assert got == [("user1", "game1"), ("user17", "eu"), ("u", "game7")]


def test_event_json_format(spark):
    row = spark.createDataFrame(
        [("ü", None, "g", dt.datetime(2024, 1, 1, 10, 0, 1)), ("a", "r", "g", dt.datetime(2024, 1, 1, 10, 0, 1, 5))],
        "u string, r string, g string, t timestamp_ntz",
    ).select(event_json(F.col("u"), F.col("r"), F.col("g"), F.col("t")).alias("j")).collect()
    assert row[0]["j"] == '{"user_id":"ü","role_id":null,"game_id":"g","event_time":"2024-01-01T10:00:01"}'
    assert row[1]["j"] == '{"user_id":"a","role_id":"r","game_id":"g","event_time":"2024-01-01T10:00:01.000005"}'


def test_usage_document_round_trip(spark):
    df = spark.createDataFrame([('a"b', "g", 7)], "u string, g string, m bigint")
    back = df.select(parse_usage_document(usage_document_json(F.col("u"), F.col("g"), F.col("m"))).alias("d")).first()
    assert tuple(back["d"]) == ('a"b', "g", 7)


def test_dates_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP'2024-01-01 23:30:00 UTC' AS ts, TIMESTAMP_NTZ'2024-01-01 23:30:00' AS w")
        row = df.select(utc_date(F.col("ts")).alias("d"), utc_instant(F.col("w")).alias("i"), "ts").first()
        assert row["d"] == dt.date(2024, 1, 1)
        assert row["i"] == row["ts"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert spark.range(1).select(as_of_date(dt.date(2024, 1, 2)).alias("d")).first()["d"] == dt.date(2024, 1, 2)


def test_sql_views_of_events(spark):
    from playtime.plans.ingest import register_views
    from tests.conftest import tables

    register_views(spark, tables("sf0.001"))
    n = spark.sql("SELECT count(*) AS n FROM events").first()["n"]
    m = spark.sql("SELECT count(*) AS n FROM events_with_minutes WHERE minute_of_day BETWEEN 0 AND 1439").first()["n"]
    assert n == m > 0
