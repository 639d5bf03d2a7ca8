"""Decoding of hand-made messages in both modes, and strict event-time parsing."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from playtime.operators import decode
from playtime.sources.schemas import ENVELOPE_SCHEMA

T0 = dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)


def envelopes(spark, values):
    """Made-up messages for the test, one partition, increasing offsets."""
    rows = []
    for i, v in enumerate(values):
        raw = v.encode("utf-8") if isinstance(v, str) else v
        rows.append((b"k", raw, "user_game_events", 0, i, T0 + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def event(**fields):
    return json.dumps(fields)


GOOD = {"user_id": "u", "role_id": "role_1", "game_id": "g", "event_time": "2024-01-01T10:00:01.123456"}

# message, lenient outcome, strict outcome
CASES = [
    (event(**GOOD), None, None),
    (event(user_id="u", game_id="g", event_time="2024-01-01T10:00"), None, None),
    (event(**GOOD, client="web"), None, "unknown_field"),
    (event(**{**GOOD, "user_id": 7}), None, None),
    (event(**{**GOOD, "user_id": {"a": 1}}), None, "malformed"),
    (event(**GOOD, client={"os": "ios"}), None, "malformed"),
    (event(**{**GOOD, "user_id": "a-b"}), None, None),
    ("not json", "malformed", "malformed"),
    ('{"user_id": "u", "game_', "malformed", "malformed"),
    ("null", "malformed", "malformed"),
    ("[" + event(**GOOD) + "]", "malformed", "malformed"),
    ("{'user_id': 'u', 'game_id': 'g'}", "malformed", "malformed"),
    ("", "malformed", "malformed"),
    (None, "malformed", "malformed"),
    ("{}", "missing_id", "missing_id"),
    (event(game_id="g", event_time="2024-01-01T10:00:00"), "missing_id", "missing_id"),
    (event(**{**GOOD, "user_id": ""}), "missing_id", "missing_id"),
    (event(**{**GOOD, "game_id": None}), "missing_id", "missing_id"),
    (event(user_id="u", game_id="g"), "bad_time", "bad_time"),
    (event(**{**GOOD, "event_time": "x"}), "bad_time", "bad_time"),
    (event(**{**GOOD, "event_time": 1704103201000}), "bad_time", "bad_time"),
    (event(**{**GOOD, "event_time": "2024-01-01T10:00:01Z"}), "bad_time", "bad_time"),
]


@pytest.mark.parametrize("mode", decode.MODES)
def test_reasons(spark, mode):
    df = decode.classify(envelopes(spark, [c[0] for c in CASES]), mode)
    got = {r["offset"]: r["reason"] for r in df.collect()}
    expected = {i: (c[1] if mode == decode.LENIENT else c[2]) for i, c in enumerate(CASES)}
    assert got == expected


def test_good_plus_quarantined_equals_records(spark):
    msgs = envelopes(spark, [c[0] for c in CASES])
    msgs = msgs.unionByName(msgs.limit(3))  # landed copies of three records
    for mode in decode.MODES:
        good = decode.decode_events(msgs, mode).count()
        bad = decode.quarantine(msgs, (mode,)).count()
        assert good + bad == len(CASES)


def test_field_text(spark):
    values = [
        event(**{**GOOD, "user_id": 46174}),
        event(**{**GOOD, "user_id": {"id": "u", "a": [1, 2]}}),
        event(**{**GOOD, "user_id": "usér"}),
        '{"user_id": "us\\u00e9r", "game_id": "g", "event_time": "2024-01-01T10:00"}',
        event(user_id="u ", game_id="G", event_time="2024-01-01T10:00"),
    ]
    rows = decode.good_events(envelopes(spark, values), decode.LENIENT).orderBy("offset").collect()
    assert [r["user_id"] for r in rows] == ["46174", '{"id":"u","a":[1,2]}', "usér", "usér", "u "]
    assert rows[4]["game_id"] == "G"
    assert rows[4]["role_id"] is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01T10:00", dt.datetime(2024, 1, 1, 10, 0)),
        ("2024-01-01T10:00:01", dt.datetime(2024, 1, 1, 10, 0, 1)),
        ("2024-01-01T10:00:01.123456", dt.datetime(2024, 1, 1, 10, 0, 1, 123456)),
        ("2024-01-01T10:00:01.123456789", dt.datetime(2024, 1, 1, 10, 0, 1, 123456)),
        ("2024-01-01T10:00:01.5", dt.datetime(2024, 1, 1, 10, 0, 1, 500000)),
        ("2024-01-01 10:00:01", None),
        ("2024-01-01T10:00:01Z", None),
        ("2024-01-01T10:00:01+07:00", None),
        ("2024-01-01", None),
        ("2024-02-30T10:00:00", None),
        ("2024-01-01T24:00:00", None),
        ("x", None),
    ],
)
def test_event_time_parse(spark, text, expected):
    from playtime.functions import parse_event_time

    row = spark.createDataFrame([(text,)], "t string").select(parse_event_time(F.col("t")).alias("p")).first()
    assert row["p"] == expected


def test_event_time_parse_reports_only_string_times(spark):
    values = [event(**GOOD), event(**{**GOOD, "event_time": 5}), event(user_id="u", game_id="g"),
              event(**{**GOOD, "event_time": "bad"})]
    rows = decode.event_time_parse(envelopes(spark, values)).orderBy("offset").collect()
    assert [(r["offset"], r["raw_time"], r["event_time"] is None) for r in rows] == [
        (0, GOOD["event_time"], False),
        (3, "bad", True),
    ]


def test_exact_objects_and_numbers(spark):
    good = event(**GOOD)
    text = '{"user_id": %s, "game_id": "g", "event_time": "2024-01-01T10:00"}'
    long_id = "12345678901234567890123456789012345678901234"
    numbers = ["1.10", "1e5", "5.0", long_id, "7"]
    values = [good + " trailing", good + '{"a": 1}', good + ", 1", f" {good}\n", event(**{**GOOD, "event_time": "2024-01-01T10:00\n"})]
    values += ['{"user_id": "u", "user_id": "w", "game_id": "g"}', *[text % n for n in numbers]]
    got = {r["offset"]: r for r in decode.classify(envelopes(spark, values), decode.LENIENT).collect()}
    assert [got[i]["reason"] for i in range(6)] == ["malformed", "malformed", "malformed", None, "bad_time", "malformed"]
    assert [got[6 + i]["user_id"] for i in range(5)] == numbers
