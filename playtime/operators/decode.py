"""Decoding of the event topic.

Each record's value is parsed once into a variant and viewed as a map of field
name to variant, which answers every question the two decoding modes ask: is it
an object, which fields does it hold, and what JSON type is each field.

* lenient: unusable records are skipped, unknown fields are ignored, and ids
  that are numbers or objects are kept as their text.
* strict: additionally rejects any field other than the four event fields and
  any field holding an object or array.

A record is rejected with the first reason that applies, in this order:
'malformed', 'unknown_field' (strict only), 'missing_id', 'bad_time'.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtime.functions.time import parse_event_time, utc_date
from playtime.settings import EVENT_FIELDS

LENIENT = "lenient"
STRICT = "strict"
MODES = (LENIENT, STRICT)

REASONS = ("malformed", "unknown_field", "missing_id", "bad_time")

_FIELD_LIST = ", ".join(f"'{name}'" for name in EVENT_FIELDS)
_FIELDS_AS_TEXT = "struct<" + ", ".join(f"{name} string" for name in EVENT_FIELDS) + ">"


def _is_nested(v: str) -> str:
    return f"(schema_of_variant({v}) LIKE 'OBJECT%' OR schema_of_variant({v}) LIKE 'ARRAY%')"


def _materialize(df: DataFrame, *cols: Column) -> DataFrame:
    """Append columns computed by a one-row generator.

    Filters on the new columns then stay above the generator: the optimizer
    cannot push them through a generator's output, so it cannot copy the
    expressions into each predicate and field reference. Each is computed once.
    """
    return df.select("*", F.inline(F.array(F.struct(*cols))))


def parse_values(messages: DataFrame) -> DataFrame:
    """Add the value's text `_text`, its parse `_v` (a variant, NULL when not JSON)
    and `_s`, the four event fields as text (NULL unless the value is a JSON
    object). Intermediate columns start with '_'. Every value is parsed once.

    The parser ignores what follows a complete value. Nothing can follow when the
    text's first closing brace is also its end. Any other text is parsed as the first
    element of an array that ends with a 1, and must be its only other element."""
    closed = "locate('}', _text) = length(_text)"
    listed = "try_parse_json('[' || _text || ',1]')"
    alone = f"try_variant_get({listed}, '$[1]', 'int') = 1 AND variant_get({listed}, '$[2]') IS NULL"
    parse = f"CASE WHEN {closed} THEN try_parse_json(_text) WHEN {alone} THEN variant_get({listed}, '$[0]') END"
    parsed = messages.withColumn("_text", F.col("value").cast("string"))
    parsed = _materialize(parsed, F.expr(parse).alias("_v"))
    return _materialize(parsed, F.expr(f"try_variant_get(_v, '$', '{_FIELDS_AS_TEXT}')").alias("_s"))


def _looks_nested(name: str) -> str:
    """True when the field holds a JSON object or array. Their text starts with
    '{' or '[', so the type is looked up only for such values. A CASE, because both
    sides of an AND may be computed ahead of it."""
    t = f"_s.{name}"
    typed = _is_nested(f"variant_get(_v, '$.{name}')")
    return f"(CASE WHEN startswith({t}, '{{') OR startswith({t}, '[') THEN {typed} ELSE false END)"


def _field_text(name: str) -> Column:
    """Text of a field: strings unchanged, scalars as written, objects and arrays
    as compact JSON in their original field order; NULL when absent or JSON null.

    Text that starts with a letter, as nearly all ids do, is taken as it is. Parsing
    turns 1.10 into 1.1 and long integers into floating point, so for text that starts
    like a number the field is read again from the value with its number in quotes.
    The expression is kept short: the JVM does not compile very long generated methods."""
    t = f"_s.{name}"
    quoted = f"""regexp_replace(_text, '("{name}"\\\\s*:\\\\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')"""
    return F.expr(
        f"CASE WHEN startswith({t}, '{{') OR startswith({t}, '[') THEN get_json_object(_text, '$.{name}') "
        f"WHEN {t} < 'A' THEN get_json_object({quoted}, '$.{name}') ELSE {t} END"
    )


def classify_modes(messages: DataFrame, modes: tuple[str, ...] = MODES) -> DataFrame:
    """Decode envelopes once and assess them in each of the given modes.

    Adds user_id, role_id, game_id (text), event_time (TIMESTAMP_NTZ) and, per
    mode, `<mode>_reason` (NULL for a good record). Keeps the envelope columns.
    """
    for mode in modes:
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    strict = STRICT in modes
    checks = [
        _field_text("user_id").alias("user_id"),
        _field_text("role_id").alias("role_id"),
        _field_text("game_id").alias("game_id"),
        parse_event_time(F.col("_s.event_time")).alias("event_time"),
    ]
    if strict:
        # A known field counts as present when it has text, or when it is there as JSON null.
        present = " + ".join(
            f"CASE WHEN _s.{name} IS NOT NULL OR variant_get(_v, '$.{name}') IS NOT NULL THEN 1 ELSE 0 END"
            for name in EVENT_FIELDS
        )
        keys = "try_variant_get(_v, '$', 'map<string,variant>')"
        checks.append(F.expr(f"_s IS NOT NULL AND size({keys}) > {present}").alias("_unknown"))
    fields_df = _materialize(parse_values(messages), *checks)
    if strict:
        known_nested = " OR ".join(_looks_nested(name) for name in EVENT_FIELDS)
        any_nested = f"exists(map_values(try_variant_get(_v, '$', 'map<string,variant>')), x -> {_is_nested('x')})"
        # Fields other than the known four are only inspected when there are any.
        fields_df = fields_df.withColumn("_nested", F.expr(f"({known_nested}) OR (_unknown AND {any_nested})"))

    missing_id = (
        F.col("user_id").isNull()
        | (F.col("user_id") == "")
        | F.col("game_id").isNull()
        | (F.col("game_id") == "")
    )
    for mode in modes:
        reason = F.when(F.col("_s").isNull(), F.lit("malformed"))
        if mode == STRICT:
            reason = reason.when(F.col("_nested"), F.lit("malformed"))
            reason = reason.when(F.col("_unknown"), F.lit("unknown_field"))
        reason = reason.when(missing_id, F.lit("missing_id")).when(
            F.col("event_time").isNull(), F.lit("bad_time")
        )
        fields_df = fields_df.withColumn(f"{mode}_reason", reason)
    return fields_df.drop("_text", "_v", "_s", "_nested", "_unknown")


def classify(messages: DataFrame, mode: str = LENIENT) -> DataFrame:
    """Decode envelopes in one mode; the verdict is in `reason` (NULL when good)."""
    return classify_modes(messages, (mode,)).withColumnRenamed(f"{mode}_reason", "reason")


GOOD_COLUMNS = ["partition", "offset", "record_time", "user_id", "role_id", "game_id", "event_time"]


def good_events(messages: DataFrame, mode: str = LENIENT) -> DataFrame:
    """Good records only, as typed events. Duplicated landings are not removed here;
    callers that count records use `distinct_records` first or dedupe afterwards."""
    return (
        classify(messages, mode)
        .where(F.col("reason").isNull())
        .withColumnRenamed("timestamp", "record_time")
        .select(*GOOD_COLUMNS)
    )


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record (topic, partition, offset); landed copies collapse.
    Rows sharing a record's position are identical copies, so a distinct over
    the envelope (a hash aggregate) keeps one."""
    return messages.distinct()


def decode_events(messages: DataFrame, mode: str = LENIENT, columns: list[str] = GOOD_COLUMNS) -> DataFrame:
    """One row per good distinct record, with the asked columns of partition, offset,
    record_time, user_id, role_id, game_id and event_time. Landed copies decode to
    equal rows, so a distinct (a hash aggregate) removes them; it shuffles only the
    asked columns, which must include partition and offset."""
    return good_events(messages, mode).select(*columns).distinct()


def quarantine(messages: DataFrame, modes: tuple[str, ...] = MODES) -> DataFrame:
    """One row per distinct record and mode in which it is rejected:
    partition, offset, mode, reason, value, plus record_time. All modes are
    assessed from one parse of each value."""
    assessed = classify_modes(messages, modes)
    verdicts = F.array(*[
        F.struct(F.lit(mode).alias("mode"), F.col(f"{mode}_reason").alias("reason")) for mode in modes
    ])
    rejected = assessed.select(
        "partition", "offset", "value", F.col("timestamp").alias("record_time"), F.inline(verdicts)
    ).where(F.col("reason").isNotNull())
    return rejected.select("partition", "offset", "mode", "reason", "value", "record_time").distinct()


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Rejected records per mode, reason and UTC record date."""
    return (
        quarantined.withColumn("record_date", utc_date(F.col("record_time")))
        .groupBy("mode", "reason", "record_date")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def event_time_parse(messages: DataFrame) -> DataFrame:
    """Per distinct record whose value is an object with a string event_time: the
    raw text and its strict parse (NULL when unusable)."""
    time_v = "variant_get(_v, '$.event_time')"
    times = _materialize(
        parse_values(messages),
        F.expr(f"CASE WHEN schema_of_variant({time_v}) = 'STRING' THEN _s.event_time END").alias("raw_time"),
    )
    return (
        times.where(F.col("raw_time").isNotNull())
        .select("partition", "offset", "raw_time")
        .withColumn("event_time", parse_event_time(F.col("raw_time")))
        .distinct()
    )
