"""Audits of the topic: resent messages, keys a hyphen cannot carry, field types, gaps; republishing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtime.functions.keys import composite_key, split_composite_key
from playtime.functions.text import event_json
from playtime.functions.time import utc_date


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Groups of two or more distinct records with equal key and value bytes.

    Names the earliest record in arrival order (timestamp, partition, offset),
    counts the copies and gives the latest record time. A NULL key groups with
    NULL keys; records without a value are left out. Values are compared through
    their SHA-256 digest, taken before landed copies are removed, so no shuffle
    carries the values themselves.
    """
    with_value = messages.where(F.col("value").isNotNull()).select(
        "key",
        F.unhex(F.sha2(F.col("value"), 256)).alias("value_digest"),
        "timestamp",
        "partition",
        "offset",
    ).distinct()
    arrival = F.struct("timestamp", "partition", "offset")
    grouped = with_value.groupBy("key", "value_digest").agg(
        F.min(arrival).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.max("timestamp").alias("last_time"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "copies",
        "last_time",
    )


def composite_key_report(events: DataFrame) -> DataFrame:
    """Pairs where user_id or game_id holds '-', with what a split would give back
    and how many good records carry the pair. Input: one row per distinct record."""
    hyphenated = events.where(F.col("user_id").contains("-") | F.col("game_id").contains("-"))
    counted = hyphenated.groupBy("user_id", "game_id").agg(F.count(F.lit(1)).alias("events"))
    split_user, split_game = split_composite_key(composite_key(F.col("user_id"), F.col("game_id")))
    return counted.select(
        "user_id",
        "game_id",
        split_user.alias("split_user"),
        split_game.alias("split_game"),
        "events",
    )


def republish_messages(events: DataFrame) -> DataFrame:
    """One clean message per good record: key user_id, value compact JSON in wire order."""
    return events.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("user_id").alias("key"),
        event_json(F.col("user_id"), F.col("role_id"), F.col("game_id"), F.col("event_time")).alias("value"),
    )


def payload_fields(messages: DataFrame) -> DataFrame:
    """Per record day: the fields and JSON types that values which are JSON objects hold,
    with the number of records and the earliest record time.

    The value is read as the first of two elements of an array, the other an empty object,
    so text after the object is noticed. Of a repeated field name the last value counts."""
    listed = F.concat(F.lit("["), F.col("value").cast("string"), F.lit(",{}]"))
    plain_json = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = messages.where("is_valid_utf8(CAST(value AS STRING))").select(
        "partition", "offset", "timestamp", F.from_json(listed, "array<map<string,variant>>", plain_json).alias("_read")
    )
    alone = "size(_read) = 2 AND _read[1] IS NOT NULL AND size(_read[1]) = 0"
    fields = read.where(alone).select("partition", "offset", "timestamp", F.expr("map_entries(_read[0])").alias("_fields"))
    last = "filter(_fields, (f, i) -> NOT array_contains(transform(slice(_fields, i + 2, size(_fields)), g -> g.key), f.key))"
    kind = """CASE split_part(split_part(coalesce(schema_of_variant(f.value), 'VOID'), '<', 1), '(', 1)
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'STRING' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END"""
    typed = F.expr(f"transform({last}, f -> struct(f.key AS field, {kind} AS json_type))")
    # Landed copies of a record are equal here and collapse before their fields are counted.
    records = fields.select("partition", "offset", "timestamp", typed.alias("_typed")).distinct()
    return (
        records.select("timestamp", F.inline("_typed"))
        .groupBy(utc_date(F.col("timestamp")).alias("record_date"), "field", "json_type")
        .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_time"))
    )


def landing_audit(messages: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Per topic, partition and record day: landed rows, records, first and last offset, offsets
    missing before a record, and records earlier than the one before them.

    A topic has few partitions, so records are compared with their predecessor inside
    blocks of `block` offsets; a block's first record looks at the last one of the block before."""
    place = ["topic", "partition"]
    records = messages.groupBy(*place, "offset", "timestamp").agg(F.count(F.lit(1)).alias("_rows")).withColumn(
        "_block", F.floor(F.col("offset") / block)
    )
    last = F.struct("offset", "timestamp")
    ends = records.groupBy(*place, "_block").agg(F.max(last).alias("_end"))
    ends = ends.withColumn("_end", F.lag("_end").over(Window.partitionBy(*place).orderBy("_block")))
    inside = Window.partitionBy(*place, "_block").orderBy("offset")
    compared = (
        records.withColumn("_before", F.lag(last).over(inside))
        .join(ends, [*place, "_block"])
        .withColumn("_before", F.coalesce("_before", "_end"))
    )
    return compared.groupBy(*place, utc_date(F.col("timestamp")).alias("record_date")).agg(
        F.sum("_rows").alias("landed_rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.coalesce(F.sum(F.col("offset") - F.col("_before.offset") - 1), F.lit(0)).alias("missing_offsets"),
        F.count(F.when(F.col("timestamp") < F.col("_before.timestamp"), 1)).alias("out_of_order"),
    )
