"""Jobs exporting key-value entries from the daily table."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from playtime.operators import exports, table
from playtime.plans.table import daily_table_clean, latest_updates
from playtime.session import new_folder
from playtime.sinks.kv import deliver_entries, write_entries


def kv_counter_export(spark: SparkSession, tables: str) -> DataFrame:
    """Counter entries per stored row."""
    return exports.counter_entries(daily_table_clean(spark, tables))


def kv_document_export(spark: SparkSession, tables: str) -> DataFrame:
    """Usage document entries per stored row."""
    return exports.document_entries(daily_table_clean(spark, tables))


def kv_refresh_after_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Counter entries only for keys a changelog merge adds or changes."""
    changed = table.changed_keys(daily_table_clean(spark, tables), latest_updates(spark, tables))
    return exports.counter_entries(changed)


def cache_export_job(
    spark: SparkSession,
    tables: str,
    client_factory: Callable[[], Any] | None = None,
) -> DataFrame:
    """Export both families from the current table: write them as a table and, given
    a client factory, deliver them to a key-value store. Returns the written table."""
    entries = exports.all_entries(daily_table_clean(spark, tables))
    path = new_folder(spark, "kv-entries")
    write_entries(entries, path)
    written = spark.read.parquet(path)
    if client_factory is not None:
        deliver_entries(written, client_factory)
    return written
