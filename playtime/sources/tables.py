"""Batch and stream readers with declared schemas.

A table folder holds one Parquet table per name (a file or a directory). The
daily table may be a single file or a folder split by play_date; either way a
date range is pushed to the scan, which prunes partitions or skips row groups.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtime import settings
from playtime.sources.schemas import (
    DAILY_SCHEMA,
    ENVELOPE_SCHEMA,
    PLAY_CHECK_SCHEMA,
    UPDATE_SCHEMA,
    USAGE_REQUEST_SCHEMA,
)


def table_path(tables: str, name: str) -> str:
    """Path of the Parquet table `name` inside the folder `tables`."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The landed topic: one row per landed record, envelope columns as stored."""
    return _read(spark, path, ENVELOPE_SCHEMA)


def read_daily(
    spark: SparkSession,
    path: str,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
) -> DataFrame:
    """Typed rows of the stored daily table, optionally for an inclusive date range."""
    df = _read(spark, path, DAILY_SCHEMA)
    if date_from is not None:
        df = df.where(F.col("play_date") >= F.lit(date_from))
    if date_to is not None:
        df = df.where(F.col("play_date") <= F.lit(date_to))
    return df


def read_daily_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    date_from: dt.date,
    date_to: dt.date,
    num_partitions: int = 8,
) -> DataFrame:
    """The daily table from a relational database, read in parallel: the date
    range is split into `num_partitions` ranges of play_date, one query each."""
    df = spark.read.jdbc(
        url,
        table,
        column="play_date",
        lowerBound=date_from.isoformat(),
        upperBound=(date_to + dt.timedelta(days=1)).isoformat(),
        numPartitions=num_partitions,
        properties=properties,
    )
    return df.where((F.col("play_date") >= F.lit(date_from)) & (F.col("play_date") <= F.lit(date_to)))


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    """The changelog of running counts."""
    return _read(spark, path, UPDATE_SCHEMA)


def read_usage_requests(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, USAGE_REQUEST_SCHEMA)


def read_play_checks(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, PLAY_CHECK_SCHEMA)


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """A folder of Parquet files as a stream; files are taken oldest first.

    With `name`, the table `<name>.parquet` inside the folder is read, whether it
    is one file or a folder of files. With `recursive`, files in subfolders are
    read too.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file stream takes a pattern for both a single file and a folder, but no plain file path.
    return reader.parquet(folder if name is None else f"{folder.rstrip('/')}/{name}.parque[t]")


def stream_messages(
    spark: SparkSession,
    source: str,
    source_format: str = "parquet",
    name: str | None = settings.MESSAGES_TABLE,
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
    recursive: bool = False,
) -> DataFrame:
    """The event topic as a stream of envelopes, from the earliest offset.

    `source_format="kafka"` subscribes to the topic named by `source` on the
    brokers given in `kafka_options` (needs the Kafka connector on the class
    path); the default reads landed Parquet files of the same envelope.
    """
    if source_format == "kafka":
        opts = {"subscribe": source, "startingOffsets": "earliest", "failOnDataLoss": "true"}
        opts.update(kafka_options or {})
        return spark.readStream.format("kafka").options(**opts).load()
    return stream_table(spark, source, ENVELOPE_SCHEMA, name, max_files_per_trigger, recursive)
