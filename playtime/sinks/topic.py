"""Publishing events to the topic, or to a folder in the same message format."""

from pyspark.sql import DataFrame

from playtime.settings import TOPIC


def publish(messages: DataFrame, brokers: str, topic: str = TOPIC) -> None:
    """Publish (key, value) text messages with all replicas acknowledging.
    Needs the Kafka connector on the class path."""
    (
        messages.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
        .option("kafka.compression.type", "snappy")
        .save()
    )


def write_messages(messages: DataFrame, path: str) -> None:
    """Write the same messages to a folder as Parquet."""
    messages.write.mode("errorifexists").parquet(path)
