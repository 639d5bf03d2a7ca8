"""Key-value delivery.

Entries (key, value, ttl_seconds) are written as a table, or pushed to a live
store from the executors: each partition opens one client from a caller-given
factory and sends its entries in pipelined chunks. A send error fails the task,
so Spark retries it; setting a key with a time to live is idempotent, so a retry
is harmless.
"""

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame

ENTRY_COLUMNS = ["key", "value", "ttl_seconds"]


def write_entries(entries: DataFrame, path: str) -> None:
    entries.write.mode("errorifexists").parquet(path)


def _send_partition(client_factory: Callable[[], Any], chunk_size: int):
    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            chunk = []
            for row in rows:
                chunk.append((row["key"], row["value"], int(row["ttl_seconds"])))
                if len(chunk) >= chunk_size:
                    client.set_many(chunk)
                    chunk = []
            if chunk:
                client.set_many(chunk)
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    return send


def deliver_entries(entries: DataFrame, client_factory: Callable[[], Any], chunk_size: int = 500) -> None:
    """Push entries into a key-value store.

    `client_factory()` runs on an executor and returns an object with
    `set_many([(key, value, ttl_seconds), ...])`, for example a thin adapter over
    a Redis pipeline of SETEX commands, and optionally `close()`.
    """
    entries.select(*ENTRY_COLUMNS).foreachPartition(_send_partition(client_factory, chunk_size))
