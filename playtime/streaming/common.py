"""Helpers shared by the stream jobs."""

import threading
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


class DroppedRows(StreamingQueryListener):
    """Counts the rows that stateful steps of each query dropped behind their watermark.

    Spark reports them only in the progress of each micro-batch. Rows are counted as
    they reach the state, after map-side aggregation."""

    def __init__(self) -> None:
        self.rows: Counter[str] = Counter()
        self._ended: set[str] = set()
        self._change = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        self.rows[str(progress.id)] += sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._ended.add(str(event.id))
            self._change.notify_all()

    def of(self, query: StreamingQuery, timeout: float = 60) -> int:
        """Rows dropped by a query that has ended; progress arrives in order, before the end."""
        with self._change:
            if not self._change.wait_for(lambda: str(query.id) in self._ended, timeout):
                raise RuntimeError(f"no report of the end of stream {query.name}")
        return self.rows[str(query.id)]


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def batch_folder(root: str, batch_id: int) -> str:
    """The output folder of one micro-batch; rewriting it makes a replay idempotent."""
    return f"{root}/batch_id={batch_id}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job wrote itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All micro-batch outputs under `root`, with their batch_id."""
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def committed_batches_in(spark: SparkSession, root: str, marker: str | None = None) -> list[int]:
    """Batch ids with an output folder under `root` (holding `marker`, if given)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.startswith("batch_id="):
            continue
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), marker or "_SUCCESS")
        if fs.exists(done):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)
