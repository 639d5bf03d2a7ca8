"""Landing the topic in arrival order, so that a file stream reads it as it arrived.

A file stream takes files by modification time. Landed topic files need not lie in
that order, and then records of closed days would come late in a later micro-batch.
Here records are ranged over files by record time, partition and offset, and the files'
modification times rise in the same order. The file system must keep given times
(HDFS and local ones do).
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

ARRIVAL = ["timestamp", "partition", "offset"]
# Records are small and compress well, so decoding a file takes far longer than reading it.
BYTES_PER_FILE = 32 << 20


def _folder(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _newest(spark: SparkSession, path: str) -> int:
    """The latest modification time of the files below a folder in milliseconds, or 0."""
    target, fs = _folder(spark, path)
    newest = 0
    if fs.exists(target):
        files = fs.listFiles(target, True)
        while files.hasNext():
            newest = max(newest, files.next().getModificationTime())
    return newest


def land_in_arrival_order(messages: DataFrame, folder: str, files: int | None = None, least: int = 1) -> int:
    """Add messages to the landing folder `folder` as files in arrival order, after those already there.

    Records of one landing must have arrived after those of earlier landings. `files`
    defaults to one per 32 MB, but `least` at least. The files appear together, once their
    times are set; returns how many there are.
    Read the folder with `stream_messages(..., name=None, recursive=True)`.
    """
    spark = messages.sparkSession
    if files is None:
        size = int(str(messages._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        files = max(least, -(-size // BYTES_PER_FILE))
    name = uuid.uuid4().hex[:12]
    hidden = f"{folder}/_landing-{name}"  # file streams skip names that start with an underscore
    messages.repartitionByRange(files, *ARRIVAL).sortWithinPartitions(*ARRIVAL).write.parquet(hidden)
    source, fs = _folder(spark, hidden)
    landed = [s.getPath() for s in fs.listStatus(source) if s.getPath().getName().startswith("part-")]
    landed.sort(key=lambda path: int(re.match(r"part-(\d+)", path.getName())[1]))
    first = max(_newest(spark, folder.rstrip("/")) // 1000, int(time.time())) + 1
    for place, path in enumerate(landed):
        fs.setTimes(path, (first + place) * 1000, -1)
    if not fs.rename(source, _folder(spark, f"{folder}/landing-{name}")[0]):
        raise RuntimeError(f"could not publish the files landed in {hidden}")
    return len(landed)
