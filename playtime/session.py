"""Where jobs keep their own files.

Jobs that write tables, staging copies or stream progress place them under the
shared folder the cluster names in `spark.checkpoint.dir`. Only a local session
without that setting gets a fresh temporary folder of its own; a cluster session
without it is an error, since executors cannot share a machine-local folder.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job files, from the session's checkpoint setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="playtime-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and continue from there.

    Used where a job reads one intermediate result in several branches: each
    branch then reads the written rows instead of recomputing them from the raw
    input (for the topic, re-reading and re-parsing every value). The write is
    reliable, so a lost executor does not force a recomputation either.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
