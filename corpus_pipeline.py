"""Preparation of a training corpus: from raw documents to packed token sequences.

Each stage takes the documents that the one before kept, as written to Parquet, and
returns those it keeps; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtime.llm import stages
from playtime.session import new_folder

STAGES = [
    ("quality classifier", stages.drop_low_quality),
    ("line dedup", stages.drop_repeated_lines),
    ("near-duplicate documents", stages.drop_near_duplicates),
    ("substring dedup", stages.drop_repeated_passages),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of a folder of tables; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
