"""Stages of the corpus pipeline: `stage(spark, docs, tables)` returns what is kept of `docs`.

All but the last return the columns of the documents, with `n_chars` following the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtime.llm.lines import remove_repeated_lines
from playtime.llm.minhash import first_of_groups
from playtime.llm.packing import pack_documents
from playtime.llm.quality import fit_quality, score_quality
from playtime.llm.queries import tokenizer_file
from playtime.llm.substrings import remove_repeats


def _recounted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents' own columns; a given `n_chars` is counted again."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*[F.col(f"`{c}`") for c in docs.columns])


def _without_emptied(changed: DataFrame, removed: str) -> DataFrame:
    """Drop documents of which a removal left no word; those empty from the start stay."""
    return changed.where((F.col(removed) == 0) | F.col("text").rlike("[^ \\t-\\r]"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model does not reject, as they are."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return score_quality(docs, fit_quality(docs, labels)).where("score >= 0.3").select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one."""
    return _recounted(_without_emptied(remove_repeated_lines(docs), "n_lines_removed"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of every group of near-duplicates."""
    return first_of_groups(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier one has."""
    return _recounted(_without_emptied(remove_repeats(docs), "n_removed"), docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens in sequences of 2,048."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
