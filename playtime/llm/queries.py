"""Jobs `job(spark, tables)` that apply each corpus operator to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtime.llm.fingerprints import fingerprint_edits
from playtime.llm.html import extract_text
from playtime.llm.language import score_texts
from playtime.llm.lines import remove_repeated_lines
from playtime.llm.minhash import near_duplicates
from playtime.llm.packing import pack_documents
from playtime.llm.pieces import decode_pieces, encode_pieces
from playtime.llm.quality import fit_quality, score_quality
from playtime.llm.rules import apply_rules
from playtime.llm.simhash import simhash_groups
from playtime.llm.substrings import remove_repeats
from playtime.llm.variants import spelling_variants
from playtime.llm.whitening import whiten


def _documents(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet").select(*(columns or ("doc_id", "text")))


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Words left in every document once 50-word passages of earlier documents are cut."""
    words = F.trim(F.regexp_replace("text", "[ \\t-\\r]+", " "))
    return remove_repeats(_documents(spark, tables)).select("doc_id", "n_words", "n_removed", _digest(words).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles."""
    return near_duplicates(_documents(spark, tables), shingle=4)


def sentence_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's sentence-piece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_pieces(_documents(spark, tables), model)
    ids = F.array_join("ids", " ")
    counted = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "ids")
    return decode_pieces(counted, model).withColumn("decoded", _digest(F.col("decoded"))).withColumnRenamed("decoded", "decoded_sha256")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2,048."""
    return pack_documents(_documents(spark, tables), tokenizer_file("word_bpe_49k.json")).withColumnRenamed("checksum", "ids_crc32")


def edited_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document before and after a third of it is replaced."""
    return fingerprint_edits(_documents(spark, tables))


def _remainder(of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labelled ones."""
    docs = _documents(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(_remainder(5) != 0)
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Text counts of every document and whether the certified rules keep it."""
    ruled = apply_rules(_documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return ruled.select(*base, *[c for c in ruled.columns if c not in base])


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def language_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probabilities of every document, learnt from six sevenths of them."""
    scored = score_texts(_documents(spark, tables), _remainder(7) != 2)
    return scored.select("doc_id", (_remainder(7) == 2).alias("held_out"), *scored.columns[2:])


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    return remove_repeated_lines(_documents(spark, tables))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Whitened coordinates of every embedding along the 16 main directions."""
    return whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))


def spelling_forms(spark: SparkSession, tables: str) -> DataFrame:
    """Words of all documents and their most frequent near spelling; one run in 31 first loses a
    letter, so that the share of planted misspellings found can be measured."""
    variants = spelling_variants(_documents(spark, tables), damage_every=31)
    return variants.select("word", "form", "root", "n", "n_near", "form_n")


def simhash_components(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(_documents(spark, tables))
