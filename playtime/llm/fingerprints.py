"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, phrases into longer phrases, and so on. Where phrases
begin is decided by deterministic coin tossing: a few rounds replace each name by the
place and value of the lowest bit in which it differs from its left neighbour, which
leaves a small alphabet without equal neighbours, and local minima of that begin a
phrase. A phrase's name is a hash of the names inside it. The decision looks only a
few names to the left and one to the right, so equal substrings get the same phrases
inside, wherever they lie, and an edit changes the names around it alone.

The fingerprint samples the phrase names of all levels: for each of its places, the
smallest name that hashes to the place. Two fingerprints agree at a place about as
often as the documents share phrases.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtime.llm.rows import LAST_ID, keyed, row_id
from playtime.llm.words import blocks, hash_values, mix


def _toss(names: np.ndarray, head: np.ndarray) -> np.ndarray:
    """Position and value of the lowest bit in which each name differs from its left neighbour's."""
    one = names.dtype.type(1)
    before = np.empty_like(names)
    before[1:] = names[:-1]
    before[head] = names[head] ^ one
    differ = names ^ before
    place = np.bitwise_count((differ & -differ) - one)
    return (place << 1) | (names >> place & one).astype(np.uint8)


def _merge_equal(names: np.ndarray, head: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of equal names by one name made of the name and the run's length."""
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    new[head] = True
    first = np.flatnonzero(new)
    if len(first) == len(names):
        return names, head
    length = np.diff(first, append=len(names))
    merged = names[first]
    runs = np.flatnonzero(length > 1)
    merged[runs] = mix(merged[runs] + mix(length[runs].astype(np.uint64))).astype(names.dtype)
    return merged, np.searchsorted(first, head)


def _next_level(names: np.ndarray, head: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parse names into phrases and name the phrases; `head` holds the place of each text's first name."""
    names, head = _merge_equal(names, head)
    label = names
    for _ in range(3):  # 64 bits leave 128 labels, then 14, then 8
        label = _toss(label, head)
    begins = np.zeros(len(names), bool)
    begins[1:-1] = (label[1:-1] < label[:-2]) & (label[1:-1] < label[2:])
    begins[head[1:] - 1] = False  # a text's last name never stands alone
    begins[head] = True
    begin = np.flatnonzero(begins)
    return hash_values(names.astype(np.uint64), begin, np.append(begin[1:], len(names))), np.searchsorted(begin, head)


def fingerprints(texts: list[str], places: int = 128) -> np.ndarray:
    """One row of `places` 16-bit values per text; texts without characters have zeros."""
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    names = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.flatnonzero(size)
    head = (np.cumsum(size) - size)[text]
    least = np.full(len(texts) * places, np.iinfo(np.uint64).max, np.uint64)
    level = 0
    while len(text):
        names, head = _next_level(names, head)
        level += 1
        length = np.diff(head, append=len(names))
        done = length == 1
        # First phrases are a few characters that any text may have; only a text that is one phrase needs them.
        use = np.repeat(done, length) if level == 1 else np.ones(len(names), bool)
        value, owner = names[use], np.repeat(text, length)[use]
        np.minimum.at(least, owner * places + (value % np.uint64(places)).astype(np.int64), value // np.uint64(places))
        names, text, length = names[np.repeat(~done, length)], text[~done], length[~done]
        head = np.cumsum(length) - length
    least = least.reshape(len(texts), places)
    filled = least != np.iinfo(np.uint64).max
    return np.where(filled, mix(least) % np.uint64(65535) + np.uint64(1), np.uint64(0)).astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The share of equal places among those that either fingerprint fills; 1 for two empty ones."""
    either = ((one > 0) | (other > 0)).sum(axis=1)
    same = ((one == other) & (one > 0)).sum(axis=1)
    return np.where(either > 0, same / np.maximum(either, 1), 1.0)


def _encoded(rows: np.ndarray) -> pa.Array:
    return pa.array([base64.b64encode(row.tobytes()).decode() for row in rows], pa.string())


def _fingerprint(batches: Iterator[pa.RecordBatch], places: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        found = fingerprints([t or "" for t in block["text"].to_pylist()], places)
        yield pa.RecordBatch.from_arrays([block["id"], _encoded(found)], ["id", "fingerprint"])


def fingerprint_documents(docs: DataFrame, places: int = 128, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, fingerprint) for every document; a null or empty text has an all-zero fingerprint.

    A fingerprint is the base64 text of `places` 16-bit values, which `likeness` compares.
    """
    texts = docs.select(row_id(id_column).alias("id"), F.col(f"`{text_column}`").alias("text"))
    found = texts.mapInArrow(partial(_fingerprint, places=places), "id long, fingerprint string")
    return found.select(F.nullif("id", F.lit(LAST_ID)).alias(id_column), "fingerprint")


def _edits(batches: Iterator[pa.RecordBatch], places: int, share: int) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it in its bucket; a bucket ends with a leading row of the next."""
    held: list[tuple] = []
    for block in blocks(batches, "text"):
        columns = [block[c].to_pylist() for c in ("id", "text", "bucket", "leads")]
        rows = held + [(i, t or "", b, lead) for i, t, b, lead in zip(*columns, strict=True)]
        held = rows[-1:]
        pairs = [k for k in range(len(rows) - 1) if not rows[k][3] and rows[k][2] == rows[k + 1][2]]
        if not pairs:
            continue
        own = fingerprints([r[1] for r in rows], places)
        edited = []
        for k in pairs:
            text, cut = rows[k][1], len(rows[k][1]) // share
            edited.append(text[: len(text) - cut] + rows[k + 1][1][:cut])
        changed, following = fingerprints(edited, places), own[np.array(pairs) + 1]
        own = own[pairs]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([rows[k][0] for k in pairs], pa.int64()),
                pa.array([len(rows[k][1]) for k in pairs], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                _encoded(own),
                _encoded(changed),
                pa.array(likeness(own, changed)),
                pa.array(likeness(own, following)),
            ],
            ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )


def fingerprint_edits(docs: DataFrame, places: int = 128, share: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text before and after an edit, to see how fingerprints follow changes.

    The edit replaces the last `1/share` of a text's characters by as many from the start
    of the next document (in descending id, the last followed by the first). Returns the
    id, `n_chars`, `edited_sha256`, both fingerprints, and their likeness (`near_edited`)
    beside the likeness to the next document's own (`near_next`). Null texts are empty;
    rows with equal ids follow one another in a fixed order, a null id comes first.

    Documents are dealt into buckets of consecutive ids, so each text is shuffled once.
    Every bucket also gets the first document of the one that follows.
    """
    spark = docs.sparkSession
    texts = keyed(docs, id_column, text_column).drop("doc").withColumn("order", F.col("id").cast("double"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = texts.approxQuantile("order", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    texts = Bucketizer(splits=splits, inputCol="order", outputCol="bucket").transform(texts) if len(splits) > 2 else texts.withColumn("bucket", F.lit(0.0))
    texts = texts.select("id", "copy", "text", F.col("bucket").cast("int"))
    # One row per bucket: its first document, which also follows the last of the bucket before.
    heads = [(r.bucket, r.head.id, r.head.copy) for r in texts.groupBy("bucket").agg(F.max(F.struct("id", "copy")).alias("head")).collect()]
    heads.sort(reverse=True)
    before = [(bucket, *head[1:]) for (bucket, *_), head in zip(heads, heads[1:] + heads[:1], strict=True)]
    leading = F.broadcast(spark.createDataFrame(before, "bucket int, id long, copy long"))
    leads = texts.drop("bucket").join(leading, ["id", "copy"]).select("id", "copy", "text", "bucket", F.lit(True).alias("leads"))
    dealt = texts.withColumn("leads", F.lit(False)).unionByName(leads).repartition(parts, "bucket")
    ordered = dealt.sortWithinPartitions("bucket", "leads", F.desc("id"), F.desc("copy"))
    schema = (
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    found = ordered.mapInArrow(partial(_edits, places=places, share=share), schema)
    return found.withColumn("id", F.nullif("id", F.lit(LAST_ID))).withColumnRenamed("id", id_column)
