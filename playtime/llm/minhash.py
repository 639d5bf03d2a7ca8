"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document's set holds hashes of its lower-cased word shingles. Documents whose sets
are equal form a class with one representative; only representatives are compared.

* A sketch keeps the `k` smallest hashes of a set. Inverted lists from each kept
  hash to the sketches that hold it generate overlaps, and pairs whose overlap is
  far below what two similar documents show are dropped.
* A kept hash held by more than `common` sketches (a widespread line, or a large
  group of near copies) makes no pairs: similar documents also share their rarer
  kept hashes. Documents that consist largely of such text are instead tied to the
  first document with the same two neighbouring hashes, one tie each.
* Both only gather documents into clusters. Within a cluster every pair's exact
  Jaccard similarity is computed from the full sets, and only these links count.
  Large clusters are cut into blocks and compared block by block in separate tasks.

The components of the exact links are the groups of near-duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtime.llm.components import connected_components
from playtime.llm.rows import LAST_ID, keyed, row_id, unkeyed
from playtime.llm.words import blocks, find_words, hash_runs, hash_words
from playtime.session import materialize

# Sketches of two documents with a similarity of 0.8 or more share most of their kept hashes. Fewer
# than this part of the smaller sketch is seen for about one such pair in a million, even after
# up to _COMMON_SHARE of a sketch is left out of the lists as too common.
_OVERLAP = 0.2
_COMMON_SHARE = 0.3


def _sets(block: pa.RecordBatch, shingle: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text with fewer words is one shingle."""
    words = find_words(block["text"], lower=True)
    hashes = hash_words(words)
    runs, sets = hash_runs(hashes, shingle), []
    for a, z in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if z - a >= shingle:
            sets.append(np.unique(runs[a : z - shingle + 1]))
        else:
            sets.append(hash_runs(hashes[a:z], z - a) if z > a else runs[:0])
    return sets


def _lists(sets: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))


def _sketches(batches: Iterator[pa.RecordBatch], shingle: int, k: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        sets = _sets(block, shingle)
        digest = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        size = pa.array([len(s) for s in sets], pa.int64())
        columns = [block["id"], block["copy"], size, pa.array(digest), _lists([s[:k] for s in sets])]
        yield pa.RecordBatch.from_arrays(columns, ["id", "copy", "n", "digest", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        yield pa.RecordBatch.from_arrays([block["id"], block["cluster"], _lists(_sets(block, shingle))], ["id", "cluster", "shingles"])


def _compare(task: pa.Table, similarity: int) -> pa.RecordBatch:
    """Exact links among a task's documents, less those that join documents already joined here."""
    ids, part = task["id"].to_numpy(), task["part"].to_numpy()
    lists = task["shingles"].combine_chunks()
    size = lists.value_lengths().to_numpy()
    n = len(ids)
    _, name, count = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), size)
    row, name = row[count[name] > 1], name[count[name] > 1]  # a shingle of one document is in no intersection
    holder = row[np.argsort(name, kind="stable")]
    start = np.concatenate(([0], np.cumsum(np.bincount(name, minlength=len(count)))))
    own = np.searchsorted(row, np.arange(n + 1))
    alone = part.min() == part.max()
    group, links = np.arange(n), []
    for i in range(1, n):
        names = name[own[i] : own[i + 1]]
        length = start[names + 1] - start[names]
        holders = holder[np.repeat(start[names] - np.cumsum(length) + length, length) + np.arange(length.sum())]
        both = np.bincount(holders, minlength=n)[:i]
        near = (both > 0) & (100 * both >= similarity * (size[:i] + size[i] - both)) & (group[:i] != group[i])
        near = np.flatnonzero(near if alone else near & (part[:i] != part[i]))
        for g, j in zip(*np.unique(group[near], return_index=True), strict=True):
            links.append((ids[i], ids[near[j]]))
            group[group == g] = group[i]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _links(batches: Iterator[pa.RecordBatch], similarity: int, limit: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Compare rows sorted by task. Small tasks are compared together, which only finds links sooner."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        tasks = batch["task"].to_numpy()
        edges = np.flatnonzero(np.diff(tasks)) + 1
        for a, z in zip([0, *edges.tolist()], [*edges.tolist(), len(tasks)], strict=True):
            piece = batch.slice(a, z - a)
            new = not held or held[-1]["task"][0] != piece["task"][0]
            if new and held and (size > limit or piece["blocks"][0].as_py() > 1 or held[-1]["blocks"][0].as_py() > 1):
                yield _compare(pa.Table.from_batches(held), similarity)
                held, size = [], 0
            held.append(piece)
            size += len(piece["shingles"].flatten())
    if held:
        yield _compare(pa.Table.from_batches(held), similarity)


def _clusters(classes: DataFrame, k: int, common: int) -> DataFrame:
    """Rows (node, component): representatives gathered so that all similar ones are together."""
    kept = classes.select("id", F.size("sketch").alias("size"), F.posexplode("sketch").alias("place", "value"))
    spread = kept.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    marked = materialize(kept.join(spread, "value"))
    rare = marked.where(F.col("holders") <= common).select("value", "id", "size")
    other = rare.select("value", F.col("id").alias("other"), F.col("size").alias("other_size"))
    pairs = rare.join(other, "value").where("id > other").groupBy("id", "other").agg(
        F.count("*").alias("overlap"), F.first(F.least("size", "other_size")).alias("least")
    )
    ties = pairs.where(F.col("overlap") >= _OVERLAP * F.col("least")).select("id", "other")

    widespread = marked.where(F.col("holders") > common).groupBy("id").agg(F.count("*").alias("n"), F.first("size").alias("size"))
    widespread = widespread.where(F.col("n") > _COMMON_SHARE * F.col("size")).select("id")
    neighbours = F.expr("transform(sketch, (v, i) -> struct(v as one, if(size(sketch) = 1, v, get(sketch, i + 1)) as two))")
    keys = classes.join(widespread, "id").select("id", F.explode(neighbours).alias("key")).where("key.two is not null")
    leaders = keys.groupBy("key").agg(F.min("id").alias("other"))
    return connected_components(ties.union(keys.join(leaders, "key").select("id", "other")))


def _groups(docs: DataFrame, shingle: int, similarity: int, k: int, common: int, block: int, id_column: str, text_column: str) -> DataFrame:
    """Rows (id, copy, n, first): every document by id and hash of its text, the size of its set,
    and the id and hash of the first document of its group.

    Links join classes of equal sets, each numbered by itself, and never ids: rows that
    share an id or have none are as far apart as their texts."""
    text = F.col(f"`{text_column}`")
    texts = docs.select(row_id(id_column).alias("id"), F.xxhash64(text).alias("copy"), text.alias("text"))
    columns = "id long, copy long, n long, digest binary, sketch array<long>"
    sketches = materialize(texts.mapInArrow(partial(_sketches, shingle=shingle, k=k), columns))
    first = F.min(F.struct("id", "copy", "n", "sketch")).alias("first")
    classes = sketches.where("n > 0").groupBy("digest").agg(first).select("digest", "first.*")
    classes = materialize(classes.withColumn("node", F.monotonically_increasing_id()))
    gathered = _clusters(classes.select(F.col("node").alias("id"), "sketch"), k, common)
    clusters = materialize(gathered.join(classes.select("node", "id", "copy", "n"), "node"))
    blocks_of = clusters.groupBy("component").agg(F.ceil(F.sum("n") / block).cast("int").alias("blocks"))
    clusters = clusters.join(blocks_of, "component").select("id", "copy", "node", F.struct("component", "blocks").alias("cluster"))
    part = F.pmod(F.xxhash64("id"), F.col("cluster.blocks")).cast("int")
    parts = F.expr("transform(sequence(0, cluster.blocks - 1), i -> struct(least(i, part) as one, greatest(i, part) as two))")
    tasks = (
        texts.join(clusters, ["id", "copy"])
        .select(F.col("node").alias("id"), "cluster", "text")
        .mapInArrow(partial(_full_sets, shingle=shingle), "id long, cluster struct<component:long,blocks:int>, shingles array<long>")
        .withColumn("part", part)
        .withColumn("pair", F.explode(parts))
        .select("id", "shingles", "part", "cluster.blocks", F.xxhash64("cluster.component", "pair").alias("task"))
    )
    links = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(partial(_links, similarity=similarity), "a long, b long")
    linked = connected_components(links).select("node", "component")
    groups = classes.join(linked, "node", "left").select("digest", "id", "copy", F.coalesce("component", "node").alias("component"))
    firsts = groups.groupBy("component").agg(F.min(F.struct("id", "copy")).alias("first"))
    groups = groups.join(firsts, "component").select("digest", "first")
    own = F.struct("id", "copy")
    return sketches.join(groups, "digest", "left").select("id", "copy", "n", F.coalesce("first", own).alias("first"))


def near_duplicates(
    docs: DataFrame, shingle: int = 5, similarity: int = 80, k: int = 32, common: int = 50, block: int = 2_000_000,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `similarity` (80 or more) percent.

    Returns one row per document: its id, `n_shingles` (size of its set),
    `component_id` (the smallest id reachable over links, its own included) and `kept`
    (whether that is its own id). Texts without words and null texts have an empty set
    and are linked with nothing; a text with fewer words than a shingle is one shingle.
    Rows that repeat an id are judged by their own text. A null id counts as larger
    than any other and stays null. `block` bounds the shingles that one task compares.
    """
    found = _groups(docs, shingle, similarity, k, common, block, id_column, text_column)
    return found.select(
        F.nullif("id", F.lit(LAST_ID)).alias(id_column),
        F.col("n").alias("n_shingles"),
        F.nullif("first.id", F.lit(LAST_ID)).alias("component_id"),
        (F.col("id") == F.col("first.id")).alias("kept"),
    )


def first_of_groups(
    docs: DataFrame, shingle: int = 5, similarity: int = 80, k: int = 32, common: int = 50, block: int = 2_000_000,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The documents without near-duplicates of others: of every group the one with the smallest
    id stays, whole. Of rows equal in id and text one stays; otherwise rows that repeat an id
    or have none are judged by their own text. Different texts without words all stay."""
    found = _groups(docs, shingle, similarity, k, common, block, id_column, text_column)
    kept = found.where("first.id = id and first.copy = copy").select("id", "copy").distinct()
    rows = keyed(docs, id_column, text_column).join(kept, ["id", "copy"], "left_semi")
    return unkeyed(rows.dropDuplicates(["id", "copy"]), docs, text_column)
