"""Near-duplicate documents by SimHash fingerprints, linked through a binary trie.

A fingerprint has 64 bits; a bit is set when more than half of the hashes of a text's word
shingles have it. Fingerprints that differ in few bits are linked. Read from the highest
bit, all fingerprints form a binary trie. The join goes down the trie in pairs of nodes,
adds up the bits in which their paths differ, and leaves a pair as soon as these exceed
the permitted number.

Spark places the pairs of subtries below the first bits in tasks of their own; a path may
meet every path within the permitted distance. Equal fingerprints are one leaf, and a
task returns one link per fingerprint and group, not all pairs of a group.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtime.llm.components import connected_components
from playtime.llm.rows import LAST_ID, row_id
from playtime.llm.words import blocks
from playtime.session import materialize

BITS = 64
_FRONTIER = 250_000  # node pairs looked at together


def fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """The fingerprint of a UTF-8 text; A-Z are folded. Bytes split at the six ASCII white-space characters."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - shingle + 1, 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:z], seed) for a, z in spans), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for part in range(0, n, 1 << 16):
        counts += np.unpackbits(hashes[part : part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int, seed: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        texts = block["text"].cast(pa.large_binary()).to_pylist()
        found = np.array([fingerprint(text or b"", shingle, seed) for text in texts], np.uint64)
        yield pa.RecordBatch.from_arrays([block["id"], pa.array(found.view(np.int64))], ["id", "fingerprint"])


def _join_groups(group: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
    """Join the groups of linked leaves; a group's label is its smallest member."""
    while True:
        a, b = group[one], group[two]
        apart = a != b
        if not apart.any():
            return
        one, two, a, b = one[apart], two[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group[:] = group[group]


def link_subtries(leaves: np.ndarray, first: int, distance: int, spent: int, depth: int) -> np.ndarray:
    """Groups of linked leaves among two subtries, as the label of every leaf.

    `leaves` are sorted distinct fingerprints; the first `first` belong to one subtrie and the
    others to the other, whose paths of `depth` bits differ in `spent` bits. With one
    subtrie (`first` is the number of leaves) it is joined with itself.
    """
    n = len(leaves)
    group = np.arange(n)
    # Below a node leaves are sorted, so the number with the next bit set tells where its children part.
    ones = np.zeros((BITS, n + 1), np.int32)
    bits = np.unpackbits(leaves.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    np.cumsum(bits.T, axis=1, out=ones[:, 1:])
    other = (0, n) if first == n else (first, n)
    todo = [(depth, np.array([[0], [first], [other[0]], [other[1]], [spent]], np.int32))]
    while todo:
        level, pairs = todo.pop()
        if pairs.shape[1] > _FRONTIER:
            todo += [(level, pairs[:, :_FRONTIER]), (level, pairs[:, _FRONTIER:])]
            continue
        a, a_end, b, b_end, differ = pairs
        few = (a_end - a).astype(np.int64) * (b_end - b) <= 16
        if level == BITS:
            few[:] = True
        if few.any():
            a_few, b_few = a[few], b[few]
            width = b_end[few] - b_few
            count = (a_end[few] - a_few) * width
            pair = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
            one, two = a_few[pair] + place // width[pair], b_few[pair] + place % width[pair]
            near = np.bitwise_count(leaves[one] ^ leaves[two]) <= distance
            _join_groups(group, one[near], two[near])
            a, a_end, b, b_end, differ = pairs[:, ~few]
        if not len(a):
            continue
        row = ones[level]
        a_mid, b_mid = a_end - (row[a_end] - row[a]), b_end - (row[b_end] - row[b])
        itself = a == b  # a node met with itself: its children need to meet only once
        children = np.concatenate([
            [a, a_mid, b, b_mid, differ], [a_mid, a_end, b_mid, b_end, differ],
            [a, a_mid, b_mid, b_end, differ + 1], np.array([a_mid, a_end, b, b_mid, differ + 1])[:, ~itself],
        ], axis=1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= distance)
        todo.append((level + 1, children[:, alive].astype(np.int32)))
    return group


def _links(batches: Iterator[pa.RecordBatch], distance: int, depth: int) -> Iterator[pa.RecordBatch]:
    """Join the subtrie pairs of a partition, whose rows are sorted by the two paths and fingerprint."""
    held: list[pa.RecordBatch] = []

    def joined() -> pa.RecordBatch:
        one, two = held[0]["one"][0].as_py(), held[0]["two"][0].as_py()
        leaves = np.concatenate([piece["fingerprint"].to_numpy() for piece in held]).view(np.uint64)
        leaves.sort()
        first = len(leaves) if one == two else int(np.searchsorted(leaves, np.uint64(two << (BITS - depth))))
        if one != two and first in (0, len(leaves)):  # nothing on the other side
            leaves, first = leaves[:0], 0
        group = link_subtries(leaves, first, distance, (one ^ two).bit_count(), depth)
        linked = np.flatnonzero(group != np.arange(len(leaves)))
        values = leaves.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[group[linked]])], ["a", "b"])

    for batch in batches:
        one, two = batch["one"].to_numpy(), batch["two"].to_numpy()
        edges = np.flatnonzero((np.diff(one) != 0) | (np.diff(two) != 0)) + 1
        for a, z in itertools.pairwise([0, *edges.tolist(), len(one)]):
            if held and (held[0]["one"][0].as_py(), held[0]["two"][0].as_py()) != (one[a], two[a]):
                yield joined()
                held = []
            held.append(batch.slice(a, z - a))
    if held:
        yield joined()


def _subtrie_depth(leaves: DataFrame, limit: int) -> int:
    """The number of first bits after which no subtrie has more than `limit` leaves."""
    depth = max(0, (leaves.count() // limit).bit_length())
    while 0 < depth < 48:
        sizes = leaves.groupBy(F.shiftrightunsigned("fingerprint", BITS - depth)).count()
        if sizes.agg(F.max("count")).first()[0] <= limit:
            break
        depth += 2
    return depth


def simhash_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 2, seed: int = 42, limit: int = 1 << 13,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Group documents whose fingerprints are linked over at most `distance` differing bits each.

    Returns one row per document: its id, `fingerprint` (16 hexadecimal digits) and
    `component_id`, the smallest id reachable over links, its own included. A text with
    fewer words than a shingle is one shingle. Texts without words and null texts have the
    fingerprint zero and are linked like any other. A null id counts as larger than any
    other and stays null; rows that repeat an id are judged by their own text. `limit`
    bounds the fingerprints of a subtrie.
    """
    texts = docs.select(row_id(id_column).alias("id"), F.col(f"`{text_column}`").alias("text"))
    found = materialize(texts.mapInArrow(partial(_fingerprints, shingle=shingle, seed=seed), "id long, fingerprint long"))
    leaves = materialize(found.groupBy("fingerprint").agg(F.min("id").alias("id")))
    depth = _subtrie_depth(leaves, limit)
    masks = [sum(1 << bit for bit in bits) for n in range(distance + 1) for bits in itertools.combinations(range(depth), n)]
    path = F.shiftrightunsigned("fingerprint", BITS - depth) if depth else F.lit(0).cast("long")
    met = leaves.select("fingerprint", path.alias("path"), F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
    other = F.col("path").bitwiseXOR(F.col("mask"))
    pairs = met.select("fingerprint", F.least("path", other).alias("one"), F.greatest("path", other).alias("two"))
    links = pairs.repartition("one", "two").sortWithinPartitions("one", "two").mapInArrow(
        partial(_links, distance=distance, depth=depth), "a long, b long"
    )
    joined = leaves.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("component")
    )
    joined = joined.join(joined.groupBy("component").agg(F.min("id").alias("first")), "component").select("fingerprint", "first")
    return found.join(joined, "fingerprint").select(
        F.nullif("id", F.lit(LAST_ID)).alias(id_column),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.nullif("first", F.lit(LAST_ID)).alias("component_id"),
    )
