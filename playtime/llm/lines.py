"""Removal of lines that nearly repeat a line elsewhere in the corpus.

Each line gets a MinHash signature of its character shingles (of its UTF-8 form) by one hash function: the
hash picks one of the signature's places and the smallest hash of each place counts.
Lines that agree in a whole band of the signature are candidates, and all lines of a
band are compared by the exact Jaccard similarity of their shingles. Pairs of small
bands are gathered first, as lines that agree share several bands. Large bands, such as
those of lines made from one template, are cut into blocks and compared block by block
in separate tasks, which return only links. In each component of the links the earliest
line of the corpus stays. A line shorter than a shingle is a shingle of its own, so it is
like its exact repeats only, which need no signature.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtime.llm.components import connected_components
from playtime.llm.rows import keyed, unkeyed
from playtime.llm.words import BYTE, SPACE, blocks, hash_runs, hash_values, mix, text_bytes
from playtime.session import materialize

BANDS, ROWS = 8, 4  # lines of similarity 0.8 share a band in 98.5 % of cases, of 0.9 in 99.99 %
SHINGLE = 8
MARKS = 1 << 26  # bits that tell most lines whose text is not needed before texts are shuffled


class Lines(NamedTuple):
    """Lines with a word of a block of texts: UTF-8 data, span, text and number within it."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    number: np.ndarray


def find_lines(column: pa.Array) -> Lines:
    """Lines (between line feeds) that are not blank."""
    data, offsets = text_bytes(column)
    feed = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate((offsets[:-1], feed + 1)), kind="stable")
    end = np.sort(np.concatenate((feed, offsets[1:])), kind="stable")
    count = np.diff(np.searchsorted(feed, offsets)) + 1
    text = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(end)) - np.repeat(np.cumsum(count) - count, count)
    inside = np.concatenate(([0], np.cumsum(~SPACE[data])))
    filled = np.flatnonzero(inside[end] > inside[start])
    return Lines(data, start[filled], end[filled], text[filled], number[filled])


def _names(lines: Lines) -> np.ndarray:
    """A hash of each whole line."""
    return hash_values(BYTE[lines.data], lines.start, lines.end).view(np.int64)


def band_keys(lines: Lines) -> np.ndarray:
    """One key per line and band; lines must be at least `SHINGLE` characters long."""
    places, count = BANDS * ROWS, lines.end - lines.start - SHINGLE + 1
    at = np.repeat(lines.start - np.cumsum(count) + count, count) + np.arange(count.sum())
    hashes = hash_runs(BYTE[lines.data], SHINGLE)[at]
    least = np.full(len(count) * places, np.iinfo(np.uint64).max, np.uint64)
    slot = np.repeat(np.arange(len(count)) * places, count) + (hashes & np.uint64(places - 1)).view(np.int64)
    np.minimum.at(least, slot, hashes >> np.uint64(places.bit_length() - 1))
    least = least.reshape(-1, places)
    empty = least == np.iinfo(np.uint64).max
    rows = np.flatnonzero(empty.any(1))
    part, empty = least[rows], empty[rows]
    while empty.any():  # an empty place borrows from the next one
        part = np.where(empty, np.roll(part, -1, 1) + np.uint64(1 << 60), part)
        empty = empty & np.roll(empty, -1, 1)
    least[rows] = part
    weight = mix(np.arange(1, places + 1).astype(np.uint64)) | np.uint64(1)
    return mix((mix(least) * weight).reshape(-1, BANDS, ROWS).sum(2, dtype=np.uint64)).view(np.int64)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        lines = find_lines(block["text"])
        name, first = np.unique(_names(lines), return_index=True)
        long = lines.end[first] - lines.start[first] >= SHINGLE
        name, first = name[long], first[long]
        lines = lines._replace(start=lines.start[first], end=lines.end[first])
        yield pa.RecordBatch.from_arrays([pa.array(band_keys(lines).ravel()), pa.array(np.repeat(name, BANDS))], ["band", "line"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct lines of every band that has several, from rows sorted by band and line.

    A line at the edge of two batches may come twice.
    """
    last = np.zeros((0, 2), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate((last, np.stack([batch["band"].to_numpy(), batch["line"].to_numpy()], 1)))
        rows = rows[np.concatenate(([True], (rows[1:] != rows[:-1]).any(1)))]
        last = rows[-1:]
        second = np.flatnonzero(rows[1:, 0] == rows[:-1, 0]) + 1
        found = rows[np.union1d(second - 1, second)]
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["band", "line"])


def _marks(lines: DataFrame) -> np.ndarray:
    """A bit for every line, at its hash modulo `MARKS`; other lines may share it."""
    place = F.pmod("line", F.lit(MARKS)) + 1
    found = lines.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    marks = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
    for bucket, bits in zip(found["bucket"].to_pylist(), found["bits"].to_pylist(), strict=True):
        marks[bucket - 1] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _line_texts(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        lines = find_lines(block["text"])
        name, first = np.unique(_names(lines), return_index=True)
        place = name & (MARKS - 1)
        marked = (marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
        name, first = name[marked], first[marked]
        data = lines.data.tobytes()
        found = [data[a:z] for a, z in zip(lines.start[first].tolist(), lines.end[first].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(name), pa.array(found, pa.binary())], ["line", "words"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        lines = find_lines(block["text"])
        yield pa.RecordBatch.from_arrays([pa.array(_names(lines)), block["id"].take(lines.text), block["copy"].take(lines.text), pa.array(lines.number)], ["line", "id", "copy", "number"])


def _confirm(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = []
        for a, b in zip(batch["words"].to_pylist(), batch["other_words"].to_pylist(), strict=True):
            one, two = ({t[i : i + SHINGLE] for i in range(len(t) - SHINGLE + 1)} for t in (a, b))
            both = len(one & two)
            same.append(100 * both >= similarity * (len(one) + len(two) - both))
        yield batch.select(["line", "other"]).filter(pa.array(same, pa.bool_()))


def _links_among(words: list[bytes], part: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Links that join all alike lines of a task; with two parts, those alike across the parts.

    Each line is compared with the lines that no link has reached yet, and those it reaches come next.
    """
    n, length = len(words), np.array([len(w) for w in words])
    count = length - SHINGLE + 1
    at = np.repeat(np.cumsum(length) - length - np.cumsum(count) + count, count) + np.arange(count.sum())
    text = b"".join(words)
    kinds, name = np.unique(np.ndarray(len(text) - SHINGLE + 1, "<u8", text, strides=(1,))[at], return_inverse=True)
    row, name = np.divmod(np.unique(np.repeat(np.arange(n), count) * len(kinds) + name), len(kinds))
    size = np.bincount(row, minlength=n)
    own = np.split(name, np.cumsum(size)[:-1])
    left, alone, links = np.ones(n, bool), part.min() == part.max(), []
    held, kept = np.zeros(len(kinds), bool), n
    for seed in range(n):
        reached = [seed] if left[seed] else []
        left[seed] = False
        while reached:
            i = reached.pop()
            held[own[i]] = True
            both = np.bincount(row[held[name]], minlength=n)
            held[own[i]] = False
            near = left & (100 * both >= similarity * (size + size[i] - both))
            near = np.flatnonzero(near if alone else near & (part != part[i])).tolist()
            links += [(i, j) for j in near]
            left[near] = False
            reached += near
            if 2 * np.count_nonzero(left) < kept:
                kept = np.count_nonzero(left)
                row, name = row[left[row]], name[left[row]]
    return links


def _compare(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Links of each task, from rows sorted by task."""

    def compared() -> pa.RecordBatch:
        task = pa.Table.from_batches(held)
        links = _links_among(task["words"].to_pylist(), task["part"].to_numpy(), similarity)
        pairs = task["line"].to_numpy()[np.array(links, np.int64).reshape(-1, 2)]
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["line", "other"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        tasks = batch["task"].to_numpy()
        edges = (np.flatnonzero(np.diff(tasks)) + 1).tolist()
        for a, z in zip([0, *edges], [*edges, len(tasks)], strict=True):
            if held and a < z and held[-1]["task"][0].as_py() != tasks[a]:
                yield compared()
            if a < z:
                held.append(batch.slice(a, z - a))
    if held:
        yield compared()


def _links(members: DataFrame, known: DataFrame, similarity: int, few: int, block: int) -> DataFrame:
    """Rows (line, other) that join all alike lines of each band."""
    sizes = members.join(known.select("line", F.octet_length("words").alias("bytes")), "line").groupBy("band")
    sizes = sizes.agg(F.count("*").alias("n"), F.ceil(F.sum("bytes") / block).cast("int").alias("blocks"))
    members = materialize(members.join(sizes, "band"))

    small = members.where(F.col("n") <= few).select("band", "line")
    pairs = small.join(small.select("band", F.col("line").alias("other")), "band").where("line > other").select("line", "other").distinct()
    others = known.select(F.col("line").alias("other"), F.col("words").alias("other_words"))
    pairs = pairs.join(known, "line").join(others, "other").mapInArrow(partial(_confirm, similarity=similarity), "line long, other long")

    parts = F.expr("transform(sequence(0, blocks - 1), i -> struct(least(i, part) as one, greatest(i, part) as two))")
    tasks = (
        members.where(F.col("n") > few)
        .withColumn("part", F.pmod(F.xxhash64("line"), F.col("blocks")).cast("int"))
        .select("line", "part", F.explode(F.transform(parts, lambda pair: F.xxhash64("band", pair))).alias("task"))
        .join(known, "line")
    )
    tasks = tasks.repartition("task").sortWithinPartitions("task")
    return pairs.union(tasks.mapInArrow(partial(_compare, similarity=similarity), "line long, other long"))


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        texts = block["text"].to_pylist()
        gone = block["numbers"].to_pylist()
        for i, numbers in enumerate(gone):
            if numbers:
                out = set(numbers)
                texts[i] = "\n".join([x for n, x in enumerate(texts[i].split("\n")) if n not in out])
        n = pa.array([len(set(g or ())) for g in gone], pa.int64())
        yield pa.RecordBatch.from_arrays([block["doc"], pa.array(texts, pa.string()), n], ["doc", "text", "n_lines_removed"])


def remove_repeated_lines(
    docs: DataFrame, similarity: int = 80, few: int = 16, block: int = 1_000_000,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Keep one line of every group of equal or nearly equal lines in the corpus.

    Lines are alike if the Jaccard similarity of their character shingles is at least
    `similarity` percent. The line of the smallest document id stays, in it the first.
    Blank lines always stay.
    Returns the documents' columns with the remaining text, and `n_lines_removed`. Null
    texts stay null; equal rows keep or lose the same lines; a null id comes last.
    Bands of more than `few` lines are compared in blocks of about `block` bytes.
    """
    texts = keyed(docs, id_column, text_column)
    plain = texts.select("text")
    members = materialize(
        plain.mapInArrow(_bands, "band long, line long")
        .repartition("band")
        .sortWithinPartitions("band", "line")
        .mapInArrow(_shared, "band long, line long")
    )
    wanted = members.select("line").distinct()
    known = plain.mapInArrow(partial(_line_texts, marks=_marks(members)), "line long, words binary").join(wanted, "line").dropDuplicates(["line"])
    links = _links(members, materialize(known), similarity, few, block)
    groups = connected_components(links)

    places = texts.select("id", "copy", "text").mapInArrow(_places, "line long, id long, copy long, number long")
    places = materialize(places)
    places = places.join(groups, F.col("line") == F.col("node"), "left").select(F.coalesce("component", "line").alias("line"), "id", "copy", "number")
    place = F.struct("id", "copy", "number")
    first = places.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("line", "first")
    removed = places.join(first, "line").where(place != F.col("first")).groupBy("id", "copy").agg(F.collect_list("number").alias("numbers"))
    left = texts.join(removed, ["id", "copy"], "left").mapInArrow(_drop, f"doc {texts.schema['doc'].dataType.simpleString()}, text string, n_lines_removed long")
    return unkeyed(left, docs, text_column, "n_lines_removed")
