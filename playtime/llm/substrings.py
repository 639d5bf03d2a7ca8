"""Removal of long word sequences that an earlier document already has.

Every window of `window` consecutive words is judged: where the same words also
start in a document with a smaller id, all words of the window are removed. To
compare windows without shuffling one row per window, consecutive windows that
share a minimiser (the smallest hash of a few words inside the window) travel as
one packed string to the minimiser's bucket, where the windows are sorted by
their words and counted exactly.

Three passes over the texts keep the shuffle small:

1. minimisers alone are counted; one that only a single document has cannot
   belong to a repeated window, so most text is never packed;
2. strings of the shared minimisers are packed and compared in their buckets;
3. covered words are cut from the documents.

A minimiser of more than `largest` occurrences (a passage that a large part of the
corpus carries) would fill one bucket. Its windows are instead spread one by one by
a 128-bit digest and aggregated before the shuffle, so no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtime.llm.rows import keyed, unkeyed
from playtime.llm.words import Words, blocks, find_words, hash_runs, hash_words, mix, whole_runs
from playtime.session import materialize


def _minimisers(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with equal minimisers: minimiser, first place, last place."""
    place = whole_runs(words.first, window)
    if not len(place):
        return np.zeros(0, np.int64), place, place
    low = hash_runs(hash_words(words), anchor)
    reach, width = window - anchor + 1, 1
    while width * 2 <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < reach:
        low = np.minimum(low[: width - reach], low[reach - width :])
    low = low[place].view(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (low[1:] != low[:-1]) | (place[1:] != place[:-1] + 1))))
    return low[new], place[new], place[np.append(new[1:], len(place)) - 1]


def _count_minimisers(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        words = find_words(block["text"])
        low, first, _ = _minimisers(words, window, anchor)
        row = np.searchsorted(words.first, first, side="right") - 1
        yield pa.RecordBatch.from_arrays([pa.array(low), block["id"].take(row), block["copy"].take(row)], ["anchor", "id", "copy"])


def _wanted_runs(block: pa.RecordBatch, column: str, window: int, anchor: int) -> tuple[Words, list[np.ndarray]]:
    """Runs of the block whose minimiser is among those asked for in the run's own row: minimiser, first, last, row."""
    words = find_words(block["text"])
    runs = _minimisers(words, window, anchor)
    row = np.searchsorted(words.first, runs[1], side="right") - 1
    asked = block[column].flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(block.num_rows), np.diff(block[column].offsets.to_numpy()))
    pairs = np.rec.fromarrays([rows.astype(np.int64), asked.astype(np.int64)])
    keep = np.isin(np.rec.fromarrays([row.astype(np.int64), runs[0]]), pairs)
    return words, [x[keep] for x in (*runs, row)]


def _pack(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """One row per run of a shared minimiser: its words as one string, and where they start."""
    for block in blocks(batches, "text"):
        words, (low, first, last, row) = _wanted_runs(block, "anchors", window, anchor)
        data = words.data.tobytes()
        start, end = words.start[first].tolist(), words.end[last + window - 1].tolist()
        packed = [b" ".join(data[a:z].split()) for a, z in zip(start, end, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(low), block["id"].take(row), block["copy"].take(row), pa.array(first - words.first[row]), pa.array(packed, pa.binary())],
            ["anchor", "id", "copy", "start", "words"],
        )


def _window_ranks(names: np.ndarray, window: int) -> np.ndarray:
    """A number for each window of `window` values; equal numbers mean equal values throughout.

    Sorting pairs of ranks doubles the compared length each time.
    """

    def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.unique(left * (int(right.max()) + 1) + right, return_inverse=True)[1]

    rank, length = names, 1
    while length * 2 <= window:
        rank = pair(rank[:-length], rank[length:])
        length *= 2
    return pair(rank[: length - window], rank[window - length :]) if length < window else rank


def _repeats_in(block: pa.Table, window: int) -> pa.RecordBatch:
    """Word spans of the block's rows that a smaller id also has, all rows of a minimiser being present."""
    names: dict[bytes, int] = {}
    lists = [x.split(b" ") for x in block["words"].to_pylist()]
    first = np.concatenate(([0], np.cumsum([len(x) for x in lists])))
    rank = np.fromiter((names.setdefault(w, len(names)) for x in lists for w in x), np.int64, int(first[-1]))
    place = whole_runs(first, window)
    rank = _window_ranks(rank, window)[place]
    row = np.searchsorted(first, place, side="right") - 1
    ids = block["id"].to_numpy()[row]
    owner = np.full(int(rank.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(owner, rank, ids)
    again = np.flatnonzero(ids > owner[rank])
    cut = np.flatnonzero(np.diff(again, prepend=-2) != 1) if len(again) else again
    same = np.flatnonzero(np.diff(row[again], prepend=-1)) if len(again) else again
    head = np.union1d(cut, same)
    tail = np.append(head[1:], len(again))[: len(head)] - 1
    head, tail = again[head], again[tail]
    base = block["start"].to_numpy()[row[head]] - first[row[head]]
    return pa.RecordBatch.from_arrays(
        [block["id"].combine_chunks().take(row[head]), block["copy"].combine_chunks().take(row[head]), pa.array(place[head] + base), pa.array(place[tail] + base + window)],
        ["id", "copy", "from", "upto"],
    )


def _repeats(batches: Iterator[pa.RecordBatch], window: int, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Compare rows sorted by minimiser, some whole minimisers at a time."""
    held: list[pa.RecordBatch] = []
    size = 0
    for block in blocks(batches, "words", limit):
        held.append(block)
        size += block["words"].nbytes
        anchors = block["anchor"].to_numpy()
        if size < limit or anchors[0] == anchors[-1]:
            continue
        whole = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1
        held[-1] = block.slice(0, whole)
        yield _repeats_in(pa.Table.from_batches(held), window)
        held = [block.slice(whole)]
        size = held[0]["words"].nbytes
    if held:
        yield _repeats_in(pa.Table.from_batches(held), window)


def _digests(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """One row per window of the widespread minimisers: a 128-bit digest of its words and its place."""
    for block in blocks(batches, "text"):
        words, (_, first, last, _) = _wanted_runs(block, "widespread", window, anchor)
        count = last - first + 1
        place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        row = np.searchsorted(words.first, place, side="right") - 1
        hashes = hash_words(words)
        halves = [pa.array(hash_runs(h, window)[place].view(np.int64)) for h in (hashes, mix(hashes ^ np.uint64(window)))] if len(place) else [pa.array([], pa.int64())] * 2
        yield pa.RecordBatch.from_arrays([*halves, block["id"].take(row), block["copy"].take(row), pa.array(place - words.first[row])], ["high", "low", "id", "copy", "from"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the spans' words; the pieces that stay are separated by a line break."""
    for block in blocks(batches, "text"):
        words = find_words(block["text"])
        text, removed = block["text"].to_pylist(), np.zeros(block.num_rows, np.int64)
        data = None
        for i, spans in enumerate(block["spans"].to_pylist()):
            if not spans:
                continue
            a, z = words.first[i], words.first[i + 1]
            change = np.zeros(z - a + 1, np.int64)
            np.add.at(change, [s["from"] for s in spans], 1)
            np.add.at(change, [s["upto"] for s in spans], -1)
            stays = np.concatenate(([False], np.cumsum(change[:-1]) == 0, [False]))
            edge = np.flatnonzero(stays[1:] != stays[:-1]) + a
            data = words.data.tobytes() if data is None else data
            text[i] = b"\n".join(data[words.start[b] : words.end[e - 1]] for b, e in zip(edge[::2], edge[1::2], strict=True)).decode()
            removed[i] = z - a - stays.sum()
        yield pa.RecordBatch.from_arrays(
            [block["doc"], pa.array(text, pa.string()), pa.array(np.diff(words.first)), pa.array(removed)], ["doc", "text", "n_words", "n_removed"]
        )


def remove_repeats(docs: DataFrame, window: int = 50, anchor: int = 4, largest: int = 10_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut from every document the word sequences that a document with a smaller id also has.

    Returns the documents' columns with the remaining text, then `n_words` (words
    before) and `n_removed`. Windows are judged on the texts as given, not on what
    other removals leave; repeats inside one document stay. A null text has no words
    and stays null; texts shorter than a window are unchanged; rows with equal ids do
    not count as earlier than one another, and a null id comes after all others.
    """
    texts = keyed(docs, id_column, text_column)
    runs = texts.select("id", "copy", "text").mapInArrow(partial(_count_minimisers, window=window, anchor=anchor), "anchor long, id long, copy long")
    shared = runs.groupBy("anchor").agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count("*").alias("n")).where("lo < hi").select("anchor", "n")
    asked = materialize(
        runs.join(shared, "anchor").groupBy("id", "copy").agg(
            F.collect_set(F.when(F.col("n") <= largest, F.col("anchor"))).alias("anchors"),
            F.collect_set(F.when(F.col("n") > largest, F.col("anchor"))).alias("widespread"),
        )
    )
    spans = (
        texts.join(asked.where(F.size("anchors") > 0), ["id", "copy"])
        .mapInArrow(partial(_pack, window=window, anchor=anchor), "anchor long, id long, copy long, start long, words binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_repeats, window=window), "id long, copy long, from long, upto long")
    )
    single = texts.join(asked.where(F.size("widespread") > 0), ["id", "copy"]).mapInArrow(partial(_digests, window=window, anchor=anchor), "high long, low long, id long, copy long, from long")
    owner = single.groupBy("high", "low").agg(F.min("id").alias("owner"))
    more = single.join(owner, ["high", "low"]).where("id > owner").select("id", "copy", "from", (F.col("from") + window).alias("upto"))
    removed = spans.unionByName(more).groupBy("id", "copy").agg(F.collect_list(F.struct("from", "upto")).alias("spans"))
    row = texts.schema["doc"].dataType.simpleString()
    left = texts.join(removed, ["id", "copy"], "left").mapInArrow(_cut, f"doc {row}, text string, n_words long, n_removed long")
    return unkeyed(left, docs, text_column, "n_words", "n_removed")
