"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into full windows; what remains of each is placed by best-fit
decreasing: longest first, each into the open window with the least room that still
holds it. A segment tree over remaining capacity finds that window in a few steps.

Tokens never leave the task that made them: only spans (document, start, length) are
packed, with a checksum of their ids. Each task packs some hundred thousand pieces at
a time, so memory stays bounded while windows still fill up.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtime.llm.rows import LAST_ID, row_id
from playtime.llm.words import blocks


class _TokenIds(dict):
    """Word to the packed 32-bit ids of its tokens.

    Usable for tokenizers that drop white space: a text's ids are those of its words
    in order. Latin words are split into letter runs, digits and signs as the
    tokenizer does, and each part is looked up in its vocabulary once; all other words,
    and those that hold one of its special tokens, go through the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path) as file:
            spec = json.load(file)
        self.added = [token["content"] for token in spec["added_tokens"]]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.parts = regex.compile(split["pattern"]["Regex"]).findall
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self.letters = {b: chr(b if b in plain else next(others)) for b in range(256)}  # the byte-level alphabet
        self.known: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        found = self.known.get(part)
        if found is None:
            tokens = self.tokenizer.model.tokenize("".join([self.letters[b] for b in part.encode()]))
            if len(self.known) > 250_000:
                self.known.clear()
            found = self.known[part] = np.array([t.id for t in tokens], "<u4").tobytes()
        return found

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if (text.isascii() or max(text) < "\u0100") and not any(token in text for token in self.added):
            ids = b"".join([self._part(p) for p in self.parts(text.lower())])
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) > 400_000:
            self.clear()
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _token_ids(path: str) -> _TokenIds:
    return _TokenIds(path)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Each document's full windows and remainder: id, start, length, checksum, document tokens."""
    known, end = _token_ids(tokenizer), np.array([end_id], "<u4").tobytes()
    for block in blocks(batches, "text", 4 << 20):
        rows = []
        for doc, text in zip(block["id"].to_pylist(), block["text"].cast(pa.binary()).to_pylist(), strict=True):
            ids = b"".join([known[w] for w in (text or b"").split()]) + end
            n = len(ids) // 4
            for start in range(0, n, length):
                part = ids[4 * start : 4 * (start + length)]
                rows.append((doc, start, len(part) // 4, zlib.crc32(part), n))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["id", "start", "length", "checksum", "doc_tokens"])


class OpenWindows:
    """Open windows by remaining capacity; a segment tree counts those in each range of capacities."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least `length`, and that room."""
        node = length + self.size
        while not self.count[node]:
            while node & 1:  # a right child: its parent's range ends here too
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece and its offset there."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, opened = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        window[i], offset[i] = found[0], capacity - found[1]
        if found[1] > length:
            tree.add(found[0], found[1] - length)
    return window, offset


def _pack(batches: Iterator[pa.RecordBatch], length: int, together: int) -> Iterator[pa.RecordBatch]:
    following = TaskContext.get().partitionId() << 40
    held: list[pa.RecordBatch] = []

    def packed() -> pa.RecordBatch:
        nonlocal following
        table = pa.Table.from_batches(held).combine_chunks()
        window, offset = best_fit_decreasing(table["length"].to_numpy(), length)
        columns = [c.combine_chunks() for c in table.columns]
        out = pa.RecordBatch.from_arrays([*columns, pa.array(window + following), pa.array(offset)], [*table.column_names, "sequence_id", "offset"])
        following += int(window.max()) + 1
        return out

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= together:
            yield packed()
            held = []
    if held:
        yield packed()


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, together: int = 200_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document's tokens, with `end_id` after them, in sequences of at most `length` tokens.

    Returns one row per piece: the document's id, `start` (tokens of the document before
    it), `length`, `checksum` (CRC-32 of its ids as little-endian 32-bit integers),
    `doc_tokens`, `sequence_id` and `offset` in that sequence. Each token lies in exactly
    one piece and sequences have no gaps. A null or empty text is one piece of the end
    id; repeated rows are packed as often as they occur. `tokenizer` is the path of a
    tokenizers file whose tokens never span white space, readable by every executor.
    """
    texts = docs.select(row_id(id_column).alias("id"), F.col(f"`{text_column}`").alias("text"))
    spans = "id long, start long, length long, checksum long, doc_tokens long"
    pieces = texts.mapInArrow(partial(_pieces, tokenizer=tokenizer, length=length, end_id=end_id), spans)
    packed = pieces.repartition("id", "start").mapInArrow(partial(_pack, length=length, together=together), f"{spans}, sequence_id long, offset long")
    return packed.withColumn("id", F.nullif("id", F.lit(LAST_ID))).withColumnRenamed("id", id_column)
