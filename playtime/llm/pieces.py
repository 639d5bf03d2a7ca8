"""Encoding text as sentence pieces that know the original bytes they came from, and decoding.

The model's own normalisation is applied here, so that its effect on positions is
known: at each place the longest prefix found in the compiled character map is
replaced, white space is handled as the model says, and every normalised byte records
the source bytes it stands for. The library then segments the normalised text, and
each piece is projected to its source span.

A piece holds the space sign only at its start (checked for the model), so a text
splits into words that can be segmented one by one; each process remembers words it
has met. Models without that property are segmented text by text.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtime.llm.rows import keyed, unkeyed
from playtime.llm.words import blocks, text_bytes

SPACE = "▁".encode()  # the sign that stands for a space in pieces


def read_charsmap(blob: bytes) -> dict[str, str]:
    """Source prefixes and their replacements from a model's compiled character map (a double-array trie)."""
    if not blob:
        return {}
    size = struct.unpack_from("<I", blob)[0]
    units = struct.unpack_from(f"<{size // 4}I", blob, 4)
    texts, found = blob[4 + size :], {}

    def child_base(node: int) -> int:
        unit = units[node]
        return node ^ ((unit >> 10) << ((unit & 512) >> 6))

    todo = [(0, b"")]
    while todo:
        node, prefix = todo.pop()
        base = child_base(node)
        if prefix and units[node] >> 8 & 1:
            at = units[base] & 0x7FFFFFFF
            found[prefix.decode(errors="surrogateescape")] = texts[at : texts.index(b"\0", at)].decode()
        for byte in range(1, 256):
            if base ^ byte < len(units) and units[base ^ byte] & 0x800000FF == byte:
                todo.append((base ^ byte, prefix + bytes([byte])))
    return found


class Normaliser:
    """A model's text normalisation with source alignment."""

    def __init__(self, spec) -> None:
        self.map = read_charsmap(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.longest = max(map(len, self.map), default=0)
        heads = "".join(sorted({re.escape(k[0]) for k in self.map}))
        self.heads = re.compile(f"[{heads}]") if heads else None

    def _replaced(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The text after the character map, and each byte's source span."""
        source = text.encode()
        if not (self.heads and self.heads.search(text)):
            return source, np.arange(len(source)), np.arange(1, len(source) + 1)
        out, start, end, at, byte = [], [], [], 0, 0
        while at < len(text):
            head = self.heads.search(text, at)
            plain = text[at : head.start() if head else len(text)].encode()
            out.append(plain)
            start.extend(range(byte, byte + len(plain)))
            end.extend(range(byte + 1, byte + len(plain) + 1))
            byte += len(plain)
            if not head:
                break
            at = head.start()
            taken = next((n for n in range(self.longest, 0, -1) if text[at : at + n] in self.map), 0)
            part = text[at : at + (taken or 1)]
            new, size = (self.map[part] if taken else part).encode(), len(part.encode())
            out.append(new)
            start.extend([byte] * len(new) if taken else range(byte, byte + size))
            end.extend([byte + size] * len(new) if taken else range(byte + 1, byte + size + 1))
            byte += size
            at += len(part)
        return b"".join(out), np.array(start, np.int64), np.array(end, np.int64)

    def __call__(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text with space signs, and the source span of each of its UTF-8 bytes."""
        if not text:
            return "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        data, start, end = self._replaced(text)
        if self.squeeze:
            raw = np.frombuffer(data, np.uint8)
            space = raw == 32
            keep = ~space | np.concatenate(([False], ~space[:-1]))
            last = np.flatnonzero(~space)
            keep[last[-1] + 1 if len(last) else 0 :] = False
            data, start, end = raw[keep].tobytes(), start[keep], end[keep]
        if self.prefix and data:
            data, start, end = b" " + data, np.concatenate(([0], start)), np.concatenate(([0], end))
        width = np.where(np.frombuffer(data, np.uint8) == 32, 3, 1)
        return data.replace(b" ", SPACE).decode(), np.repeat(start, width), np.repeat(end, width)


class _Segments(dict):
    """Word to its piece ids as packed 32-bit integers."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        self.normalise = Normaliser(model.normalizer_spec)
        spec = model.normalizer_spec
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = b"", False, False, False
        self.library = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.end, self.unknown = self.library.eos_id(), self.library.unk_id()
        self.width = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in model.pieces], np.int32)
        pieces = [p.piece.encode() for p in model.pieces if p.type in (p.NORMAL, p.USER_DEFINED)]
        while any(p.startswith(SPACE) for p in pieces):
            pieces = [p.removeprefix(SPACE) for p in pieces]
        self.by_word = not any(SPACE in p for p in pieces)

    def _learn(self, words: list[str]) -> None:
        """Segment the words that are not known yet, in one call of the library."""
        if len(self) > 400_000:
            self.clear()
        new = [w for w in words if w not in self]
        for word, ids in zip(new, self.library.encode(new, num_threads=1), strict=True):
            self[word] = array("i", ids).tobytes()

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of normalised texts, one after the other, and how many of their bytes each piece covers."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts = np.zeros(len(data) + 2, bool)
        if self.by_word:
            space = np.zeros(len(data) + 3, bool)
            space[3:-2] = (data[:-2] == SPACE[0]) & (data[1:-1] == SPACE[1]) & (data[2:] == SPACE[2])
            starts[:-2] = space[3:] & ~space[:-3]
        starts[np.cumsum([0, *map(len, texts)])] = True
        offsets = np.flatnonzero(starts)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).dictionary_encode()
        names, word = words.dictionary.to_pylist(), words.indices.to_numpy()
        self._learn(names)
        found = [self[w] for w in names]
        ids, size = np.frombuffer(b"".join(found), np.int32), np.array([len(f) // 4 for f in found], np.int64)
        first, width = np.cumsum(size) - size, self.width[ids]
        for odd in np.unique(np.repeat(np.arange(len(size)), size)[ids == self.unknown]):
            # An unknown piece covers what the library says.
            pieces = self.library.encode(names[odd], return_type="proto").pieces
            covered = [len(p.surface.encode()) if p.id == self.unknown else self.width[p.id] for p in pieces]
            width[first[odd] : first[odd] + size[odd]] = covered
        count = size[word]
        at = np.arange(count.sum()) + np.repeat(first[word] - np.cumsum(count) + count, count)
        return ids[at], width[at]


@lru_cache(maxsize=1)
def _segments(path: str) -> _Segments:
    return _Segments(path)


def _encode(batches: Iterator[pa.RecordBatch], model: str, end_id: bool) -> Iterator[pa.RecordBatch]:
    known = _segments(model)
    for block in blocks(batches, "text"):
        texts = block["text"].to_pylist()
        normal, start, end = zip(*(known.normalise(text or "") for text in texts), strict=True)
        normal = [n.encode() for n in normal]
        ids, width = known(normal)
        upto = np.cumsum(width)
        columns = [ids, np.concatenate(start)[upto - width], np.concatenate(end)[upto - 1]]
        last = np.searchsorted(upto, np.cumsum([len(n) for n in normal]), side="right")
        if end_id:
            size = text_bytes(block["text"])[1]
            columns = [np.insert(c, last, v) for c, v in zip(columns, (known.end, np.diff(size), np.diff(size)), strict=True)]
            last = last + np.arange(1, len(last) + 1)
        offsets = pa.array(np.concatenate(([0], last)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(c.astype(np.int32, copy=False))) for c in columns]
        yield pa.RecordBatch.from_arrays([block["doc"], block["text"], *lists], ["doc", "text", "ids", "begins", "ends"])


def encode_pieces(docs: DataFrame, model: str, end_id: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add `ids`, `begins` and `ends`: each text's piece ids and the UTF-8 byte span of each piece.

    Ids equal those of the sentencepiece library for `model` (a path that every
    executor can read), without sampling; `end_id` appends the end sign with an empty
    span. A null or empty text has no pieces but that sign. Columns of the same names
    are replaced.
    """
    rows = keyed(docs, id_column, text_column).select("doc", "text")
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, text string, ids array<int>, begins array<int>, ends array<int>"
    return unkeyed(rows.mapInArrow(partial(_encode, model=model, end_id=end_id), schema), docs, text_column, "ids", "begins", "ends")


@lru_cache(maxsize=1)
def _decoder(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def _decode(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        values, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        texts = [_decoder(model).decode(x.tolist()) for x in np.split(values, ends[:-1])] if len(ends) else []
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "decoded"])


def decode_pieces(rows: DataFrame, model: str, ids_column: str = "ids") -> DataFrame:
    """Add `decoded`, the text of each row's piece ids; null or no ids give an empty text."""
    others = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in (ids_column, "decoded")])
    packed = rows.select(others.alias("row"), F.col(f"`{ids_column}`").alias("ids"))
    schema = f"row {packed.schema['row'].dataType.simpleString()}, decoded string"
    return packed.mapInArrow(partial(_decode, model=model), schema).select("row.*", "decoded")
