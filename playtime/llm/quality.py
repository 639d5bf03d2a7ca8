"""Document quality by a factorisation machine over hashed words and text statistics.

A text's features are its lower-cased words, hashed to a fixed number of slots, and a
few statistics of its structure. The machine adds a weight per feature and, for every
pair of features, the product of two short factor vectors. The sum over all pairs
equals half the difference between the square of the summed factors and the sum of
their squares, so a text is scored in time linear in its features.

The model is trained in numpy on a bounded sample of labelled documents; all
documents are scored in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtime.llm.rows import keyed, unkeyed
from playtime.llm.words import blocks, find_words, hash_words

SLOTS = 1 << 16
STATISTICS = 11


class Features(NamedTuple):
    """Sparse rows: row `i` has features `slot[first[i]:first[i + 1]]` with their `value`s."""

    first: np.ndarray
    slot: np.ndarray
    value: np.ndarray


class Model(NamedTuple):
    """Bias, a weight per feature and a factor vector per feature."""

    bias: float
    weight: np.ndarray
    factor: np.ndarray


def _members(characters: str) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[[ord(c) for c in characters]] = 1
    return table


_CLASSES = [_members(c) for c in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&<>", "|", "!?", ".,;:")]


def features(column: pa.Array) -> Features:
    """Features of every text: unit-length word counts, then statistics between 0 and about 1."""
    words = find_words(column, lower=True)
    raw = find_words(column).data
    texts, n = len(column), np.diff(words.first)
    hashes, text = hash_words(words), words.text
    key, count = np.unique(text * SLOTS + (hashes % np.uint64(SLOTS)).astype(np.int64), return_counts=True)
    value, owner = np.sqrt(count), key // SLOTS
    norm = np.sqrt(np.bincount(owner, value**2, texts))
    value = value / norm[owner]

    size = np.bincount(text, words.end - words.start, texts)
    some = np.maximum(n, 1)
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    statistics = [np.log1p(n) / 10, size / some / 20, np.bincount(text, again, texts) / some, np.bincount(owner, minlength=texts) / some]
    place = np.concatenate((words.start[words.first[:-1][n > 0]], [len(raw)]))
    for table in _CLASSES:
        sums = np.concatenate(([0], np.cumsum(table[raw])))
        share = np.zeros(texts)
        share[n > 0] = np.diff(sums[place]) / size[n > 0]
        statistics.append(np.minimum(4 * share, 1))
    statistics.append((n == 0).astype(float))

    length = np.bincount(owner, minlength=texts) + STATISTICS
    first = np.concatenate(([0], np.cumsum(length)))
    slot, values = np.zeros(first[-1], np.int32), np.zeros(first[-1], np.float32)
    at = np.arange(len(key)) + owner * STATISTICS
    slot[at], values[at] = key % SLOTS, value
    for k, statistic in enumerate(statistics):
        slot[first[1:] - STATISTICS + k], values[first[1:] - STATISTICS + k] = SLOTS + k, statistic
    return Features(first, slot, values)


def _sums(model: Model, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores before the logistic function, summed factors per row, and each feature's scaled factor."""
    scaled = model.factor[x.slot] * x.value[:, None]
    total = np.add.reduceat(scaled, x.first[:-1])
    pairs = (total**2).sum(1) - np.add.reduceat((scaled**2).sum(1), x.first[:-1])
    return model.bias + np.add.reduceat(model.weight[x.slot] * x.value, x.first[:-1]) + pairs / 2, total, scaled


def score(model: Model, x: Features) -> np.ndarray:
    """The probability of label 1 for each row."""
    return 1 / (1 + np.exp(-np.clip(_sums(model, x)[0], -30, 30))) if len(x.first) > 1 else np.zeros(0)


def train(x: Features, label: np.ndarray, factors: int = 8, steps: int = 500, batch: int = 128, rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> Model:
    """Fit a model by stochastic gradient descent with a step size per parameter; both labels weigh the same."""
    random = np.random.default_rng(seed)
    if not len(label):
        return Model(0.0, np.zeros(SLOTS + STATISTICS, np.float32), np.zeros((SLOTS + STATISTICS, factors), np.float32))
    weight = np.where(label > 0.5, 0.5 / max(label.mean(), 1e-3), 0.5 / max(1 - label.mean(), 1e-3)) if 0 < label.mean() < 1 else np.ones(len(label))
    width = SLOTS + STATISTICS
    model = Model(0.0, np.zeros(width, np.float32), random.normal(0, 0.05, (width, factors)).astype(np.float32))
    bias, seen_weight, seen_factor = model.bias, np.full(width, 1e-6, np.float32), np.full((width, factors), 1e-6, np.float32)
    length = np.diff(x.first)
    for _ in range(-(-steps * batch // len(label))):
        order = random.permutation(len(label))
        for rows in np.split(order, range(batch, len(order), batch)):
            at = np.repeat(x.first[rows] - np.cumsum(length[rows]) + length[rows], length[rows]) + np.arange(length[rows].sum())
            part = Features(np.concatenate(([0], np.cumsum(length[rows]))), x.slot[at], x.value[at])
            raw, total, scaled = _sums(model._replace(bias=bias), part)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[rows]) * weight[rows] / len(rows)
            each = np.repeat(np.arange(len(rows)), length[rows])
            push = (error[each] * part.value).astype(np.float32)
            slots, place = np.unique(part.slot, return_inverse=True)
            step = np.bincount(place, push, len(slots)) + decay * model.weight[slots]
            seen_weight[slots] += step**2
            model.weight[slots] -= rate * step / np.sqrt(seen_weight[slots])
            push = push[:, None] * (total[each] - scaled)
            step = np.stack([np.bincount(place, push[:, k], len(slots)) for k in range(factors)], 1) + decay * model.factor[slots]
            seen_factor[slots] += step**2
            model.factor[slots] -= 0.3 * rate * step / np.sqrt(seen_factor[slots])
            bias -= rate * error.sum()
    return model._replace(bias=float(bias))


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        x = features(block["text"])
        offsets = pa.array(x.first, pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (x.slot, x.value)]
        yield pa.RecordBatch.from_arrays([block["label"], *lists], ["label", "slot", "value"])


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 6000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> Model:
    """Train on labelled documents, at most `most` of them, chosen by a hash of their id.

    That bound keeps the sample's features small enough for one process. Rows without an
    id or label are not used; without any labelled document the model scores 0.5.
    """
    label = labels.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").cast("float").alias("label")).dropna()
    chosen = label.orderBy(F.xxhash64("id"), "id", "label").limit(most)
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("label", "text").mapInArrow(_labelled, "label float, slot array<int>, value array<float>").toArrow()
    slot, value = (rows[c].combine_chunks() for c in ("slot", "value"))
    first = np.concatenate(([0], np.cumsum(slot.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64) if len(slot) else np.zeros(1, np.int64)
    return train(Features(first, slot.flatten().to_numpy(), value.flatten().to_numpy()), rows["label"].to_numpy())


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        yield pa.RecordBatch.from_arrays([block["doc"], block["text"], pa.array(score(model, features(block["text"])), pa.float64())], ["doc", "text", "score"])


def score_quality(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with `score`, the probability of good quality; null and empty texts are scored as empty."""
    rows = keyed(docs, id_column, text_column).select("doc", "text")
    scored = rows.mapInArrow(partial(_score, model=model), f"doc {rows.schema['doc'].dataType.simpleString()}, text string, score double")
    return unkeyed(scored, docs, text_column, "score")
