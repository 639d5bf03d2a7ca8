"""Scoring texts with a log-bilinear language model trained by noise-contrastive estimation.

The corpus is read in full. Exact counts of all words stay in a Spark table. Every word
gets a vector: the sum of random signs of the words before and after it over all
training text. Tasks hold a bounded table of the commonest words; all rarer ones are
learnt by their last letters, so no word's text is left out, whatever the vocabulary.
The commonest words are classes of their own, the others are grouped by their vectors.

The neural model has a vector for the class before, for the broader class before that,
and for each next class. It is fitted in numpy from exact counts of all such triples: the
products of the vectors, plus a bias, learn to tell real successors from words drawn at
random. Matrix products then normalise the probabilities over all classes. A word gets
the probability of its class times its own share of it, smoothed by one, so that with one
unseen word per class the probabilities after any context add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtime.llm.rows import LAST_ID, row_id
from playtime.llm.words import blocks, find_words, hash_words, mix
from playtime.session import materialize

END = np.uint64(0x656E64)  # stands for the end of a text among word hashes
ENDINGS = 1 << 16  # entries that rarer words share by their last three bytes
SIGNS = 16  # length of a word's vector: half for the word before it, half for the one after


class Lexicon(NamedTuple):
    """What tasks know of words: an entry for each of the commonest, by hash, then one per ending.

    `count` is 0 for endings; `group` is an entry's class and `broad` its broader class.
    """

    word: np.ndarray
    count: np.ndarray
    group: np.ndarray
    broad: np.ndarray


class Tokens(NamedTuple):
    """Hashes of the words of some texts with each text's end after them, their endings, and each text's first token."""

    word: np.ndarray
    ending: np.ndarray
    first: np.ndarray


def _tokens(column: pa.Array) -> Tokens:
    words = find_words(column, lower=True)
    first = words.first + np.arange(len(words.first))
    word, ending = np.full(first[-1], END), np.zeros(first[-1], np.int64)
    place = np.arange(len(words.start)) + words.text
    word[place] = hash_words(words)
    last = [words.data[np.maximum(words.end - k, words.start)].astype(np.uint64) << np.uint64(8 * k) for k in (1, 2, 3)]
    ending[place] = mix(last[0] | last[1] | last[2]) >> np.uint64(48)
    return Tokens(word, ending, first)


def _count_words(batches: Iterator[pa.RecordBatch], together: int = 16) -> Iterator[pa.RecordBatch]:
    """Counts of distinct words, summed over some blocks before they leave the task."""
    held: list[tuple[np.ndarray, ...]] = []

    def summed() -> pa.RecordBatch:
        words, endings, counts = map(np.concatenate, zip(*held, strict=True))
        word, where, place = np.unique(words, return_index=True, return_inverse=True)
        count = np.bincount(place, counts).astype(np.int64)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(endings[where]), pa.array(count)], ["word", "ending", "n"])

    for block in blocks(batches, "text"):
        tokens = _tokens(block["text"])
        word, where, count = np.unique(tokens.word, return_index=True, return_counts=True)
        held.append((word, tokens.ending[where], count))
        if len(held) == together:
            yield summed()
    if held:
        yield summed()


def _entries(tokens: Tokens, lexicon: Lexicon) -> np.ndarray:
    """The lexicon's entry of each token."""
    if not len(lexicon.word):
        return tokens.ending
    at = np.minimum(np.searchsorted(lexicon.word, tokens.word), len(lexicon.word) - 1)
    return np.where(lexicon.word[at] == tokens.word, at, len(lexicon.word) + tokens.ending)


def _earlier(values: np.ndarray, first: np.ndarray, back: int, end: int) -> np.ndarray:
    """The value `back` tokens before each; before a text lie ends of texts, whose value is `end`."""
    before = np.full(len(values), end, values.dtype)
    before[back:] = values[:-back]
    for start in range(back):
        at = first[:-1] + start
        before[at[at < first[1:]]] = end
    return before


def _entry_runs(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, tokens: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Entries of about `tokens` tokens at a time, with each text's first token.

    Finding and hashing words takes many bytes for each byte of text, so that is done in
    small blocks; only the entries are gathered, for sums that pay off over many tokens.
    """
    held: list[np.ndarray] = []
    lengths: list[np.ndarray] = []
    size = 0

    def joined() -> tuple[np.ndarray, np.ndarray]:
        run = np.concatenate(held), np.concatenate(([0], np.cumsum(np.concatenate(lengths))))
        held.clear()
        lengths.clear()
        return run

    for block in blocks(batches, "text"):
        found = _tokens(block["text"])
        held.append(_entries(found, lexicon))
        lengths.append(np.diff(found.first))
        size += len(found.word)
        if size >= tokens:
            size = 0
            yield joined()
    if held:
        yield joined()


def _add_signs(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    """Sums of the neighbours' signs for each entry of the lexicon; very common neighbours weigh less."""
    size = len(lexicon.count)
    bits = mix(np.concatenate((lexicon.word, np.arange(ENDINGS, dtype=np.uint64) + np.uint64(1))))
    weight = np.minimum(1, np.sqrt(lexicon.count.sum() / 1000 / (lexicon.count + 1)))
    signs = np.empty((SIGNS, size), np.float32)
    for k in range(SIGNS):
        signs[k] = np.where(bits >> np.uint64(k) & np.uint64(1), weight, -weight)
    total, times = np.zeros((SIGNS, size)), np.zeros(size, np.int64)
    end = int(_entries(Tokens(np.array([END]), np.zeros(1, np.int64), np.zeros(1)), lexicon)[0])
    for entry, first in _entry_runs(batches, lexicon):
        before = _earlier(entry, first, 1, end)
        times += np.bincount(entry, minlength=size)
        for k in range(SIGNS):
            word, neighbour = (entry, before) if k < SIGNS // 2 else (before, entry)
            total[k] += np.bincount(word, signs[k][neighbour], size)
    seen = np.flatnonzero(times)
    for some in np.array_split(seen, len(seen) // 50_000 + 1):
        sums = [pa.array(t[some]) for t in total]
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(times[some]), *sums], ["entry", "n", *(f"s{k}" for k in range(SIGNS))])


def group_vectors(vectors: np.ndarray, groups: int, steps: int = 8) -> np.ndarray:
    """The nearest of `groups` centres for each vector, by k-means from the first vectors on."""
    centres = vectors[:groups].copy()
    for _ in range(steps):
        near = np.concatenate([np.argmin((centres**2).sum(1) - 2 * part @ centres.T, 1) for part in np.array_split(vectors, len(vectors) // 20_000 + 1)])
        count = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, column, len(centres)) for column in vectors.T], 1)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres).astype(vectors.dtype)
    return near


def _triples(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, groups: int, broad: int) -> Iterator[pa.RecordBatch]:
    """How often each class follows each context, over all of a task's texts."""
    total = np.zeros(groups * broad * groups, np.int64)
    for entry, first in _entry_runs(batches, lexicon):
        cell = _contexts(entry, first, lexicon, broad) * groups + lexicon.group[entry]
        cell, n = np.unique(cell, return_counts=True)
        total[cell] += n
    cell = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])


def _contexts(entry: np.ndarray, first: np.ndarray, lexicon: Lexicon, broad: int) -> np.ndarray:
    """The context of each token: the class before it and the broader class before that."""
    end = _entries(Tokens(np.array([END]), np.zeros(1, np.int64), np.zeros(1)), lexicon)[0]
    group = _earlier(lexicon.group[entry], first, 1, lexicon.group[end])
    return group * broad + _earlier(lexicon.broad[entry], first, 2, lexicon.broad[end])


def _rare_words(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words outside the lexicon."""
    for block in blocks(batches, "text"):
        tokens = _tokens(block["text"])
        rare = np.flatnonzero(lexicon.count[_entries(tokens, lexicon)] == 0)
        text = np.searchsorted(tokens.first, rare, side="right") - 1
        order = np.lexsort((tokens.word[rare], text))
        word, text = tokens.word[rare][order], text[order]
        new = np.flatnonzero(np.concatenate(([True], (word[1:] != word[:-1]) | (text[1:] != text[:-1])))) if len(word) else order
        count = np.diff(new, append=len(word))
        yield pa.RecordBatch.from_arrays([pa.array(word[new].view(np.int64)), block["key"].take(text[new]), pa.array(count, pa.int32())], ["word", "key", "times"])


def train_triples(count: np.ndarray, size: int = 32, noise: int = 10, steps: int = 500, batch: int = 768, rate: float = 0.03, seed: int = 11) -> np.ndarray:
    """Log10 probability of each next class after each context, from counts by class before, broader class and next class.

    Noise-contrastive estimation with `noise` random words for each real one. As counts
    are at hand for whole contexts, the mean over noise words is taken exactly. Every
    step looks at `batch` contexts, drawn by how often they occur.
    """
    groups, broad, _ = count.shape
    count, random = count.reshape(groups * broad, groups), np.random.default_rng(seed)
    rows = count.sum(1)
    share = ((count.sum(0) + 1) / (rows.sum() + groups)).astype(np.float32)
    odds = np.log(noise * share)
    near, far, after = (random.normal(0, 0.1, (n, size)).astype(np.float32) for n in (groups, broad, groups))
    values = [near, far, after, np.log(share)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    weight = np.sqrt(rows + 1.0)
    weight /= weight.sum()
    for step in range(1, steps + 1):
        near, far, after, bias = values
        some = random.choice(len(rows), batch, p=weight)
        a, b = np.divmod(some, broad)
        context, seen = near[a] + far[b], count[some].astype(np.float32)
        real = 1 / (1 + np.exp(odds - context @ after.T - bias))
        total = rows[some, None].astype(np.float32)
        push = (noise * total * share * real - seen * (1 - real)) / (total + 20)
        back = push @ after
        slopes = [np.zeros_like(near), np.zeros_like(far), push.T @ context, push.sum(0)]
        np.add.at(slopes[0], a, back)
        np.add.at(slopes[1], b, back)
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for value, slope, (mean, square) in zip(values, slopes, moments, strict=True):
            slope = slope / batch + 1e-6 * value
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    near, far, after, bias = values
    score = (near[:, None] + far).reshape(-1, size) @ after.T + bias
    score -= score.max(1, keepdims=True)
    return (score - np.log(np.exp(score).sum(1, keepdims=True))) / np.float32(np.log(10))


def _score(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, chance: np.ndarray, broad: int) -> Iterator[pa.RecordBatch]:
    """What the lexicon and the model say about each text; counts of rarer words are added later."""
    for block in blocks(batches, "text"):
        tokens = _tokens(block["text"])
        entry, first = _entries(tokens, lexicon), tokens.first
        count = lexicon.count[entry]
        sums = [count > 0, np.log10(count + 1), chance[_contexts(entry, first, lexicon, broad), lexicon.group[entry]]]
        sums = [np.add.reduceat(s.astype(np.float64), first[:-1]) for s in sums]
        n = pa.array(np.diff(first))
        yield pa.RecordBatch.from_arrays([block["id"], block["key"], block["learnt"], n, *map(pa.array, sums)], ["id", "key", "learnt", "n", "known", "own", "model"])


class Model(NamedTuple):
    """A lexicon, log10 chances of a word of each class by context (before its own count), and the number of broader classes."""

    lexicon: Lexicon
    chance: np.ndarray
    broad: int


def fit_model(learnt: DataFrame, counts: DataFrame, groups: int = 512, broad: int = 16, common: int = 300_000) -> Model:
    """Fit the model to all texts of `learnt`, given the table of their word counts.

    `groups` and `broad` are the numbers of classes, `common` bounds the words that every
    task holds: those above a count that at most so many words reach.
    """
    level = F.floor(F.log2("n") * 16)
    held, least = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # some hundred levels
        held += row["count"]
        if held > common:
            break
        least = row["level"]
    top = counts.where(F.lit(False) if least is None else level >= least)
    top = top.select("word", "n").toArrow()
    word, count = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(word)
    word, count = word[order], np.concatenate((count[order], np.zeros(ENDINGS, np.int64)))
    lexicon = Lexicon(word, count, np.zeros(len(count), np.int64), np.zeros(len(count), np.int64))

    names = [f"s{k}" for k in range(SIGNS)]
    signs = learnt.mapInArrow(partial(_add_signs, lexicon=lexicon), "entry long, n long, " + ", ".join(f"{s} double" for s in names))
    signs = signs.groupBy("entry").agg(*[F.sum(c).alias(c) for c in ("n", *names)]).toArrow()
    entry, n = signs["entry"].to_numpy(), signs["n"].to_numpy()
    sums = np.stack([signs[s].to_numpy() for s in names], 1)
    usual = sums.sum(0) / max(n.sum(), 1)
    # Entries that were seen a few times stay near the usual vector.
    vectors = np.zeros((len(count), SIGNS), np.float32)
    vectors[entry] = (sums - n[:, None] * usual) / (n[:, None] + 5)
    times = np.zeros(len(count), np.int64)
    times[entry] = n
    ranked = np.lexsort((np.arange(len(count)), -times))
    single = min(groups // 2, len(word))
    own = ranked[count[ranked] > 0][:single]
    others = np.setdiff1d(ranked, own)
    others = others[np.lexsort((others, -times[others]))]
    lexicon.group[own] = np.arange(len(own))
    lexicon.group[others] = len(own) + group_vectors(vectors[others], groups - len(own))
    lexicon.broad[ranked] = group_vectors(vectors[ranked], broad)

    cells = learnt.mapInArrow(partial(_triples, lexicon=lexicon, groups=groups, broad=broad), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    triples = np.zeros(groups * broad * groups, np.int64)
    triples[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    chance = train_triples(triples.reshape(groups, broad, groups))

    # A class's words share its probability by count + 1; one more word stands for all unseen ones.
    rare = counts.where(F.lit(True) if least is None else level < least).groupBy("ending").agg(F.count("*").alias("kinds")).toArrow()
    kinds = np.concatenate((np.ones(len(word), np.int64), np.zeros(ENDINGS, np.int64)))
    kinds[len(word) + rare["ending"].to_numpy()] = rare["kinds"].to_numpy()
    whole = np.bincount(lexicon.group, times + kinds, groups) + 1
    return Model(lexicon, (chance - np.log10(whole)).astype(np.float32), broad)


def score_texts(docs: DataFrame, learn: Column, groups: int = 512, broad: int = 16, common: int = 300_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with a model learnt from those for which `learn` is true.

    Tokens are lower-cased (A-Z) words and an end sign per text. Returns the id, `learnt`,
    `n_tokens`, `n_known` (tokens that occur in the learnt texts), `train_tokens`,
    `base_score` (log10 probability by single-word counts, smoothed by one) and `score`
    (log10 probability by the model). A null or empty text is its end sign alone. Without
    learnt texts every word is equally unknown. See `fit_model` for `groups`, `broad` and
    `common`.
    """
    text = F.col(f"`{text_column}`")
    texts = docs.select(row_id(id_column).alias("id"), F.xxhash64(row_id(id_column), text).alias("key"), text.alias("text"), F.coalesce(learn, F.lit(False)).alias("learnt"))
    learnt = texts.where("learnt").select("text")
    counts = materialize(learnt.mapInArrow(_count_words, "word long, ending long, n long").groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))
    kinds, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    model = fit_model(learnt, counts, groups, broad, common)

    rare = texts.select("key", "text").mapInArrow(partial(_rare_words, lexicon=model.lexicon), "word long, key long, times int")
    own = F.col("times") * F.log10(F.col("n") + 1)
    rare = rare.join(counts, "word").groupBy("key").agg(F.sum("times").alias("more_known"), F.sum(own).alias("more_own"))
    fields = "n long, known double, own double, model double"
    scored = texts.mapInArrow(partial(_score, **model._asdict()), f"id long, key long, learnt boolean, {fields}")
    # Equal rows share a key, so what was summed over them is divided again.
    scored = scored.withColumn("copies", F.count("*").over(Window.partitionBy("key"))).join(rare, "key", "left")
    more_own = F.coalesce(F.col("more_own") / F.col("copies"), F.lit(0.0))
    return scored.select(
        F.nullif("id", F.lit(LAST_ID)).alias(id_column),
        "learnt",
        F.col("n").alias("n_tokens"),
        (F.col("known") + F.coalesce(F.col("more_known") / F.col("copies"), F.lit(0.0))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("own") + more_own - F.col("n") * log10(total + kinds + 1)).alias("base_score"),
        (F.col("model") + F.col("own") + more_own).alias("score"),
    )
