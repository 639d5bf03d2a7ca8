"""Spelling variants: words one letter apart, found through an index of variable-length grams.

* A small dictionary keeps the grams of three to five letters that many words have. The gram
  at a place of a word is the shortest one that the dictionary lacks, five letters at most,
  so frequent beginnings are split by the letters that follow.
* One edit touches only the grams that lie over it. The largest number of grams over one
  place bounds how many a word can lose; two words one edit apart hence share a gram among
  the rarest ones of each, one more than it can lose. Only these enter the index.
* Each list of the index is merged by the forms its words have without one letter, so its
  cost grows with its length and not with the number of its pairs. Pairs found are verified.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtime.llm.words import blocks, mix
from playtime.session import materialize

SHORTEST, LONGEST = 3, 5
MIN_LETTERS = LONGEST + 2  # so that at least two grams of a word survive an edit
_LETTERS = re.compile("[a-zÀ-ÿ]+")  # all of Latin-1, one byte a letter
_END = 1  # follows the last letter of a word
_LETTERS_AT_ONCE = 200_000  # of the words merged together, which bounds a task's memory
_BASE = np.uint64(0x9E3779B97F4A7C15)


def damaged(doc_id: int | None, run: str, every: int) -> str:
    """The run, without one letter in one of `every` cases chosen by document and run."""
    h = zlib.crc32(f"{doc_id}:{run}".encode())
    return run if h % every else run[: h % len(run)] + run[h % len(run) + 1 :]


def _counted(batches: Iterator[pa.RecordBatch], letters: int, every: int | None) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def rows() -> pa.RecordBatch:
        made = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        counts.clear()
        return made

    for block in blocks(batches, "text"):
        texts = pc.ascii_lower(pc.fill_null(block["text"], ""))
        for doc_id, text in zip(block["id"].to_pylist(), texts.to_pylist(), strict=True):
            for run, n in Counter(_LETTERS.findall(text)).items():
                if len(run) >= letters:
                    word = run if every is None else damaged(doc_id, run, every)
                    if len(word) >= letters:
                        counts[word] += n
        if len(counts) > 300_000:
            yield rows()
    yield rows()


def _grams(words: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's grams, one per letter, as numbers of five bytes; the word of each and its length."""
    texts = [word.encode("latin-1") for word in words.to_pylist()]
    letters = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join([text + b"\x01" for text in texts]) + bytes(LONGEST), np.uint8).astype(np.int64)
    end = np.repeat(np.cumsum(letters + 1), letters)
    word = np.repeat(np.arange(len(texts)), letters)
    start = np.arange(len(word)) + word  # one end mark per earlier word
    gram, length = np.zeros(len(word), np.int64), np.zeros(len(word), np.int64)
    open_ = np.ones(len(word), bool)
    for size in range(1, LONGEST + 1):
        inside = open_ & (start + size <= end)
        gram[inside] += data[(start + size - 1)[inside]] << (8 * (LONGEST - size))
        length[inside] += 1
        open_ = inside
        if size >= SHORTEST and len(frequent):
            open_ = inside & (frequent[np.minimum(np.searchsorted(frequent, gram), len(frequent) - 1)] == gram)
        elif size >= SHORTEST:
            break
    return gram, word, length


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all grams of three to five letters, and of the shorter ones that end a word."""
    for batch in batches:
        texts = [word.encode("latin-1") + b"\x01" + bytes(LONGEST) for word in batch["word"].to_pylist()]
        data = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
        found = []
        for size in range(2, LONGEST + 1):
            gram = sum(data[k : len(data) - LONGEST + k] << (8 * (LONGEST - 1 - k)) for k in range(size))
            inside = np.logical_and.reduce([data[k : len(data) - LONGEST + k] > _END for k in range(size - 1)])
            last = data[size - 1 : len(data) - LONGEST + size - 1]
            inside &= last >= _END if size >= SHORTEST else last == _END
            found.append(gram[inside])
        grams, n = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])


def _index(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, count: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows (gram, word, n): every word under its rarest grams, one more than an edit can touch."""
    for batch in batches:
        gram, word, length = _grams(batch["word"], frequent)
        if not len(word):
            continue
        start = np.arange(len(word)) + word
        change = np.zeros(int(start[-1]) + LONGEST + 3, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + length, -1)
        over = np.cumsum(change)  # grams over each letter and end mark
        first = np.flatnonzero(np.concatenate(([True], np.diff(word) != 0)))
        touched = np.maximum.reduceat(over[: int(start[-1]) + 2], start[first])
        known = np.minimum(np.searchsorted(frequent, gram), max(len(frequent) - 1, 0))
        rank = np.where(frequent[known] == gram, count[known], 0) if len(frequent) else np.zeros(len(gram), np.int64)
        order = np.lexsort((start, gram, rank, word))
        place = np.arange(len(word)) - np.repeat(first, np.diff(np.append(first, len(word))))
        chosen = order[place <= touched[word]]
        pairs = np.unique(np.stack([word[chosen], gram[chosen]]), axis=1)
        rows = pa.array(pairs[0])
        yield pa.RecordBatch.from_arrays([pa.array(pairs[1]), batch["word"].take(rows), batch["n"].take(rows)], ["gram", "word", "n"])


def _places(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of several runs of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _all_with_all(members: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within groups that follow one another. Members of a group differ in one letter at
    one place, so a group is no larger than the alphabet."""
    each = np.repeat(sizes, sizes)
    start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(members, each), members[np.repeat(start, each) + _places(each)]


def _merge(gram: np.ndarray, words: pa.Array, n: pa.Array) -> Iterator[pa.RecordBatch]:
    """Pairs of words of one list that are equal without one letter, both ways round."""
    texts = [word.encode("latin-1") for word in words.to_pylist()]
    letters = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    word = np.repeat(np.arange(len(texts)), letters)
    first = np.cumsum(letters) - letters
    place = np.arange(len(data)) - first[word]
    powers = np.full(int(letters.max()) + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    left = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(data) * powers[place + 1])))
    right = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(data) * powers[place])))
    last = first + letters
    at = np.arange(len(data))
    salt = mix(gram.view(np.uint64) + np.uint64(1))
    whole = left[last] - left[first] + salt
    without = (left[at] - left[first[word]]) + (right[last[word]] - right[at + 1]) + salt[word]
    around = mix(without + mix(place.astype(np.uint64) + np.uint64(7)))
    at_once = np.uint64(1 + len(data) // _LETTERS_AT_ONCE)
    for part in range(int(at_once)):  # words that are near have a key in the same part
        # A replaced letter: the same rest around the same place.
        chosen = np.flatnonzero(around % at_once == part)
        chosen = chosen[np.argsort(around[chosen], kind="stable")]
        starts = np.flatnonzero(np.concatenate(([True], np.diff(around[chosen]) != 0)))
        size = np.diff(np.append(starts, len(chosen)))
        one, two = _all_with_all(word[chosen][np.repeat(size > 1, size)], size[size > 1])
        # A missing letter: the rest of one word is another word.
        chosen = np.flatnonzero(without % at_once == part)
        chosen = chosen[np.argsort(without[chosen], kind="stable")]
        low, high = (np.searchsorted(without[chosen], whole, side) for side in ("left", "right"))
        short = np.repeat(np.arange(len(texts)), high - low)
        long = word[chosen][np.repeat(low, high - low) + _places(high - low)]
        pairs = np.unique(np.concatenate((one * len(texts) + two, short * len(texts) + long, long * len(texts) + short)))
        one, two = pairs // len(texts), pairs % len(texts)
        one, two = pa.array(one[one != two]), pa.array(two[one != two])
        yield pa.RecordBatch.from_arrays([words.take(one), words.take(two), n.take(two)], ["word", "near", "near_n"])


def _near(batches: Iterator[pa.RecordBatch], limit: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Merge the lists of a partition, sorted by gram; short lists are merged together."""
    held: list[pa.RecordBatch] = []
    size = 0

    def merged() -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        return _merge(rows["gram"].to_numpy(), rows["word"].combine_chunks(), rows["n"].combine_chunks())

    for batch in batches:
        if not batch.num_rows:
            continue
        gram = batch["gram"].to_numpy()
        cut = int(np.searchsorted(gram, gram[-1]))  # the last list may go on in the next batch
        if size + cut > limit and (cut or gram[0] != held[-1]["gram"][-1].as_py()):
            if cut:
                held.append(batch.slice(0, cut))
            yield from merged()
            held, size = [batch.slice(cut)], batch.num_rows - cut
        else:
            held.append(batch)
            size += batch.num_rows
    if held:
        yield from merged()


def _roots(forms: DataFrame) -> DataFrame:
    """The last form reached from every word that has one. A form is far more frequent than
    its word, so ways are short; each round doubles the steps taken."""
    jumps = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumps = materialize(jumps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not jumps.where("moved").limit(1).count():
            return jumps.drop("moved")
        jumps = jumps.drop("moved")


def spelling_variants(
    docs: DataFrame, letters: int = MIN_LETTERS, occurrences: int = 2, ratio: int = 10, damage_every: int | None = None,
    dictionary: int = 20_000, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Words of all texts with the frequent word each is a variant of.

    A word is a run of Latin letters (A-Z folded) with at least `letters` letters that occurs
    `occurrences` times or more. Two words are near if one inserted, deleted or replaced
    letter tells them apart. A word's `form` is its most frequent near word (the first in
    code-point order of several), if that occurs `ratio` times as often or more; `root`
    follows forms to the last one. Also returned: `n` (occurrences), `n_near` and `form_n`.
    Null and empty texts have no words; without words the result is empty.

    `damage_every` first drops a letter from one of so many runs, chosen by document and run,
    which plants variants to measure with. The gram dictionary holds grams more frequent
    than one part in `dictionary` of all, so it has at most four times that many entries.
    """
    if letters < MIN_LETTERS:
        raise ValueError(f"words need at least {MIN_LETTERS} letters")
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    counted = texts.mapInArrow(partial(_counted, letters=letters, every=damage_every), "word string, n long")
    words = materialize(counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences))
    grams = materialize(words.mapInArrow(_frequencies, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")))
    total = grams.agg(F.sum("n")).first()[0] or 0
    kept = sorted(tuple(r) for r in grams.where(F.col("n") > max(total / dictionary, 50)).collect())
    frequent, count = np.array([g for g, _ in kept], np.int64), np.array([n for _, n in kept], np.int64)
    index = words.mapInArrow(partial(_index, frequent=frequent, count=count), "gram long, word string, n long")
    lists = index.repartition("gram").sortWithinPartitions("gram")
    found = lists.mapInArrow(_near, "word string, near string, near_n long").distinct()
    near = found.where(F.levenshtein("word", "near") == 1).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    form = (F.col("best.n") * -1 >= F.col("n") * ratio)
    formed = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form, F.col("best.near")).alias("form"), F.when(form, -F.col("best.n")).alias("form_n"),
    ))
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
