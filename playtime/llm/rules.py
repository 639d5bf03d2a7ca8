"""Quality rules whose cutoffs are proven not to reject good documents too often.

Each rule rejects a document when a share of its text (symbols, capitals, exclamation
marks, repeated words) is above a cutoff. Short and long texts are strata with cutoffs of
their own. One half of the labelled documents shows which cutoff of each rule separates
the labels best. The other half certifies them together: from the mildest cutoffs on, all
rules are tightened step by step towards the wanted ones, as long as an exact binomial
test rejects that a document of good quality is lost to any of them with probability
`risk` or more. Testing in a fixed order and stopping at the first failure needs no
correction among steps; the strata share the error probability equally (Bonferroni). So
with probability `1 - error`, the rules together reject at most `risk` of the good
documents of every stratum.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log, log1p, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtime.llm.rows import LAST_ID, row_id
from playtime.llm.words import blocks, find_words, hash_runs, hash_words, mix, whole_runs
from playtime.session import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations")
CUTOFFS = (0.7, 0.5, 0.35, 0.25, 0.18, 0.12, 0.08, 0.05, 0.03, 0.02, 0.01)
LONG_TEXT = 300  # words; shorter texts are a stratum of their own


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL, _CAPITAL, _EXCLAMATION = _flags(b"#*$%&|<>"), _flags(bytes(range(65, 91))), _flags(b"!")
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80  # of a character in UTF-8


def _repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _repeated_words(first: np.ndarray, hashes: np.ndarray, n: int = 3) -> np.ndarray:
    """Words of each text that lie in an `n`-word window found more than once in it."""
    place = whole_runs(first, n)
    text = np.searchsorted(first, place, side="right") - 1
    _, name, count = np.unique(hash_runs(hashes, n)[place] ^ mix(text.astype(np.uint64)), return_inverse=True, return_counts=True)
    again = place[count[name] > 1]
    covered = np.zeros(len(hashes), np.int64)
    for k in range(n):
        covered[again + k] = 1
    return np.diff(np.concatenate(([0], np.cumsum(covered)))[first])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        words = find_words(block["text"])
        offsets = np.concatenate(([0], np.cumsum(block["text"].cast(pa.binary()).fill_null(b"").to_pandas().str.len().to_numpy(np.int64))))

        def in_text(table: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(table[words.data])))[offsets])

        points = np.concatenate(([0], np.cumsum(_FIRST_BYTE[words.data])))
        chars = np.concatenate(([0], np.cumsum(points[words.end] - points[words.start])))
        columns = [
            np.diff(words.first),
            np.diff(chars[words.first]),
            in_text(_SYMBOL),
            np.array([_repeated_lines(t) for t in block["text"].to_pylist()]),
            _repeated_words(words.first, hash_words(words)),
            in_text(_CAPITAL),
            in_text(_EXCLAMATION),
        ]
        yield pa.RecordBatch.from_arrays([block["id"], *[pa.array(c, pa.int64()) for c in columns]], ["id", *COUNTS])


def _shares() -> dict[str, Column]:
    """What each rule looks at; nothing is undefined for texts without words."""
    per_char = F.greatest("word_chars", F.lit(1))
    return {
        "symbols": F.col("n_symbols") / per_char,
        "capitals": F.col("n_capitals") / per_char,
        "exclamations": F.col("n_exclamations") / per_char,
        "repeats": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    }


def loses_less(rejected: int, good: int, risk: float, error: float) -> bool:
    """Whether an exact binomial test at level `error` rules out a false rejection rate of `risk` or more."""
    if rejected >= risk * good:
        return False
    terms = (lgamma(good + 1) - lgamma(k + 1) - lgamma(good - k + 1) + k * log(risk) + (good - k) * log1p(-risk) for k in range(rejected + 1))
    return sum(map(exp, terms)) <= error


def choose_cutoffs(steps: np.ndarray, good: np.ndarray, certify: np.ndarray, times: np.ndarray, risk: float, error: float) -> list[float | None]:
    """The certified cutoff of each rule in one stratum, or None for a rule that is not used.

    A row stands for `times` labelled documents: how many cutoffs they exceed by each
    rule (a column of `steps`), their label, and whether they certify cutoffs or select them.
    """

    def part(documents: np.ndarray, rejected: np.ndarray) -> tuple[int, int]:
        return int(times[documents & rejected].sum()), int(times[documents].sum())

    tightest = len(CUTOFFS)
    wanted = []
    for step in steps.T:
        gains = [0.0]
        for k in range(tightest):
            (lost, kept), (caught, bad) = (part(~certify & label, step >= tightest - k) for label in (good, ~good))
            gains.append(caught / max(bad, 1) - 10 * lost / max(kept, 1))
        best = max(gains)
        spread = sqrt(best * (1 - best) / max(bad, 1))  # prefer the mildest cutoff within a standard error of the best
        wanted.append(next(k for k, gain in enumerate(gains) if gain >= best - spread) - 1 if best > spread else -1)
    wanted = np.array(wanted)
    chosen: list[float | None] = [None] * len(wanted)
    for reach in range(max(wanted) + 1):
        now = np.minimum(wanted, reach)
        rejected = ((steps >= tightest - now) & (wanted >= 0)).any(1)
        if not loses_less(*part(certify & good, rejected), risk, error):
            break
        chosen = [CUTOFFS[k] if k >= 0 else None for k in now]
    return chosen


def apply_rules(docs: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.1, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """Count what the rules look at in every text and judge it.

    Returns one row per document: the id, the counts of `COUNTS`, `base_failed` (under 50
    words, or over half of them in repeated three-word windows) and `kept`. Null texts
    have no words. Labels that are null or name no document are ignored; a stratum with
    too few labelled documents to certify a cutoff has no such rule.
    """
    texts = docs.select(row_id(id_column).alias("id"), F.col(f"`{text_column}`").alias("text"))
    counted = materialize(texts.mapInArrow(_count, "id long, " + ", ".join(f"{c} long" for c in COUNTS)))
    long_text = F.col("n_words") >= LONG_TEXT
    shares = _shares()

    label = labels.select(F.col(f"`{id_column}`").alias("id"), (F.col(f"`{label_column}`") > 0).alias("good")).dropna()
    steps = [sum((share > c).cast("int") for c in CUTOFFS).alias(f"step_{rule}") for rule, share in shares.items()]
    half = (F.xxhash64("id") % 2 == 0).alias("certify")
    grouped = counted.where("n_words >= 50").join(label, "id").select(long_text.alias("long"), half, "good", *steps)
    seen = grouped.groupBy(*grouped.columns).count().toPandas()  # bounded by the number of cutoffs
    rejected = F.lit(False)
    for stratum in (False, True):
        rows = seen[seen["long"] == stratum]
        columns = (rows[c].to_numpy(t) for c, t in (("good", bool), ("certify", bool), ("count", np.int64)))
        cutoffs = choose_cutoffs(rows[[f"step_{rule}" for rule in shares]].to_numpy(np.int64), *columns, risk, error / 2)
        for share, cutoff in zip(shares.values(), cutoffs, strict=True):
            if cutoff is not None:
                rejected = rejected | ((long_text == stratum) & (share > cutoff))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(F.nullif("id", F.lit(LAST_ID)).alias(id_column), *COUNTS, base.alias("base_failed"), (~base & ~rejected).alias("kept"))
