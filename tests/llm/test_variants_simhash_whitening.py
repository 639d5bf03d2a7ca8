"""Whitening, spelling variants and SimHash groups against brute force."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import re
import xxhash

from playtime.llm import queries
from playtime.llm.simhash import fingerprint, simhash_groups
from playtime.llm.variants import damaged, spelling_variants
from playtime.llm.whitening import bidiagonal, principal_directions, whiten

DOCS = "doc_id long, text string, id string, word string, fingerprint int, component int"


def documents(spark, rows):
    """Documents with extra columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, t, "x", "y", 1, 2) for i, t in rows], DOCS)


@pytest.mark.parametrize("scale", [np.ones(12), np.logspace(0, -6, 12), [5, 5, 5, 1, 1, 1, 1e-3, 0, 0, 0, 0, 0]])
def test_directions_equal_a_library_decomposition(scale):
    matrix = np.linalg.qr(np.random.default_rng(3).normal(size=(12, 12)))[0] * scale @ np.linalg.qr(np.random.default_rng(4).normal(size=(12, 12)))[0]
    diagonal, upper, right = bidiagonal(matrix)
    assert np.allclose(np.linalg.norm(right, axis=0), 1) and np.isclose((diagonal**2).sum() + (upper**2).sum(), (matrix**2).sum())
    values, vectors = principal_directions(matrix, 12)
    assert np.allclose(np.sqrt(values), np.linalg.svd(matrix, compute_uv=False), atol=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(vectors.shape[1])).max() < 1e-9
    assert np.abs(matrix.T @ matrix @ vectors - vectors * values[: vectors.shape[1]]).max() < 1e-9


def test_whitening_equals_dense_covariance(spark):
    draw = np.random.default_rng(1)
    rows = [[float(x) for x in v] for v in draw.normal(size=(60, 5)) * [3, 2, 1, 0.5, 0]]
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows + rows[:20] + odd)], "vec_id long, embedding array<double>, n int")
    got = whiten(table, components=16).collect()
    x = np.floor(64 * np.array(rows)) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(np.unique(x, axis=0).T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    expected = (x - x.mean(0)) @ vectors / np.sqrt(values)
    assert len(got) == 80 * 4 and {r.n for r in got} == {60}
    signs = {r.component: np.sign(r.whitened * expected[0, r.component - 1]) for r in got if r.vec_id == 0}
    for r in got:
        assert r.whitened * signs[r.component] == pytest.approx(expected[r.vec_id % 60, r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(np.cov(x.T, bias=True)))
        assert r.deviation == sum((60 * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id % 60], x.sum(0))) and r.identity_error < 1e-9


def test_whitening_without_different_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        assert whiten(spark.createDataFrame(rows, schema)).collect() == []


def near_words(one, two):
    if len(one) == len(two):
        return sum(a != b for a, b in zip(one, two)) == 1
    short, long = sorted((one, two), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_variants(rows, every):
    counts = Counter()
    for doc_id, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for run in re.findall("[A-Za-zÀ-ÿ]+", low):
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if every and h % every == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            if len(run) >= 7:
                counts[run] += 1
    words = {w: n for w, n in counts.items() if n >= 2}
    forms, near = {}, {}
    for w, n in words.items():
        near[w] = [v for v in words if near_words(w, v)]
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 10 * n else None
    result = set()
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        result.add((w, forms[w], root, n, len(near[w]), words.get(forms[w])))
    return result


def test_spelling_variants_equal_all_pairs(spark):
    """Made-up words of few syllables, so that many share their beginnings and endings."""
    draw = random.Random(2)
    syllables = ["tion", "ent", "ing", "a", "É", "ll", "re", "o", "ß"]
    known = ["".join(draw.choice(syllables) for _ in range(draw.randrange(3, 6))) for _ in range(150)]
    weights = [1 / (i + 1) ** 1.5 for i in range(150)]
    rows = [(i, " ".join(draw.choices(known, weights, k=400)).title()) for i in range(60)]
    rows += [(90, None), (91, ""), (92, "aaaaaaaa aaaaaaa aaaaaaaa aaaaaaa aaaaaaab aaaaaaab"), (None, "tion"), (92, "aaaaaaa")]
    rows += [(93, "chainedone " * 300 + "chainedons " * 25 + "chainedins " * 2)]
    for every in (31, 2, None):
        got = spelling_variants(documents(spark, rows), damage_every=every, dictionary=200).select("word", "form", "root", "n", "n_near", "form_n")
        expected = expected_variants(rows, every)
        assert {tuple(r) for r in got.collect()} == expected
        assert every or ("chainedins", "chainedons", "chainedone", 2, 1, 25) in expected
    assert spelling_variants(documents(spark, [(1, None), (2, "few")])).collect() == []
    assert damaged(1, "abc", 1) in ("bc", "ac", "ab")


def test_fingerprint_equals_a_count_of_bits():
    text = "One two\tTHREE four\n five One two three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert fingerprint(text.encode(), 3, 42) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert fingerprint(b" only Two ", 3, 42) == xxhash.xxh64_intdigest("only two", 42)
    assert fingerprint(b" \n", 3, 42) == 0


def brute_groups(rows, prints, distance):
    first = {i: i for i in range(len(rows))}
    for _ in rows:
        for a, b in itertools.combinations(range(len(rows)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                first[a] = first[b] = min(first[a], first[b], key=lambda i: (rows[i][0] is None, rows[i][0]))
    return [rows[first[i]][0] for i in range(len(rows))]


@pytest.mark.parametrize("limit", [1 << 15, 4])
def test_simhash_groups_equal_all_pairs(spark, limit):
    draw = random.Random(9)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(25):
        words = draw.choices(vocabulary, k=200)
        for _ in range(draw.choice([1, 1, 2, 4])):
            words[draw.randrange(200)] = draw.choice(vocabulary)
            rows.append((draw.randrange(10_000), " ".join(words)))
    rows += [(None, ""), (20_000, None), (3, "a"), (None, "a"), (3, "quite another text"), rows[0]]
    prints = [fingerprint((t or "").encode(), 3, 42) for _, t in rows]
    expected = sorted(zip([r[0] for r in rows], [f"{p:016x}" for p in prints], brute_groups(rows, prints, 6)), key=str)
    got = simhash_groups(documents(spark, rows), distance=6, limit=limit)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected
    assert len(set(brute_groups(rows, prints, 6))) < len(set(prints))


def test_queries_cover_every_row(spark):
    from tests.conftest import tables

    folder = tables("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert queries.simhash_components(spark, folder).count() == docs.count()
    whitened = queries.whitened_embeddings(spark, folder).toPandas()
    assert whitened.identity_error.max() < 1e-9 and set(whitened.component) == set(range(1, 17))
    forms = queries.spelling_forms(spark, folder).toPandas()
    assert forms.word.is_unique and (forms.n >= 2).all() and (forms.form.notna() == (forms.root != forms.word)).all()
