"""Corpus operators against brute force, exact libraries and odd input. All texts here are made up."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playtime.llm import html, language, lines, minhash, packing, pieces, quality, rules, substrings, words
from playtime.llm.components import connected_components
from playtime.llm.fingerprints import fingerprint_documents, fingerprint_edits, fingerprints, likeness

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, copy int, n_words string"


def prose(seed, n):
    return random.Random(seed).choices([a + b + c for a in "bdgk" for b in "aeiou" for c in ("n", "r", "st", "é")], k=n)


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 140) for i in range(12)]
    near = base[0][:60] + ["new"] + base[0][61:]
    passage = prose(99, 70)
    found = [" ".join(x) for x in base] + [" ".join(near), " ".join(base[0]), re.sub("[a-z]", lambda m: m[0].upper(), "  ".join(base[3]))]
    found += [" ".join(prose(50 + i, 30) + passage + prose(70 + i, 30)) for i in range(6)]
    return [*found, "", None, "one", "one", " \n\t", "a b c", "same " * 400, "\n".join([" ".join(base[5][:20])] * 3)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(texts)] + [(None, texts[1], None, None, None), (4, texts[4], "x", 1, "y"), (4, texts[4], "x", 1, "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_words_match_the_pattern():
    column = pa.array(["a b  c\n d", "", None, "x", " é\x0b\x85q r ", "end"])
    found = words.find_words(column)
    got = [bytes(found.data[a:z]).decode() for a, z in zip(found.start, found.end, strict=True)]
    assert got == [w for t in column.to_pylist() for w in WORD.findall(t or "")]
    assert np.diff(found.first).tolist() == [len(WORD.findall(t or "")) for t in column.to_pylist()]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, 200 + i) for i in range(50)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys([100, *range(200, 250)], 100)}


@pytest.mark.parametrize("largest", [10_000, 2])  # the second sends every shared passage the way of widespread ones
def test_repeats_are_cut_as_by_brute_force(docs, largest):
    rows = [(r.doc_id if r.doc_id is not None else 1 << 62, WORD.findall(r.text or "")) for r in docs.collect()]
    owner = {}
    for i, w in rows:
        for p in range(len(w) - 49):
            key = tuple(w[p : p + 50])
            owner[key] = min(owner.get(key, i), i)
    want = []
    for i, w in rows:
        gone = {p + k for p in range(len(w) - 49) if owner[tuple(w[p : p + 50])] < i for k in range(50)}
        want.append((i, len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    out = substrings.remove_repeats(docs, largest=largest)
    assert out.columns == ["doc_id", "text", "id", "copy", "n_words", "n_removed"]
    got = [(r.doc_id if r.doc_id is not None else 1 << 62, r.n_removed, " ".join(WORD.findall(r.text or ""))) for r in out.collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("common", [50, 1])  # the second treats every shared hash as widespread
def test_near_duplicates_are_those_of_brute_force(docs, common):
    sets, parent = {}, {}
    for r in docs.where("doc_id is not null").dropDuplicates().collect():
        w = WORD.findall((r.text or "").lower())
        sets[r.doc_id] = {tuple(w[p : p + 5]) for p in range(len(w) - 4)} or ({tuple(w)} if w else set())
        parent[r.doc_id] = r.doc_id
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    out = minhash.near_duplicates(docs, common=common, block=400)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out.collect()}
    assert got.pop(None)[1:] == (1, False)
    assert got == {i: (len(sets[i]), parent[i], parent[i] == i) for i in sets}


def test_near_equal_lines_keep_the_first(spark):
    line = " ".join(prose(1, 40))
    rows = [(1, f"{line}\nown words of the first text here"), (2, f"head\n{line}x\ntail"), (3, f"{line}\n{line}"), (4, "two words\ntwo words"), (5, None)]
    out = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(out.collect()) == [(1, rows[0][1], 0), (2, "head\ntail", 1), (3, "", 2), (4, "two words", 1), (5, None, 0)]


def test_short_lines_and_lines_without_spaces_are_deduplicated(spark):
    chinese = "这是一行没有空格的文字它很长但是只算一个词所以也要去掉重复的部分"
    rows = [(1, f"Les.\n\n{chinese}\n \nNo."), (2, f"Les.\n\n{chinese}。\n \nYes."), (3, "Les\nNo.\n")]
    out = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(out.collect()) == [(1, rows[0][1], 0), (2, "\n \nYes.", 2), (3, "Les\n", 1)]


@pytest.mark.parametrize(("few", "block"), [(16, 1_000_000), (1, 20_000)])  # the second compares every band in blocks
def test_alike_lines_are_found_among_many_of_one_template(spark, few, block):
    template = prose(7, 40)

    def filled(seed):
        line = list(template)
        for place, word in zip(random.Random(seed).sample(range(40), 6), prose(seed + 5000, 6), strict=True):
            line[place] = word * 2
        return " ".join(line)

    texts = [filled(i) for i in range(400)]
    texts += [f"{t} {' '.join(prose(i + 9000, 9))}" for i, t in enumerate(texts[:100])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = lines.remove_repeated_lines(docs, few=few, block=block).where("n_lines_removed > 0").collect()
    assert sorted(r.doc_id for r in out) == list(range(400, 500))


def test_fingerprints_follow_content(docs, texts):
    long = " ".join(prose(5, 3000))
    one, shifted, other = fingerprints([long, "some words before " + long, " ".join(prose(6, 3000))])
    assert likeness(one[None], shifted[None])[0] > 0.9 > 0.2 > likeness(one[None], other[None])[0]
    assert (fingerprints([long])[0] == one).all()
    got = fingerprint_documents(docs).collect()
    assert len(got) == docs.count() and len({r.fingerprint for r in got if r.doc_id in (0, 13)}) == 1
    edits = fingerprint_edits(docs).where("doc_id > 4").collect()
    follows = {i: (texts[i - 1] or "") for i in range(5, len(texts))}
    for r in edits:
        text = texts[r.doc_id] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + follows[r.doc_id][:cut]
        assert r.n_chars == len(text) and r.near_edited == likeness(*fingerprints([text, edited])[:, None])[0]


def test_quality_model_learns_held_out_labels(spark):
    rows = [(i, " ".join(prose(i, 60) if i % 3 else [w + "###" for w in prose(i, 60)]), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame([*rows, (900, None, None), (None, "text", 1)], "doc_id long, text string, quality int")
    model = quality.fit_quality(table.select("doc_id", "text"), table.where("doc_id < 200").select("doc_id", "quality"))
    scored = quality.score_quality(table, model).collect()
    assert all((r.score >= 0.5) == bool(r.quality) for r in scored if r.doc_id and 200 <= r.doc_id < 300)
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored)


def test_pairwise_scores_equal_the_sum_over_all_pairs():
    random_ = np.random.default_rng(3)
    model = quality.Model(0.1, random_.normal(size=quality.SLOTS + quality.STATISTICS), random_.normal(size=(quality.SLOTS + quality.STATISTICS, 4)))
    x = quality.features(pa.array(["some words and some more words"]))
    pairs = sum(model.factor[a] @ model.factor[b] * u * v for i, (a, u) in enumerate(zip(x.slot, x.value, strict=True)) for b, v in list(zip(x.slot, x.value, strict=True))[:i])
    want = 1 / (1 + np.exp(-(0.1 + model.weight[x.slot] @ x.value + pairs)))
    assert quality.score(model, x)[0] == pytest.approx(want, rel=1e-4)


def test_rules_are_certified_exactly():
    assert not rules.loses_less(0, 50, 0.05, 0.01)  # 0.95 ** 50 = 0.077
    assert rules.loses_less(0, 90, 0.05, 0.01)  # 0.95 ** 90 = 0.0099


def test_rules_are_certified_together():
    """Each of two rules alone loses few good documents; both lose too many unless one stays mild."""
    top = len(rules.CUTOFFS)
    rows = [((0, 0), True, 900), ((2, 0), True, 30), ((0, 2), True, 30), ((top, 0), False, 200), ((0, top), False, 200)]
    steps = np.array([r[0] for r in rows] * 2)
    good = np.array([r[1] for r in rows] * 2)
    certify = np.arange(len(steps)) >= len(rows)
    times = np.array([r[2] for r in rows] * 2)
    assert rules.choose_cutoffs(steps, good, certify, times, 0.05, 0.1) == [rules.CUTOFFS[0]] * 2
    assert rules.choose_cutoffs(steps, good, certify, times // 30, 0.05, 0.1) == [None, None]  # too few labels to certify anything
    # Good documents lost only in the certifying half hold the rules back before that step.
    steps[len(rows) + 1] = steps[len(rows) + 2] = (top, top)
    assert rules.choose_cutoffs(steps, good, certify, times, 0.05, 0.1) == [None, None]


def test_rules_reject_what_labels_show(spark):
    """Made-up texts: those full of symbols are labelled bad, and go; capitals are no sign of either."""
    pick = random.Random(3)
    text = lambda i: " ".join(w + "#" * (i % 5 == 0) for w in (w.title() if i % 2 else w for w in pick.choices(prose(1, 400), k=60)))
    table = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    labels = table.select("doc_id", F.when(F.col("doc_id") % 5 == 0, 0).otherwise(1).alias("quality"))
    for r in rules.apply_rules(table, labels).collect():
        assert r.n_symbols == (60 if r.doc_id % 5 == 0 else 0)
        assert r.kept == (r.doc_id % 5 > 0 and not r.base_failed)


def test_counts_of_rules(spark, docs):
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    for r in rules.apply_rules(docs, labels).join(docs.select("doc_id", "text").dropDuplicates(["doc_id"]), "doc_id").collect():
        w = WORD.findall(r.text or "")
        windows = Counter(zip(w, w[1:], w[2:], strict=False))
        again = {p + k for p in range(len(w) - 2) if windows[tuple(w[p : p + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert r.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w)) and r.kept == (not r.base_failed)


def test_page_text():
    page = """<!doctype html><html><head><title>T</title><script>var a = "</p>";</script></head><body class="has-sidebar">
    <header><a href="/">Home</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
    <div class="cookie-notice">We use cookies here.</div>
    <article><header><h1>Head &amp; line</h1></header><p>First <b>bold</b>&nbsp;text<br>goes\n on.<p>Short.</p>
    <div class="ad">Buy now, this is a long advert with many words in it.</div><form><label>Mail</label><input></form>
    <section id="comments"><p>A reader comment that is as long as a paragraph of text.</p></section></article>
    <aside><p>Read more of this.</p></aside><footer>&copy; someone</footer><p"""
    assert html.main_text(page) == "Head & line\n\nFirst bold text goes on.\n\nShort."
    assert html.main_text(None) == html.main_text("") == html.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content has-sidebar"><nav><a href="/">Home</a></nav><article>{}</article>{}</div>',
        '<nav><a href="/">Home</a></nav><article><div class="post share-enabled">{}</div>{}</article>',
        '<main><div class="post share-enabled"><article>{}</article></div>{}</main>',
        '<div class="content has-sidebar"><div>{}</div>{}</div>',
    ],
)
def test_names_of_wrappers_do_not_hide_the_article(page):
    text = [" ".join(prose(i, 40)) for i in range(3)]
    comments = '<div class="comments"><article class="comment">A reader says that this is good.</article></div>'
    assert html.main_text(page.format("".join(f"<p>{t}</p>" for t in text), comments)) == "\n\n".join(text)


def test_pieces_equal_the_library_and_know_their_source(spark, docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path, add_eos=True)
    odd = docs.select("doc_id", "text").union(spark.createDataFrame([(500, " a▁b  😀 \n</s> 漢字 ")], "doc_id long, text string"))
    for r in pieces.decode_pieces(pieces.encode_pieces(odd, path), path).collect():
        data = r["text"].encode() if "text" in r and r["text"] else b""
        assert r.decoded == library.decode(library.encode(data.decode()))
        assert r.ends[-1:] == r.begins[-1:] if not data else r.begins[-1] == len(data)
    for r in pieces.encode_pieces(odd, path).where("text is not null").collect():
        data = r.text.encode()
        assert r.ids == library.encode(r.text)
        assert b"".join(data[a:z] for a, z in zip(r.begins, r.ends, strict=True)) == data


def test_normaliser_uses_the_compiled_map():
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    normalise = pieces.Normaliser(spec)
    for text in ("ﬁne ① ｶﾞ text", "éa", "plain"):
        normal, start, end = normalise(text)
        assert normal == library.normalize(text)
        assert len(start) == len(end) == len(normal.encode()) and end[-1] == len(text.encode())


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, length=64).collect()
    sequences, pieces_of = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces_of[r.doc_id].append(r)
    for placed in sequences.values():
        ends = [0]
        for offset, length in sorted(placed):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    for d in docs.where("doc_id is null or doc_id != 4").collect():
        ids = np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(pieces_of[d.doc_id], key=lambda r: r.start)
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.checksum for r in own)


def test_best_fit_decreasing_takes_the_tightest_window():
    window, offset = packing.best_fit_decreasing(np.array([5, 6, 4, 3, 2]), 10)
    assert window.tolist() == [1, 0, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def test_language_scores_equal_counts(docs):
    rows = [(r.doc_id, [*WORD.findall((r.text or "").lower()), None]) for r in docs.collect()]
    count = Counter(w for i, ws in rows if i is not None and i % 2 for w in ws)
    total = sum(count.values())
    want = sorted((str(i), len(w), sum(count[x] > 0 for x in w), total, round(sum(np.log10((count[x] + 1) / (total + len(count) + 1)) for x in w), 6)) for i, w in rows)
    out = language.score_texts(docs, F.col("doc_id") % 2 == 1, groups=8, common=10).collect()  # most words take the way of rare ones
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in out) == want


@pytest.mark.parametrize("common", [10, 300_000])  # with the first, most words are learnt by their endings
def test_language_model_gives_each_context_one_whole_probability(docs, common):
    """Scores equal a plain sum over tokens, and all known words and one unseen per class add up to one."""
    rows = [[*WORD.findall((r.text or "").lower())] for r in docs.collect()]
    count = Counter(w for ws in rows for w in [*ws, None])
    learnt = docs.select("text")
    counts = learnt.mapInArrow(language._count_words, "word long, ending long, n long").groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))
    lexicon, chance, broad = language.fit_model(learnt, counts, 8, 3, common)
    known = [w for w in count if w is not None]
    entry = language._entries(language._tokens(pa.array([" ".join(known)])), lexicon)
    of = dict(zip([*known, None], entry.tolist(), strict=True))
    share = np.bincount(lexicon.group[entry], [count[w] + 1 for w in [*known, None]], 8) + 1
    assert np.allclose((10.0**chance) @ share, 1, atol=1e-4)

    want = []
    for ws in rows:
        history, total = [None, None], 0.0
        for w in [*ws, None]:
            context = lexicon.group[of[history[-1]]] * broad + lexicon.broad[of[history[-2]]]
            total += chance[context, lexicon.group[of[w]]] + np.log10(count[w] + 1)
            history.append(w)
        want.append(total)
    scores = language.score_texts(docs, F.lit(True), 8, 3, common).collect()
    assert np.allclose(sorted(r.score for r in scores), sorted(want), atol=1e-3)


@pytest.mark.parametrize("step", ["signs", "triples"])
def test_language_model_takes_bounded_memory_over_many_texts(step):
    """Made-up texts of 16 MB in one batch; what a task holds of them at a time is a small part."""
    texts = pa.RecordBatch.from_arrays([pa.array([" ".join(f"w{(i * k) % 997}" for k in range(2000)) for i in range(1, 1700)])], ["text"])
    size = language.ENDINGS
    lexicon = language.Lexicon(np.zeros(0, np.uint64), *(np.zeros(size, np.int64) for _ in range(3)))
    run = partial(language._add_signs, lexicon=lexicon) if step == "signs" else partial(language._triples, lexicon=lexicon, groups=8, broad=2)
    small = texts.slice(0, 1)
    assert sum(sum(b["n"].to_pylist()) for b in run(iter([small]))) == 2001  # also makes what is kept between calls
    tracemalloc.start()
    try:
        seen = sum(sum(b["n"].to_pylist()) for b in run(iter([texts])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert seen == 1699 * 2001
    assert peak < 150e6, peak


def test_language_model_learns_the_order_of_words_it_was_not_shown(spark):
    """Made-up texts in which each kind of word follows another; held-out ones score above single-word counts."""
    pick = random.Random(5)
    kinds = [[f"{a}{i}{a}" for i in range(40)] for a in "xyz"]
    texts = [" ".join(pick.choice(kinds[k % 3]) for k in range(90)) for _ in range(120)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = [r for r in language.score_texts(table, F.col("doc_id") % 4 > 0, groups=16).collect() if not r.learnt]
    assert len(held_out) == 30 and all(r.score > r.base_score + 0.3 * r.n_tokens for r in held_out)


def test_empty_tables(spark, docs):
    empty = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    folder = os.environ["TOKENIZER_DIR"]
    for out in (
        substrings.remove_repeats(empty),
        minhash.near_duplicates(empty),
        lines.remove_repeated_lines(empty),
        fingerprint_edits(empty),
        quality.score_quality(empty, quality.fit_quality(empty, labels)),
        rules.apply_rules(empty, labels),
        html.extract_text(empty, "text"),
        pieces.encode_pieces(empty, os.path.join(folder, "piece_bpe_32k.model")),
        packing.pack_documents(empty, os.path.join(folder, "word_bpe_49k.json")),
        language.score_texts(empty, F.lit(True)),
    ):
        assert out.count() == 0


def test_near_duplicates_of_rows_without_an_id_stay_apart(spark):
    """Two unlike documents, each with a near copy that has no id, and an id used for two texts."""
    one, two, three = ([*prose(seed, 140)] for seed in (201, 202, 203))
    copy = lambda words: " ".join([*words[:70], "changed", *words[71:]])
    rows = [(1, " ".join(one)), (2, " ".join(two)), (None, copy(one)), (None, copy(two)), (7, copy(two)), (7, " ".join(three)), (7, " ".join(three))]
    table = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA)
    found = {(r.doc_id, r.component_id) for r in minhash.near_duplicates(table).collect()}
    assert found == {(1, 1), (2, 2), (None, 1), (None, 2), (7, 2), (7, 7)}
    kept = minhash.first_of_groups(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [rows[0], rows[1], rows[5]]


def test_packing_uses_the_ids_of_special_tokens(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a <|endoftext|> b", "a<|startoftext|>b c", "A <|ENDOFTEXT|>", "<|endoftext", "caf\u00e9<|endoftext|>"]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    tokenizer = Tokenizer.from_file(path)
    ids = [np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4") for t in texts]
    assert {r.doc_id: r.checksum for r in rows} == {i: zlib.crc32(x.tobytes()) for i, x in enumerate(ids)}


def test_every_pipeline_stage_on_missing_and_repeated_ids(spark):
    """Runs the whole pipeline over the odd tables; near copies go and unlike texts stay."""
    import corpus_pipeline
    from tests.conftest import tables

    folder = tables("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    extra = docs.limit(40).withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.reverse("text"))
    docs, before = docs.union(extra).union(docs.limit(3)), None
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        if name != "packing":
            assert docs.count() > 0 and (before is None or docs.columns == before)
            before = docs.columns
    assert docs.agg(F.sum("length")).first()[0] > 0
