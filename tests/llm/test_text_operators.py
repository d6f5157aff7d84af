"""Text operators against brute-force versions and round trips, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import tracemalloc
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from branchlens.llm import components, decontamination, language, near_duplicates, packing, repeated_text, token_counts

WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi", "sü") for b in ("ra", "te", "no") for c in ("n", "s", "", "dé")]
SCHEMA = "doc_id long, text string, shingle string, node int"


def _texts() -> list[tuple]:
    """Copies, near copies, shared passages, and texts that are null, empty, blank, short or very long; extra columns clash with internal names."""
    rng = random.Random(4)
    say = lambda n: " ".join(rng.choices(WORDS, k=n))
    base, passage = say(120), say(25)
    texts = [base, base, base.upper(), None, "", " \n\t ", "one", "one two", "one two", "...", "one two three"]
    for k in range(12):
        words = base.split()
        words[rng.randrange(120)] = f"edit{k}"
        texts.append(" ".join(words))
    texts += [f"{say(30)} {passage} {say(20)}" for _ in range(6)] + [say(rng.randint(3, 60)) for _ in range(15)] + [say(9000), "a" * 400, "a" * 300]
    return [(i * 3 + 1, t, "x", 7) for i, t in enumerate(texts)] + [(4, base, "x", 7)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(4).cache()


def _groups_by_all_pairs(texts: dict[int, str | None], words: int, percent: int) -> set[tuple]:
    """Near-duplicate groups from comparing every pair of texts."""
    sets = {}
    for doc_id, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if group[a] != group[b] and x and y and 100 * len(x & y) >= percent * len(x | y):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicate_groups_equal_all_pairs(docs):
    found = near_duplicates.near_duplicate_groups(docs, words=3, threshold=Fraction(85, 100)).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == _groups_by_all_pairs({i: t for i, t, *_ in _texts()}, 3, 85)


def test_near_duplicates_shuffle_the_given_texts_once(docs, monkeypatch):
    from_docs, stored = [], near_duplicates.stored

    def recording(df, name):
        if "InMemoryTableScan" in df._jdf.queryExecution().executedPlan().toString():
            from_docs.append(name)
        return stored(df, name)

    monkeypatch.setattr(near_duplicates, "stored", recording)
    near_duplicates.near_duplicate_groups(docs, words=3, threshold=Fraction(85, 100))
    assert from_docs == ["sketches", "texts"]


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_copies_around_the_threshold_are_linked_like_all_pairs(spark, words, percent):
    """Copies of one text with own edits, edits that few or many of them share, and missing ends."""
    rng = random.Random(words)
    base = rng.choices(WORDS, k=150)
    common = [(rng.randrange(150), f"common{k}") for k in range(8)]
    texts = {}
    for i in range(400):
        copy = list(base)
        for at, word in rng.sample(common, rng.randrange(4)):
            copy[at] = word
        for _ in range(rng.randrange(12)):
            copy[rng.randrange(150)] = f"own{rng.randrange(2000)}"
        texts[i] = " ".join(copy[: 150 - rng.choice((0, 0, 5, 20, 60))])
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(rows, words=words, threshold=Fraction(percent, 100)).collect()
    expected = _groups_by_all_pairs(texts, words, percent)
    assert 20 < sum(kept for *_, kept in expected) < 380
    assert {tuple(r) for r in found} == expected


def test_most_copies_that_are_not_similar_enough_are_never_paired(spark, monkeypatch):
    """All copies change the same few places in ways that others share, so no copy has a rare shingle."""
    rng, found, across = random.Random(5), [], near_duplicates._across
    monkeypatch.setattr(near_duplicates, "_across", lambda *given: found.append(across(*given)) or found[0])
    texts = []
    for _ in range(400):
        words = [f"w{i}" for i in range(150)]
        for place in rng.sample(range(3, 147, 5), 7):
            words[place] = f"x{rng.randrange(5)}"
        texts.append(" ".join(words))
    texts += [texts[7] + " end", texts[7] + " end of it", texts[90].replace("w149", "end")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(docs, words=3, threshold=Fraction(85, 100)).collect()
    assert {tuple(r) for r in groups} == _groups_by_all_pairs(dict(enumerate(texts)), 3, 85)
    assert found[0].count() < len(texts) ** 2 / 8  # a quarter of all pairs


def test_signature_bounds_drop_a_pair_at_the_threshold_rarely():
    rng = np.random.default_rng(1)
    bounds = near_duplicates.least_matches(0.85, 120, 1e-6)
    matches = rng.random((20_000, 120)) < 0.85
    assert all((matches[:, :n].sum(axis=1) >= least).all() for n, least in bounds)
    assert bounds[-1][1] > 40


def test_repeated_strings_are_cut_from_all_but_the_smallest_document(docs):
    rows = [(i, (t or "").encode()) for i, t, *_ in _texts()]
    first: dict[bytes, int] = {}
    for i, b in rows:
        for k in range(len(b) - 49):
            first[b[k : k + 50]] = min(i, first.get(b[k : k + 50], i))
    expected = set()
    for i, b in rows:
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if first[b[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected.add((i, len(b), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(b, gone) if not g)).hexdigest()))
    found = repeated_text.remove_repeats(docs).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected


def test_texts_with_very_long_blanks_are_counted_and_packed(spark, scratch_dir):
    spec = token_counts.read_tokenizer("byte_bpe_50k.json")
    text = "a" + " " * 1_100_000 + "b\n" + "\n\t" * 60_000
    expected = len(Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert token_counts.count_tokens(docs, spec, os.path.join(scratch_dir, "cache")).first().n_tokens == expected
    packed = packing.pack_documents(docs, spec).selectExpr("sum(n_tokens) AS n").first().n
    assert packed == expected


def test_token_counts_equal_the_library_and_are_cached(docs, scratch_dir):
    spec = token_counts.read_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    cache = os.path.join(scratch_dir, "cache")
    odd = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(900, "a<|endoftext|>b  \n c"), (901, "漢字 😀\x1c ' s")], "doc_id long, text string"))
    found = token_counts.count_tokens(odd, spec, cache, limit=100).collect()
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    assert len(found) == odd.count()
    for r in found:
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 100)
    stored = docs.sparkSession.read.parquet(cache)
    before = stored.count()
    assert before == len(set(texts.values()))
    more = odd.union(docs.sparkSession.createDataFrame([(902, "only this is new")], "doc_id long, text string"))
    assert token_counts.count_tokens(more, spec, cache).count() == odd.count() + 1
    assert docs.sparkSession.read.parquet(cache).count() == before + 1


def test_packed_rows_join_to_the_documents_ids(docs):
    spec = token_counts.read_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), spec, width=64, block_tokens=5000).collect()
    pieces: dict[int, list] = {}
    for r in rows:
        ids = np.frombuffer(r.ids, dtype="<u4")
        assert len(ids) == 64 and not ids[r.n_tokens :].any() and r.cu_seqlens[0] == 0 and r.cu_seqlens[-1] == r.n_tokens
        assert r.position_resets == r.cu_seqlens[:-1]
        for doc, offset, begin, end in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            pieces.setdefault(doc, []).append((offset, ids[begin:end].tolist()))
    joined = {doc: [i for _, ids in sorted(parts) for i in ids] for doc, parts in pieces.items()}
    assert joined == {i: library.encode(t, add_special_tokens=False).ids for i, t, *_ in _texts() if t}


def test_best_fit_decreasing_takes_the_fullest_row_that_fits():
    rng = random.Random(2)
    for _ in range(50):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(1, 60))]
        free, plain = [], []
        for n in sorted(lengths, reverse=True):
            fit = [k for k, f in enumerate(free) if f >= n]
            if fit:
                free[min(fit, key=lambda k: free[k])] -= n
            else:
                free.append(30 - n)
        rows = packing.best_fit_decreasing(np.array(lengths), 30)
        assert sorted(i for r in rows for i in r) == list(range(len(lengths)))
        assert sorted(30 - sum(lengths[i] for i in r) for r in rows) == sorted(free)


def test_contained_items_equal_exact_containment(spark, docs):
    texts = {i: t for i, t, *_ in _texts()}
    long = next(t for t in texts.values() if t and len(t) > 20_000).split()
    items = [(1, " ".join(long[500:530])), (2, " ".join(long[40:60] + ["zz"] * 2).upper()), (3, "not in there at all, I think"), (4, "one two"), (5, None), (6, " ".join(long[7:20] + ["q"] * 9)), (7, " ".join(long[90:93])), (8, "?!")]

    def words(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def shingles(text, n):
        w = words(text)
        return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()

    shared = {(d, i): (shingles(x, n), shingles(x, n) & shingles(t, n)) for d, t in texts.items() for i, x in items for n in [min(5, len(words(x)))]}
    expected = {(d, i, len(both)) for (d, i), (own, both) in shared.items() if own and len(both) >= 0.8 * len(own)}
    assert any(i == 7 for _, i, _ in expected)
    found = decontamination.find_contained(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.n_shared) for r in found.collect()} == expected and len(expected) >= 2


def test_contained_items_in_scripts_without_blanks(spark):
    item, short = "水的沸点在标准大气压下是一百摄氏度", "天空是蓝"
    texts = [f"前言。{item}。后记", f"他说{short}色的", "水的沸点是多少", "กขค", None]
    items = [(1, item), (2, short), (3, "ขค")]
    found = decontamination.find_contained(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (1, 2), (3, 3)}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    parts = {"aa": ("ka", "ti", "mo"), "bb": ("schen", "übe", "lich"), "cc": ("eau", "ment", "éi")}
    say = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(n))
    labelled = [(say(lang, 40), lang) for lang in parts for _ in range(30)] + [(None, "aa"), ("123 !!", "aa"), (say("aa", 5), None)]
    model = language.fit(spark.createDataFrame(labelled, "text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"] and model.codes.shape == (3, 3)
    rows = [(say(lang, n), lang) for lang in parts for n in (5, 30, 4000)] + [(None, "und"), ("", "und"), ("42 ²!", "und")]
    found = language.identify(spark.createDataFrame(rows, "text string, lang string"), model).collect()
    assert [r.language.lang for r in found] == [lang for _, lang in rows]
    assert all(0 <= r.language.score <= 1 for r in found)


def test_copies_of_a_training_text_count_once(spark, monkeypatch):
    sizes, solve = [], np.linalg.solve
    monkeypatch.setattr(language.np.linalg, "solve", lambda a, b: sizes.append(len(a)) or solve(a, b))
    for texts, copies in ((5, 8), (40, 50)):
        rows = spark.createDataFrame([(f"{WORDS[n]} {lang * 3}", lang) for n in range(texts) for lang in ("aa", "bb")], "text string, lang string")
        model = language.fit(rows.crossJoin(spark.range(copies)), per_language=40)
        assert model.languages == ["aa", "bb"] and sizes.pop() == 2 * texts


def test_driver_holds_the_training_vectors_once(spark):
    rows = spark.createDataFrame([(f"{WORDS[n % 60]} {WORDS[n // 60]} {lang * 3}", lang) for n in range(200) for lang in ("aa", "bb")], "text string, lang string")
    tracemalloc.start()
    try:
        language.fit(rows)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * 400 * language.FEATURES * 4


def test_packed_vectors_keep_values_and_order():
    rng = np.random.default_rng(3)
    plain = [np.where(rng.random(language.FEATURES) < share, rng.integers(1, 4, language.FEATURES), 0) / 3 for share in (0, 0.0002, 0.0002, 0.001, 0.3, 0.3, 1, 1)]
    packed = [language._packed(v) for v in plain]
    rows = [v.astype(np.float32).tobytes() for v in plain]
    assert [r.tobytes() for r in language._unpacked(packed)] == rows
    assert [rows[packed.index(p)] for p in sorted(packed)] == sorted(rows)


def test_components_of_settled_links_need_no_pass(spark, monkeypatch):
    passes, step = [], components._to_smallest
    monkeypatch.setattr(components, "_to_smallest", lambda *a: passes.append(1) or step(*a))
    stars = [(1, 2), (3, 1), (7, 9), (9, 7), (5, 5)]
    for links, expected in ((stars, {1: 1, 2: 1, 3: 1, 7: 7, 9: 7}), ([*stars, (8, 9), (8, 3)], dict.fromkeys((1, 2, 3, 7, 8, 9), 1))):
        found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
        assert len(found) == len(expected) and {r.node: r.component for r in found} == expected
        assert bool(passes) == (links is not stars)


def test_empty_tables_give_empty_results(docs, scratch_dir):
    none = docs.where("doc_id < 0")
    spec = token_counts.read_tokenizer("byte_bpe_50k.json")
    model = language.fit(none.withColumn("lang", F.lit("en")))
    for result in (
        near_duplicates.near_duplicate_groups(none), repeated_text.remove_repeats(none), packing.pack_documents(none, spec),
        token_counts.count_tokens(none, spec, os.path.join(scratch_dir, "empty")), decontamination.find_contained(none, none.withColumnRenamed("doc_id", "item_id")),
        language.identify(none, model),
    ):
        assert result.count() == 0
