"""The training mix, page texts, vector search and secret scan on small made rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from branchlens.llm import mixing, pages, secrets, vector_search


def _shares(tree, budget, epochs):
    """Plain recursion over ``{name: (weight, tree or tokens)}``."""
    size = lambda t: sum(size(c) for _, c in t.values()) if isinstance(t, dict) else t * epochs
    if not isinstance(tree, dict):
        return {(): min(budget, size(tree))}
    left, open_, got = budget, dict(tree), {}
    while open_:
        total = sum(w for w, _ in open_.values())
        full = {n for n, (w, c) in open_.items() if size(c) <= left * w / total}
        for n in full or set(open_):
            got[n] = size(open_[n][1]) if full else left * open_[n][0] / total
        if not full:
            break
        left -= sum(got[n] for n in full)
        open_ = {n: v for n, v in open_.items() if n not in full}
    return {(n, *path): s for n, share in got.items() for path, s in _shares(tree[n][1], share, epochs).items()}


def test_mix_follows_the_budget_tree_and_takes_prefixes(spark):
    sizes = {("web", "en", "a"): 400, ("web", "en", "b"): 20, ("web", "de", "a"): 60, ("books", "en", None): 30, ("books", None, "c"): 200}
    rows = [(k * 1000 + i, *leaf, 10) for k, (leaf, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, tokens long").repartition(5)
    levels = {c: F.col(c) for c in ("domain", "lang", "source")}
    weights = {"domain": {"web": 3.0}, "lang": {"en": 2.0}}
    tree = {"web": (3, {"en": (2, {"a": (1, 4000), "b": (1, 200)}), "de": (1, {"a": (1, 600)})}), "books": (1, {"en": (2, {None: (1, 300)}), None: (1, {"c": (1, 2000)})})}
    for budget in (1000, 5000, 7100, 50_000):
        found = mixing.mix(docs, levels, tokens=F.col("tokens"), weights=weights, budget=budget, max_epochs=2)
        got = {(r.domain, r.lang, r.source): r.t for r in found.groupBy("domain", "lang", "source").agg(F.sum("tokens").alias("t")).collect()}
        for leaf, share in _shares(tree, budget, 2).items():
            assert abs(share - got.get(leaf, 0)) <= 5 + 0.01, (budget, leaf)  # half of the longest document
        assert found.columns == [*docs.columns, "mix_epoch"] and found.groupBy("doc_id", "mix_epoch").count().where("count > 1").isEmpty()
    assert mixing.mix(docs.where("doc_id < 0"), levels, tokens=F.col("tokens")).count() == 0


def test_a_long_early_document_leaves_the_mix_within_half_a_document(spark):
    for long in (9_000, 15_000, 40_000):
        rows = [(i, "a" if i < 50 else "b", 1_000, i, "left", True) for i in range(200)] + [(900 + k, "a", long, 0, None, False) for k in range(3)]
        docs = spark.createDataFrame(rows, "doc_id long, source string, tokens long, _key int, _left string, _level_0 boolean")
        for seed in range(3):
            found = mixing.mix(docs, {"source": F.col("source")}, tokens=F.col("tokens"), budget=100_000, max_epochs=1, seed=seed)
            by_source = {r.source: r.t for r in found.groupBy("source").agg(F.sum("tokens").alias("t")).collect()}
            assert abs(by_source["a"] - 50_000) <= long / 2 and abs(by_source["b"] - 50_000) <= 500, (long, seed, by_source)
            assert found.drop("mix_epoch").exceptAll(docs).isEmpty()


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><div class="menu"><p>Home page and more</p></div>
<div class="story-{n}"><h1>Fish &amp; chips {n}</h1><p>First&nbsp;part  of <b>the</b>
text, long enough to matter.<p>Second part &lt;here&gt; with words.<script>var a="</p>";</script></div>
<div class="comments"><p>What a story, I liked it a lot and will say so at length, for many words.</p></div><footer>end</footer></body></html>"""


def test_page_text_comes_from_the_path_a_host_agrees_on(spark):
    odd = "<html><body><div class='story-9'><p>Tiny.</p></div><div><p>A long aside that would win on this page alone, were it not for the others.</p></div>"
    rows = [(n, f"http://a.example/{n}", PAGE.format(n=n)) for n in range(5)]
    rows += [(5, "http://a.example/5", odd), (6, "no host", PAGE.format(n=6)), (7, None, None), (8, "http://b.example", ""), (9, "http://b.example", "plain <b>text")]
    found = {r.page_id: r for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    body = "Fish & chips {}\nFirst part of the text, long enough to matter.\nSecond part <here> with words."
    assert [found[n].text for n in range(10)] == [*[body.format(n) for n in range(5)], "Tiny.", body.format(6), "", "", "plain text"]
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_page_text_keeps_what_stands_around_the_main_container(spark):
    long = "The longest part of the story stands in a container of its own. " * 5
    body = f'<div class="content"><p>{long}</p></div>'
    whole = f'<html><body><div><a href="/">Menu</a></div><article><h2><a href="/1">Title</a></h2><p>Lead.</p>{body}<section class="more"><p>Second section.</p></section></article></body></html>'
    plain = f"<html><body><article>{body}</article></body></html>"
    loose = f'<html><body><div class="post"><h1><a href="/1">Title</a></h1>{body}</div></body></html>'
    rows = [(0, "http://a.example/0", whole), (1, "http://b.example/1", whole), *[(n, f"http://b.example/{n}", plain) for n in range(2, 6)], (6, "http://c.example", loose)]
    found = {r.page_id: r.text for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == found[1] == f"Title\nLead.\n{long.strip()}\nSecond section."
    assert found[2] == long.strip() and found[6] == f"Title\n{long.strip()}"


def test_only_a_hidden_attribute_hides_an_element():
    shown = ('style="overflow:hidden"', 'aria-hidden="false"', "data-hidden", 'title="hidden id=menu"', "data-class='menu'", 'class="a"hidden-x=1')
    for attributes in shown:
        assert pages.main_text(f"<body {attributes}><div {attributes}><p>Text.</p></div></body>") == "Text.", attributes
    for attributes in ("hidden", 'HIDDEN=""', 'class="a" hidden', "aria-hidden=true", 'aria-hidden="true"'):
        assert pages.main_text(f"<body><div {attributes}><p>Secret.</p></div><p>Text.</p></body>") == "Text.", attributes
    assert pages.main_text("<body hidden><p>Text.</p></body>") == "Text."


def test_layout_wrappers_named_after_boilerplate_keep_the_article():
    story = "<h1>Title</h1><p>The story itself.</p>"
    talk = '<div class="comments-area"><p>' + "A reader has a lot to say. " * 9 + "</p></div>"
    for name in ("container with-sidebar", "post has-comments", "no-ads", "post comments-open", "layout--sidebar", "page-sidebar", "social-page"):
        page = f'<body><div class="{name}">{story}{talk}<div id="left-sidebar"><p>Aside.</p></div></div><div>2024</div></body>'
        assert pages.main_text(page) == "Title\nThe story itself.\n2024", name
    assert pages.main_text('<body><div class="social-page"><p>No title.</p></div></body>') == "No title."
    for name in ("sidebar", "cookie-notice", "related-posts", "site-footer", "share"):
        assert pages.main_text(f'<body><div>{story}</div><div class="{name}"><p>{"Left out. " * 9}</p></div></body>') == "Title\nThe story itself.", name
    assert pages.main_text('<body><div class="cookie-notice"><p>We use them.</p></div></body>') == ""


def test_a_form_around_the_whole_page_keeps_the_article():
    field = '<label>Your name <input name="q"></label><select><option>One</option></select><button>Send</button>'
    story = "<p>The story itself, told at some length.</p><p>It ends here.</p>"
    text = "The story itself, told at some length.\nIt ends here."
    for wrapped in (story, f"<article>{story}</article>", f'<div id="content">{story}</div>'):
        assert pages.main_text(f'<body><form action="/page.aspx"><div class="menu">Home</div>{field}{wrapped}</form></body>') == text
        assert pages.main_text(f"<body><div>{wrapped}</div><form><p>Write to us.</p>{field}</form></body>") == text
    assert pages.main_text(f"<body><form>Search {field}</form></body>") == ""


def test_blocks_of_an_article_are_left_out_only_by_their_whole_name():
    def article(name):
        return pages.main_text(f'<body><article><h1>Title</h1><p>The story, told at some length.</p><div class="{name}"><p>Inner.</p></div></article></body>')

    for name in ("share-price-table", "notice-period", "search-results-analysis", "survey-responses"):
        assert article(name).endswith("\nInner."), name
    for name in ("share-buttons", "related-posts", "newsletter", "comments-area", "user-responses", "commentlist", "ad-slot-3"):
        assert article(name) == "Title\nThe story, told at some length.", name
    for readers in ('<ol class="commentlist"><li>I liked it.</li></ol>', '<div class="user-responses"><p>I liked it.</p></div>'):
        assert pages.main_text(f"<body><div><h1>Title</h1><p>The story.</p></div>{readers}</body>") == "Title\nThe story."


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(int(i), (rng.normal(size=8) * np.exp(rng.normal())).tolist() if i % 7 else [0.5] * 8) for i in range(600)]
    rows += [(50, [1.0] * 8), (50, [1.0] * 8), (700, None), (750, [float("nan")] * 8), (800, [1.0, None] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    ints = [(k, i, np.floor(256 * np.array(v)).astype(int)) for k, (i, v) in enumerate(rows) if i < 700]
    expected = []
    for k, q, v in ints:
        if q % 50 == 0:
            best = sorted((-int(v @ w), i) for j, i, w in ints if j != k)[:5]
            expected += [(q, rank + 1, i, -minus) for rank, (minus, i) in enumerate(best)]
    for block in (8192, 3):
        found = vector_search.top_matches(vectors, F.col("vec_id") % 50 == 0, queries_per_block=block)
        assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert vector_search.top_matches(vectors.where("vec_id < 0"), F.col("vec_id") % 50 == 0).count() == 0


def test_secret_scan_tells_keys_from_digests(spark):
    # All keys and digests are made up from row numbers.
    digest = F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 40)
    both = spark.range(400).select(
        F.lit("src").alias("path"), F.when(F.col("id") % 2 == 0, "api_key =").otherwise("commit").alias("before"),
        digest.alias("raw"), F.lit("").alias("after"), (F.col("id") % 2 == 0).alias("is_secret"),
    )
    model = secrets.fit(both, trees=10)
    key, other = "0123456789abcdef0123456789abcdef01234567", "fedcba9876543210fedcba9876543210fedcba98"
    docs = spark.createDataFrame([(1, f"set api_key = {key} now"), (2, f"see commit {other} today"), (3, None), (4, ""), (5, "word " * 5000)], "doc_id long, text string")
    found = secrets.find_secrets(docs, model).collect()
    assert [(r.doc_id, r.word, r.n_chars) for r in found] == [(1, 3, 40)]


def test_every_run_of_a_word_is_a_candidate_with_its_own_context(spark):
    # The keys are made up for the test.
    key, other, letters = "0123456789abcdef0123456789abcdef01234567", "fedcba9876543210fedc", "QwErTzUiOpAsDfGhJkLy"
    texts = [f'{{"id":"1234567890123456","token":"{key}"}}', f"a={key};secret_access_key={other}==", f"see {letters} now", f"{'x,' * 500}{key}," * 50]
    found = secrets.candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.before, r.raw, r.after) for r in found if r.doc_id == 0] == [('"id":', '"1234567890123456"', ""), ('"token":', f'"{key}"', "")]
    assert [(r.before, r.raw) for r in found if r.doc_id == 1] == [("a=", key), (";", "secret_access_key"), ("secret_access_key=", f"{other}==")]
    assert [(r.word, r.before, r.raw, r.after) for r in found if r.doc_id == 2] == [(1, "see", letters, "now")]
    assert [r.raw for r in found if r.doc_id == 3] == [key] * 50
