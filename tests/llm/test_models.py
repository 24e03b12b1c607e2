"""Page text, toxicity, quality and vector search: held-out accuracy, plain versions of the rules, and odd rows."""

import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm.html_blocks import blocks
from shoplake.llm.main_text import article_texts, block_labeller, made_up_page, main_text, vectors
from shoplake.llm.lstm import padded, predict
from shoplake.llm.nearest import top_k
from shoplake.llm.quality import quality_report
from shoplake.llm.queries import document_quality, document_toxicity
from shoplake.llm.toxicity import toxicity_report
from tests.llm.texts import table

# A page made up for the test.
PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First <b>bo</b>ld&nbsp;
line<br>next<p>Second &lt;one&gt; with some more words in it</article>
<div id="comments"><div class="comment"><p>I disagree with all of this</div></div><form class="search">Find</form><footer>&copy; me</footer>"""


def test_page_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 0), (2, None, None, 0), (3, "v", "", 0), (4, "w", "<<p", 0)], "page_id long, url string, html string, text int")
    rows = {r.page_id: r for r in main_text(pages).collect()}
    assert rows[1].text == "A & B First bold line next Second <one> with some more words in it"
    assert (rows[1].n_chars, rows[2].text, rows[3].n_chars, len(rows)) == (len(rows[1].text), "", 0, 4)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<head><title>T</title><meta charset=x><body><p>One<p>Two", ["One", "Two"]),
        ("<head><title>T</title><noscript><link></noscript><p>One</p>", ["One"]),
        ("<head><noscript><link><body><p>One</p>", ["One"]),
        ("<p>One <svg viewBox='0 0 1 1'/> two</p><p>Three</p><svg><text>no</text></svg>", ["One two", "Three"]),
        ("<svg><title/><style/><path/></svg><math/><p>One</p>", ["One"]),
        *((f"<article><p>One <{x}>no</p><p>Two</p></article><p>Three</p>", ["One", "Two", "Three"]) for x in "button select object canvas template noscript svg math".split()),
        *((f"<div><{x}>no<p>One</p></div><{x}><p>no</p></{x}><p>Two", ["One", "Two"]) for x in "button select object canvas template noscript svg math".split()),
        ("<div><select><option>no<option>no</div><p>One</p>", ["One"]),
        ("<p><span><svg><path></span> One</p>", ["One"]),
        ("<p>One</p><!--><p>Two</p><!-- no --><p>Three</p>", ["One", "Two", "Three"]),
        ("<script data-a='it's'>no</script><p>One</p><button title='a > b'>no</button><p>Two</p>", ["One", "Two"]),
        ("<p>One</p><textarea><p>no</p></textarea ><p>Two</p><script>no<p>no</p>", ["One", "Two"]),
    ],
)
def test_hidden_elements_hide_no_other_text(page, texts):
    assert [b.text for b in blocks(page)] == texts


# Parts of pages made up for the test; the labeller doesn't know all of their names.
STORY = '<div class="{}"><h1>A title</h1>' + "".join(f"<p>Part {i} tells a long story about many ordinary things in words.</p>" for i in range(4)) + "</div>"
POST, TOP = STORY.format("entry-content"), "<header><h2>My site</h2></header>"
REST = "<aside><ul><li><a href=x>Old post</a><li><a href=x>Other post</a></ul></aside><footer>All rights</footer>"
REPLIES = "<p>I think this is wrong and silly, and said so before.</p><p>Me too, thanks for this nice piece.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f'<body class="single-post">{POST}</body>',
        f'<body class="single-post">{TOP}{POST}{REST}</body>',
        f'<body class="home has-sidebar no-comments">{TOP}<div id="page">{POST}</div>{REST}</body>',
        f'<body>{TOP}<article>{POST}</article><section id="disqus_thread">{REPLIES}</section>{REST}',
        f'<body>{TOP}<article>{POST}</article><div class="responses">{REPLIES}</div>{REST}',
        f'<body>{POST}<div id="reactions">{REPLIES}</div>',
        f'<body>{TOP}<article>{POST}</article><div class="commentlist">{REPLIES}</div>{REST}',
        f'<body><div class="topnav"><a href=x>Home</a> <a href=y>News</a></div>{POST}{REST}',
        f'<body><div class="css-1ab"><nav><a href=x>Home</a></nav><div class="css-9zz">{STORY.format("sc-bdf")}</div></div><footer>x</footer>',
    ],
)
def test_text_of_ordinary_pages(page):
    assert article_texts([page], block_labeller()) == [" ".join(b.text for b in blocks(POST))]


@pytest.mark.parametrize("part", ["<a ", "<!x", '<a x="', "<div>a", "<h1>", "<script></script "])
def test_long_malformed_pages_take_seconds(part):
    begin = time.monotonic()
    blocks(part * (1_000_000 // len(part)) + "</section>" * 50_000)
    assert time.monotonic() - begin < 30


def test_empty_table_of_pages(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_blocks_of_unseen_layouts():
    random = np.random.default_rng(77)
    right = []
    for _ in range(200):
        found, labels = made_up_page(random)
        if found:
            right += list((predict(*padded([vectors(found)]), block_labeller())[:, 0] >= 0.5) == np.array(labels))
    assert np.mean(right) > 0.98


def test_toxicity_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = document_toxicity(spark, sf001).join(labels, "doc_id").where("toxic is not null").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    clean, toxic = ([r.score for r in rows if r.held_out and r.toxic == k] for k in (0, 1))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.85
    assert np.mean([s >= 0.5 for s in clean]) < 0.02


def test_quality_agrees_with_labels_it_never_saw(spark, sf001):
    rows = document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("quality is not null").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.97


def test_scores_of_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    for report in (toxicity_report(table(spark), labels), toxicity_report(table(spark), labels.limit(0)), quality_report(table(spark))):
        scores = [r.score for r in report.collect()]
        assert len(scores) == table(spark).count() and all(0 <= s <= 1 for s in scores)


@pytest.mark.parametrize(("k", "cell", "queries"), [(1, 16384, 4096), (10, 16384, 4096), (3, 40, 2)])
def test_top_k(spark, monkeypatch, k, cell, queries):
    monkeypatch.setattr("shoplake.llm.nearest.CELL", cell)
    monkeypatch.setattr("shoplake.llm.nearest.QUERIES", queries)
    random = np.random.default_rng(1)
    rows = [(i, random.normal(size=5).round(1).tolist()) for i in range(400)]
    rows += [(i, rows[i % 7][1]) for i in range(400, 450)]  # ties
    odd = [(900, None), (901, [None, 1.0]), (902, [float("nan")]), (903, [float("inf"), 1.0])]
    found = top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0, k).collect()
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int) for i, v in rows}
    for query in range(0, 450, 100):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:k]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == best
    assert len(found) == 5 * k
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k(empty, F.col("vec_id") % 100 == 0, k).collect() == []
