"""Main text of pages made up for the test."""

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from curvelab.llm.page_text import BlockLabeller, PATH_SLOTS, WORD_SLOTS, layout, main_text, page_blocks, trained_labeller

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var a="<p>no</p>";</script></head>
<body><header class="site-header"><a href="/">Home</a></header><nav><ul><li><a href="a">Menu one<li><a href="b">Menu two</ul></nav>
<div class="cookie-notice"><p>We use cookies.</p></div><!-- <p>hidden</p> -->
<article><h1>A &amp; B&#x21;</h1><p>First   <b>bold</b>
text 1 &lt; 2.<p>Second paragraph with some more words in it.</p><div class="advertisement"><p>Buy this now</p></div>
<ul><li>item one of the list</li><li>item two of the list</li></ul><p>Last words of the article.</p></article>
<section class="comments"><p>Reader comment that goes on for a while.</p></section>
<form><label>Name</label><select><option>x</option></select><button>Send</button></form>
<footer>&copy; 2020 Somebody</footer></body></html>"""
TEXT = "A & B!\nFirst bold text 1 < 2.\nSecond paragraph with some more words in it.\nitem one of the list\nitem two of the list\nLast words of the article."


def test_main_text(spark):
    soup = PAGE.replace("<article>", '<div class="post-content">').replace("</article>", "</div>").replace("<nav>", '<div class="menu">').replace("</nav>", "</div>")
    rows = [(1, "u", PAGE, 1), (2, None, soup, 2), (3, "u", None, 3), (4, "u", "", 4), (5, "u", "<nav><a>x</a></nav>", 5), (5, "u", "<nav><a>x</a></nav>", 5)]
    out = main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, TEXT int"))
    assert out.columns == ["page_id", "url", "text"]
    got = sorted((r.page_id, r.text) for r in out.collect())
    assert got == [(1, TEXT), (2, TEXT), (3, ""), (4, ""), (5, ""), (5, "")]


def test_broken_markup_ends():
    for page in ("<", "<p", "a < b", "<!--", "<script>x", "<a href='", "<p class=\"x>y</p>", "</p></p>", "<" * 20_000, "<a '" * 5000, "<svg><title><p>" * 5000, "&#xD800; &#0; &bogus;", "\x00<p>\x01"):
        page_blocks(page)
    assert [b[1] for b in page_blocks("a < b<p>c<!-- x")] == ["a < b", "c"]


def test_formulas_and_unclosed_drawings():
    texts = lambda page: [b[1] for b in page_blocks(page)]
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>"
    assert texts(f"<p>So {formula} holds.</p><p>Next</p>") == ["So x=2 holds.", "Next"]
    assert texts("<p>a <math><mi>x</mi><p>b</p>") == ["a x", "b"]
    assert texts("<svg><path d='M0'><text>no</text><p>One</p><svg><text>no</text></svg><p>Two</p>") == ["One", "Two"]
    assert texts("<p>a <svg><title>no</title><foreignObject><div>no</div></foreignObject><text>no</text></svg> b</p>") == ["a", "b"]
    assert texts("<svg><foreignObject><p>One</p>") == ["One"]
    assert texts("<p>a <math><annotation>no<p>b</p>") == ["a", "b"]


def test_choices_and_objects_that_are_not_closed():
    texts = lambda page: [b[1] for b in page_blocks(page)]
    for name in ("object", "select", "template", "noscript"):
        assert texts(f"<p>One</p><{name}>no</{name}><p>Two</p><{name}>no<p>Three</p>") == ["One", "Two", "Three"]
    assert texts("<select><option>no<p>One</p><p>Two</p><select><option>no</select><p>Three") == ["One", "Two", "Three"]
    assert texts("<object><p>no</p></object><p>One</p><noscript><div>no</div></noscript><p>Two") == ["One", "Two"]


def test_unfamiliar_class_names_change_nothing(spark, sf001):
    rng = random.Random(6)
    name = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(3, 9)))
    swap = lambda page: re.sub("<article[^>]*>", lambda _: f'<div class="{name()} {name()}" id={name()}>', page).replace("</article>", "</div>")
    pages = [p.html for p in spark.read.parquet(os.path.join(sf001, "pages.parquet")).where("html like '%<article%'").select("html").collect()]
    made = [PAGE, *pages]
    rows = [(i, page) for i, page in enumerate(made)] + [(-1 - i, swap(page)) for i, page in enumerate(made)]
    text = {r.id: r.text for r in main_text(spark.createDataFrame(rows, "id int, html string")).collect()}
    assert text[0] == TEXT and all(text[i] and text[i] == text[-1 - i] for i in range(len(made)))


def test_bytes_that_are_not_utf8_and_long_pages(spark):
    paragraph = "<p>A sentence of the article that goes on for some words.</p>"
    rows = [(1, b"<article><h1>Title</h1><p>Ends \xff badly.</p></article>"), (2, f"<article>{paragraph * 40_000}</article>".encode())]
    pages = spark.createDataFrame([(i, bytearray(b)) for i, b in rows], "id int, html binary").select("id", F.col("html").cast("string").alias("html"))
    text = {r.id: r.text for r in main_text(pages).collect()}
    assert text[1] == "Title\nEnds \ufffd badly." and text[2].count("\n") == 39_999
    assert main_text(pages.where("false")).collect() == []


def test_unseen_layouts():
    rng = np.random.default_rng(77)
    pages = [layout(rng) for _ in range(150)]
    kept = trained_labeller().keep([b for b, _ in pages])
    wrong = sum((k != np.array(y, bool)).sum() for k, (_, y) in zip(kept, pages))
    assert wrong / sum(len(y) for _, y in pages) < 0.03


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    model = BlockLabeller(1)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    x = rng.random((3, 5, PATH_SLOTS + WORD_SLOTS + 3))
    mask = np.array([[1, 1, 1, 1, 1], [1, 1, 1, 0, 0], [1, 1, 1, 1, 0]], float)
    y = rng.integers(0, 2, (3, 5)).astype(float)

    def loss():
        z = model.logits(x, mask)
        return float(((np.logaddexp(0, z) - y * z) * mask).sum() / mask.sum())

    gradient = model.gradients(x, mask, y)
    for name, at in (("x0", (3, 5)), ("x1", (7, 40)), ("h0", (2, 9)), ("h1", (1, 60)), ("b1", (4,)), ("out", (20, 0))):
        old, step = model.weights[name][at], 1e-3
        model.weights[name][at] = old + step
        up = loss()
        model.weights[name][at] = old - step
        down = loss()
        model.weights[name][at] = old
        assert abs((up - down) / (2 * step) - gradient[name][at]) < 1e-4
