"""Main text of pages: held-out layouts, a page written out by hand, and damaged markup."""

from __future__ import annotations

import random

import pytest

from meshwork.llm.extraction import main_text, page_blocks, train, train_on_layouts
from meshwork.llm.layouts import labelled_pages

# Invented page with every part that must go.
PAGE = """<!DOCTYPE html><html><head><title>Storm &amp; sea</title><style>p {}</style></head><body>
<header class="site-header"><a href="/">The Harbour News</a></header>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Weather</a></li></ul></nav>
<div class="cookie-notice">We use cookies. <button>Accept all</button></div>
<article><h1>Storm &amp; sea</h1><p>The  storm came&nbsp;in <b>fast</b>er than any\nof the boats could turn back, and the harbour filled.
<p>By noon, the wall had gone; the market stood in water up to the windows.<script>var a = "<p>no</p>";</script>
<div class="advert">Buy boots now</div><p>Nobody was hurt.</p></article>
<section id="comments"><h3>2 comments</h3><p>Anna wrote: I saw it from the hill, it was quite a sight to see.</p></section>
<aside class="sidebar"><a href="/c">Most read</a></aside><form><label>Your email</label></form>
<footer>&copy; 2024 The Harbour News</footer></body></html>"""
TEXT = (
    "Storm & sea The storm came in faster than any of the boats could turn back, and the harbour filled. By noon, the wall"
    " had gone; the market stood in water up to the windows. Nobody was hurt."
)


def sentences(seed):
    rng = random.Random(seed)
    words = "the of river stone light north house wind boat was had over under many people went slowly home".split()
    return [" ".join(rng.choice(words) for _ in range(rng.randint(8, 60))).capitalize() + "." for _ in range(300)]


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages(sentences(1)))


def test_layouts_never_seen(model):
    right = total = 0
    for page in labelled_pages(sentences(2), 200, seed=9):
        blocks = page_blocks(page)
        right += sum(a == b[3] for a, b in zip(model.labels(blocks), blocks))
        total += len(blocks)
    assert right / total > 0.98


def test_page_written_by_hand(model):
    assert model.text(PAGE) == TEXT


def test_odd_pages(spark, model):
    cut = PAGE[: PAGE.index("<section")]
    pages = [None, "", " ", "<p", "<", "</b></p>", "<script>x", "<!-- x", cut, "<article>" + "<p><b>one word<br>" * 5000]
    df = spark.createDataFrame([(i, x, "t") for i, x in enumerate(pages)], "id int, html string, text string")
    found = [r[1] for r in df.select("id", main_text(model)("html")).orderBy("id").collect()]
    assert found[:3] == ["", "", ""] and found[5:8] == ["", "", ""] and found[8] == TEXT
    assert found[9] == " ".join(["one word"] * 5000)


def test_table_without_pages(spark):
    none = spark.createDataFrame([], "html string")
    assert none.select(main_text(train_on_layouts(none))("html")).collect() == []
