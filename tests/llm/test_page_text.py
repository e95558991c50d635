"""Page text against made-up layouts that the model has not seen, and against pages written out by hand."""

import itertools
import time

import numpy as np
import pytest

from siterisk.llm import page_text
from siterisk.llm.html_tree import parse
from siterisk.llm.page_layouts import labelled_page


@pytest.fixture(scope="module")
def model(spark):
    return page_text.learn(spark.createDataFrame([], "html string"))


def texts(page):
    return [t for t in parse(page).text if t]


def test_badly_formed_pages():
    assert texts("<p>one<p>two <b>bold<br>words</p></b>three") == ["one", "two bold words", "three"]
    assert texts("<ul><li>1<li>2<ul><li>3</ul><li>4</ul>5") == ["1", "2", "3", "4", "5"]
    assert texts("a < b &amp;&amp; c &copy 2 &#233;&nbsp;&eacute; <1 &am") == ["a < b && c © 2 é é <1 &am"]
    assert texts("<script>var a = '<p>no</p>';</script><style>p{}</style>yes<!-- <p>no -->!") == ["yes!"]
    assert texts('<p title="a > b">in</p><p title="open>rest of it</p><p>more') == ["in", "rest of it", "more"]
    assert texts("</p></div>text</table>") == ["text"]
    assert texts("") == texts("<!-- never closed <p>x") == texts(" \n ") == []


@pytest.mark.parametrize("part", ['<a "', "<!--", "<p>", "<div><li></section>", "<ul><li>", "<1", "&", "<a>x", "<li><ul><td>"])
def test_long_pages_take_seconds(part, model):
    began = time.monotonic()
    page_text.articles([part * 100_000 + ">"], model)
    assert time.monotonic() - began < 20


def test_messages_give_exact_probabilities():
    """On a small tree, against a sum over all ways to label its nodes."""
    tree = parse("<div>a<p>b<ul><li>c<li>d</ul></div>")
    forest = page_text.Forest([tree, parse("x")])
    rng = np.random.default_rng(3)
    score, links = rng.normal(size=len(forest.parent)), rng.normal(size=(2, 2, 2))
    found, _ = page_text.marginals(forest, score, links)
    n = len(tree.parent)
    total = np.zeros((n, 2))
    for y in itertools.product((0, 1), repeat=n):
        links_used = sum(links[int(tree.text[i] is not None), y[tree.parent[i]], y[i]] for i in range(1, n))
        total[range(n), y] += np.exp(np.dot(y, score[:n]) + links_used)
    assert np.allclose(found[:n], total / total.sum(1, keepdims=True))


def test_unseen_layouts(model):
    pages = [labelled_page(seed) for seed in range(10_000, 10_300)]
    wrong = missed = right = 0
    for (_, article), found in zip(pages, page_text.articles([p for p, _ in pages], model)):
        ours, theirs = set(found.split("\n")), set(article.split("\n"))
        right, wrong, missed = right + len(ours & theirs), wrong + len(ours - theirs), missed + len(theirs - ours)
    assert right / (right + wrong) > 0.95 and right / (right + missed) > 0.95


def test_extract(spark, model):
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>Big &amp; small</h1><p>First   line.
      </p><div class="advert">Buy now</div><p>Last.</article><div class="comments"><p>Great read, thanks!</p></div><footer>&copy; 2024</footer>"""
    rows = [(1, page, "old"), (1, page, "old"), (2, None, None), (None, "", ""), (3, "<nav><a href=x>Menu</a></nav>", "x")]
    df = spark.createDataFrame(rows, "page_id long, html string, text string").selectExpr("*", "'u' as _html_", "1 as names")
    found = page_text.extract(df, model)
    assert found.columns == ["page_id", "_html_", "names", "text"]
    text = "Big & small\nFirst line.\nLast."
    assert sorted((r.page_id or 0, r.text) for r in found.collect()) == [(0, ""), (1, text), (1, text), (2, ""), (3, "")]
    assert page_text.extract(df.limit(0), model).count() == 0
