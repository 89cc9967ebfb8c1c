"""Main text of web pages. All pages are made up for the tests."""

from __future__ import annotations

import time
from collections import Counter

import pytest

from barspark.llm.main_text import labelled_blocks, main_text, trained_labeller
from barspark.llm.page_blocks import page_blocks
from barspark.llm.sample_pages import sample_pages


@pytest.fixture(scope="module")
def labeller():
    return trained_labeller()


def test_unseen_pages(labeller):
    found = wanted = both = 0
    for parts in sample_pages(300, seed=5):
        main = Counter(block.text for block, label in labelled_blocks(parts) if label)
        got = Counter(labeller.main_blocks("".join(part for part, _ in parts)))
        found, wanted, both = found + got.total(), wanted + main.total(), both + (got & main).total()
    # On some pages nothing but the words, which are made up, tells a note from the article around it.
    assert both / found > 0.92 and both / wanted > 0.94


NEWS = """<!doctype html><html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body>
<div class="cookie-banner"><p>We use cookies. <a href="/c">Settings</a></p></div>
<header class="site-header"><a href="/">The Daily Invention</a><nav><ul><li><a href="/w">World<li><a href="/s">Sport</ul></nav></header>
<main><article class="post"><h1>Bridge &amp; tunnel opened</h1>
<p>The new bridge was opened on   Monday.
It took <b>six</b> years to build.</p>
<div class="ad"><p>Buy a bridge of your own today, while they last.</p></div>
<h2>What it cost</h2><p>Nobody knows. The council has asked for the bills, and expects them <a href="/x">next week</a>.</p>
<ul><li>Steel from the north</li><li>Stone from the south</li></ul>
<p>Short.</p></article>
<section id="comments"><h3>2 comments</h3><div class="comment"><p>I have crossed it twice, and it was a very nice bridge indeed.</p></div></section></main>
<aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Tunnel closed</a></li></ul></aside>
<form class="newsletter"><label>Your address</label><input><button>Send</button></form>
<footer>&copy; 2020 The Daily Invention. All rights reserved.</footer></body></html>"""


def test_an_article_without_what_stands_around_it(spark, labeller):
    rows = [(1, "u", NEWS, "x"), (2, None, None, "x"), (3, "u", "", "x"), (3, "u", "", "x"), (None, "u", "<nav><a href='/'>Home</a></nav>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = main_text(pages, labeller).collect()
    article = [
        "Bridge & tunnel opened", "The new bridge was opened on Monday. It took six years to build.", "What it cost",
        "Nobody knows. The council has asked for the bills, and expects them next week.", "Steel from the north", "Stone from the south", "Short.",
    ]
    texts = ["\n\n".join(article), "", "", "", ""]
    assert [tuple(r) for r in got] == [(r[0], r[1], text, len(text)) for r, text in zip(rows, texts)]
    assert main_text(pages.where("false"), labeller).count() == 0


@pytest.mark.parametrize("html, texts", [
    ("a<b>b</b>c<br>d", ["abc d"]),
    ("<ul><li>a<li>b &amp c</ul>d", ["a", "b & c", "d"]),
    ("<table><tr><td>1<td>2<tr><td>3</table>", ["1 2", "3"]),
    ("1 < 2 &lt;p&gt; </nothing>3</>", ["1 < 2 <p> 3"]),
    ("<p title='a>b'>x<!-- <p>no -->y<script>if (a<b) '</p>'</SCRIPT >z", ["xyz"]),
    ("a<script>never closed", ["a"]),
    ("a<p class=", ["a"]),
    ("a<select><option>b</select><textarea></p>c</textarea>d", ["ad"]),
    ("<div>a&nbsp;\n b</div>\t<div> </div>", ["a b"]),
])
def test_blocks(html, texts):
    assert [block.text for block in page_blocks(html)] == texts


@pytest.mark.parametrize("part", ["<a ", "<div>x", '<a b="', "</p>", "<!--", "<", "<li>x", "<b><p>x", "&amp"])
def test_long_broken_pages_take_linear_time(part):
    start = time.process_time()
    page_blocks(part * 50_000, frozenset())
    assert time.process_time() - start < 20
