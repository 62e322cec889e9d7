"""Main text of web pages. All pages are made up."""

import re
import time
from html import unescape
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.llm import jobs, page_text

LONG = "The harbour was quiet when the first boats came back, and nobody on the pier spoke about the night before."
ODDS = np.clip(page_text.built_in_odds(), -page_text.MOST_TEXT_ODDS, page_text.MOST_TEXT_ODDS)


def text_of(page):
    return "\n".join(page_text.content_blocks(page_text.blocks_of(page), ODDS))


PAGES = {
    "marked article": (
        f"<html><head><title>T</title></head><body><header><h1>Daily News</h1></header><nav><a href=/>Home</a></nav><article><header><h1>Boats</h1></header><p>{LONG}</p>"
        f"<div class='ad-box'>Buy two boats, get one free today only, while stocks last!</div><p>Yes.</p><footer>Filed under boats</footer></article><aside>{LONG}</aside></body></html>",
        f"Boats\n{LONG}\nYes.",
    ),
    "class names": (
        f"<div id=topNav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></div><div class='post-content with-sidebar'><h2>Boats</h2><p>{LONG}<p>{LONG}</div>"
        f"<div class=sidebar><p>{LONG}</p></div><section id='comments'><div class='post'><p>{LONG}</p></div></section>",
        f"Boats\n{LONG}\n{LONG}",
    ),
    "no marks": (
        "<table><tr><td><a href=1>Home</a></td><td><a href=2>Boats</a></td><td><a href=3>Cars</a></td></tr></table>"
        f"<div><p>{LONG}</p><p>{LONG}</p><p>It was late.</p><p>{LONG}</p></div><div><a href=4>Terms</a> <a href=5>Contact</a></div>",
        f"{LONG}\n{LONG}\nIt was late.\n{LONG}",
    ),
    "one form around the page": (f"<form id=all><main><p>{LONG}</p><form><label>Your name</label><button>Send</button></form></main></form>", LONG),
    "references and white space": ("<article><p>a &amp;&lt;b&gt;&#233;&nbsp;\n\t c<b>d</b>e<br>f &copy; &unknown; 1 < 2</p></article>", "a &<b>é cde f © &unknown; 1 < 2"),
    "hidden parts": (f"<main><!-- <p>{LONG}</p> --><script>if (a < b) '<p>no</p>'</SCRIPT><p title='a > b' >{LONG}</p><style>p{{}}</style></main>", LONG),
    "unclosed comment": (f"<main><p>{LONG}</p><!-- {LONG}", LONG),
    "unclosed script": (f"<main><p>{LONG}</p><script>{LONG}", LONG),
    "unfinished tag": (f"<main><p>{LONG} 1 < 2<a href='x", f"{LONG} 1 < 2"),
    "nothing": ("", ""),
    "only a menu": ("<nav><a href=1>Home</a></nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, want = PAGES[name]
    assert text_of(page) == want


def cut_cost(costs, edges, side):
    return sum(max(c, 0) if not s else max(-c, 0) for c, s in zip(costs, side)) + sum(w for (a, b), w in edges.items() if side[a] != side[b])


def test_cut_is_the_cheapest_of_all():
    rng = np.random.default_rng(1)
    for _ in range(400):
        n = int(rng.integers(1, 9))
        costs = [int(c) for c in rng.integers(-6, 7, n)]
        edges = {(a, b): int(rng.integers(0, 6)) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}
        got = page_text.least_cut(costs, edges)
        assert cut_cost(costs, edges, got) == min(cut_cost(costs, edges, side) for side in product((False, True), repeat=n))


@pytest.mark.parametrize(
    "page",
    [
        "<p>Some words here without any marks</p><p>x</p>" * 20_000,
        "<div>" * 100_000 + LONG,
        "<a <b <c" * 100_000,
        "<p x='" * 100_000,
        "<!-- " * 100_000,
        "<script>" * 100_000,
        "</div></x>" * 100_000,
        "&amp" * 300_000,
    ],
)
def test_long_pages_take_time_in_proportion(page):
    began = time.process_time()
    text_of(page)
    assert time.process_time() - began < 20


def test_operator(spark):
    rows = [(1, PAGES["marked article"][0]), (1, PAGES["marked article"][0]), (2, None), (None, ""), (3, PAGES["no marks"][0])]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumns({c: F.lit("own") for c in ("text", "n_chars", "page", "kind", "url")})
    found = page_text.extract_main_text(pages)
    want = [PAGES["marked article"][1]] * 2 + ["", "", PAGES["no marks"][1]]
    assert sorted((r["text"], r["n_chars"], r["url"]) for r in found.collect()) == sorted((t, len(t), "own") for t in want)
    assert page_text.extract_main_text(pages.where("false")).isEmpty()


def test_whole_table(spark, sf001):
    """In these pages the article element holds the text in headings and paragraphs."""
    pages = {r["page_id"]: r["html"] for r in jobs.table(spark, sf001, "pages").collect()}
    found = jobs.page_texts(spark, sf001).collect()
    assert len(found) == len(pages)
    for r in found:
        article = pages[r["page_id"]].split("<article>")[1].split("</article>")[0]
        blocks = (" ".join(unescape(re.sub("</?b>|<br>", "", x)).split()) for x in re.split("</?(?:p|h1)>", article))
        assert r["text"] == "\n".join(filter(None, blocks)) and r["n_chars"] == len(r["text"])
