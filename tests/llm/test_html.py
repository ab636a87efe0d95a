"""Main text of small pages that the tests make up."""

from __future__ import annotations

import time
from collections import defaultdict

import pytest

from cartwheel.llm.html import Page, extract_main_text, main_text_report, site_templates

SCHEMA = "page_id long, url string, html string, host string"
MENU = "<div><div>Home</div><div>About &amp; more</div></div>"


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_recurring_subtrees_go_and_the_rest_stays(spark):
    rows = [(i, f"HTTP://User@Site.example:80/{i}", page(f"{MENU}<div>Story {i}</div><p>Told &lt;once&gt;.<p>Again"), "x") for i in range(10)]
    rows += [(20, "//other.example", page(f"{MENU}<div>Alone</div>"), "x")]
    rows += [(30 + i, f"https://copies.example/{i}", page("<div>A copied page</div>"), "x") for i in range(9)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i] for i in range(10)] == [f"Story {i} Told <once>. Again" for i in range(10)]
    assert found[20] == "Home About & more Alone"
    assert all(found[30 + i] == "A copied page" for i in range(9))  # copies are no template


def test_articles_keep_quoted_passages_and_lose_furniture(spark):
    quote = "<div>A quote that every article has</div>"
    rows = [(i, "http://a.example/", page(
        f"<header>Top</header><nav><ul><li>x</li></ul></nav><script>var t='</p>';</script><div class='ad box'>Buy {i}</div>"
        f"<article><header><h1>Title  {i}</h1></header><p><b>One<br>two<p>th<i>re</i>e&nbsp;{quote}<form>f</form>"
        f"<div class=comments>Reader {i}</div></article><aside>s</aside><footer>&copy; {i}"), None) for i in range(8)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: f"Title {i} One two three A quote that every article has" for i in range(8)}


def test_names_that_only_mention_furniture_keep_their_text(spark):
    bodies = [
        "<body class='post no-sidebar'><p>Text</p><div class='site-sidebar'>x</div>",
        "<body class='has-cookie-notice'><div>Top</div><article class='post related'>Text<div class='cookie-notice'>x</div></article>",
        "<body><main class='menu'><section id='related-work'>Text</section><ul class='wide social_links'><li>x</ul></main>",
        "<body><article>Text</article><article class='comment-body' id='div-comment-7'>x</article>",
    ]
    rows = [(i, f"http://{i}.example/", f"<html class='nav'>{b}</html>", None) for i, b in enumerate(bodies)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == dict.fromkeys(range(len(bodies)), "Text")


def test_template_is_what_most_different_pages_have(spark):
    quoted = "<h2>Summary</h2><blockquote>Said before</blockquote>"
    rows = [(i, "http://a.example/", page(f"{MENU}{quoted}<div>Story {i}</div>{'<div>Shared</div>' if i < 4 else ''}"), None) for i in range(12)]
    rows += [(100 + i, "http://b.example/", page(f"{MENU}<div>Story {min(i, 5)}</div>"), None) for i in range(1000)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i] for i in range(12)] == [f"Summary Said before Story {i}{' Shared' if i < 4 else ''}" for i in range(12)]
    assert all(found[100 + i] == f"Story {min(i, 5)}" for i in range(1000))


def test_boxes_that_all_articles_have_go(spark):
    box = "<div class='stay-tuned'><h3>Like it?</h3><p>Get our letter</p></div>"
    rows = [(i, "http://a.example/", page(f"<article><h1>Story {i}</h1><p>Told</p>{box}<h2 class='x'>End</h2></article>"), None) for i in range(8)]
    rows += [(20, "http://b.example/", page(f"<article>Alone {box}</article>"), None)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: f"Story {i} Told End" for i in range(8)} | {20: "Alone Like it? Get our letter"}


def test_odd_pages(spark):
    rows = [(1, None, None, None), (1, None, None, None), (None, "", "", None), (2, "x", "plain é &am", None), (3, "x", "<![if x]>a</p></div><p", None),
            (4, "x", "<b>" * 20000 + "deep", None), (5, "x", "<article>" + "long text " * 50000, None)]
    found = main_text_report(spark.createDataFrame(rows, SCHEMA)).collect()
    text = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and text[1] == text[None] == ""
    assert text[2] == "plain é &am" and text[3].startswith("a") and text[4] == "deep"
    assert {r.page_id: r.n_chars for r in found}[5] == 499999
    assert main_text_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_names_made_from_headings_keep_their_text(spark):
    bodies = [
        "<article>One<section id='cookies'><h2 id='social-media'>Two</h2>Three</section><h2 id='notice' class='share'>Four</h2><div id='menu'>Five</div></article>",
        "<div class='content share'>One Two Three Four Five</div>",
        "<div class='share'><p>One Two Three Four Five</p></div><div class='menu'><a href='/'>And many other pages of this site to go to</a></div>",
        "<article>One Two Three Four Five<div class='user-comment'>x</div><div id='disqus_thread'>x</div><ol class='commentlist'><li>x</ol></article>",
    ]
    rows = [(i, f"http://{i}.example/", page(b), None) for i, b in enumerate(bodies)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == dict.fromkeys(range(len(bodies)), "One Two Three Four Five")


@pytest.mark.parametrize("piece", ["<a ", "<!--", "<a b='", '<a b="\'', "<", "</", "<p", "<b><p><br></i>", "<div><b></p>", "<script>", "<!", "&amp", "<a =", "<td><table>", "a=' "])
def test_broken_pages_take_no_longer(piece):
    began = time.process_time()
    Page("<b>" * 50_000 + piece * (1_000_000 // len(piece))).main()
    assert time.process_time() - began < 8


def test_markup_as_browsers_read_it(spark):
    html = """<p title="a > b">1 < 2<!-- x > --> 3<br/>4 <i class=x'>it's</i><script>"</p>"</script ><p/>5<a href=/x/>6</a><![CDATA[x]]><textarea></p></textarea>7</p"""
    found = extract_main_text(spark.createDataFrame([(1, "x", html, None)], SCHEMA)).first().text
    assert found == "1 < 2 3 4 it's 567"


def test_template_counts_equal_counting_every_subtree(spark):
    boxes = [f"<div class='b{k}'>Box {k}</div>" for k in range(6)]
    pages = [(i, f"h{i % 2}", page("".join(b for k, b in enumerate(boxes) if i % (k + 1) == 0) + f"<div>Story {i}</div>")) for i in range(40)]
    on = defaultdict(set)
    for i, host, html in pages:
        for e in Page(html).elements:
            if e.tag == "div":
                on[host, e.hash].add(i)
    expected = {key for key, ids in on.items() if len(ids) >= 10}
    found = site_templates(spark.createDataFrame(pages, "page_id long, host string, html string")).collect()
    assert {(r.host, h % 2**64) for r in found for h in r.template} == expected
    assert len(expected) == 4
