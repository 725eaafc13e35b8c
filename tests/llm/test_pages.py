"""Links between addresses against a search of the whole graph, and what counts as an article."""

from __future__ import annotations

import random
import time

import pytest

from tabstack.llm import main_text
from tabstack.llm.url_rules import judge_urls, leads_to

SCHEMA = "page_id long, url string, html string"
PROSE = "<p>The first people, who came early, saw it all; nobody else did, and that was fine.</p>"


def article(inside: str) -> str:
    return f"<body><nav><a>Home</a></nav><article>{PROSE * 3}{inside}</article><footer>About</footer></body>"


def test_blocks_reach_exactly_the_addresses_that_links_join(spark):
    draw = random.Random(8)
    # Made-up sites, a tenth of them blocked, whose pages name each other as canonical.
    urls = [f"http://{'bad' if i % 10 == 0 else 'ok'}{i}.org{draw.choice(['', '/', '/a'])}" for i in range(120)]
    links = [(urls[i], draw.choice(urls)) for i in range(0, 120, 2)]
    pages = [(i, url, "".join(f'<link rel="canonical" href="{to}">' for start, to in links if start == url)) for i, url in enumerate(urls)]
    rules = [("block", f"bad{i}.org/") for i in range(0, 120, 10)]

    def same(url: str) -> str:
        return url if url.count("/") > 2 else f"{url}/"

    joined = {same(u): {same(u)} for u in urls}
    for a, b in links:
        both = joined[same(a)] | joined[same(b)]
        joined |= dict.fromkeys(both, both)
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(pages, SCHEMA), rules).collect()}
    blocked = {i for i, url in enumerate(urls) if any("bad" in other for other in joined[same(url)]) and (len(joined[same(url)]) > 1 or url.count("/") > 2)}
    assert {i for i, verdict in found.items() if verdict == "block"} == blocked


@pytest.mark.parametrize(
    ("html", "found"),
    [
        ('<!-- <link rel="canonical" href="/old"> --><link rel="canonical" href="/new">', ["http://a.org/new"]),
        ('<link rel="canonical" href="x"><base href="http://b.org/deep/"><base href="http://c.org/">', ["http://b.org/deep/x"]),
        ("<script>write('<link rel=canonical href=/s>')</script>", []),
        ('<base href="/d/"><meta http-equiv="refresh" content="0;url=y">', ["http://a.org/d/y"]),
    ],
)
def test_links_that_count(html, found):
    assert leads_to("http://a.org/p/q", html) == found


def test_ids_that_repeat_a_title_take_nothing_away():
    inside = f'<h2 id="related-work">Related work</h2>{PROSE}<h3 id="search">Search</h3>{PROSE}<section id="discussion"><h2>Discussion</h2>{PROSE}</section>'
    lines = main_text.main_text(article(inside)).split("\n")
    assert lines.count("Related work") == lines.count("Search") == lines.count("Discussion") == 1 and len(lines) == 9
    assert main_text.main_text(article(f'<div id="comments">{PROSE}</div>')).count("\n") == 2


def test_path_scores_decide_about_parts_in_doubt(monkeypatch):
    page = article('<div id="related"><ul><li><a>One more</a></li><li><a>And two</a></li></ul></div>')
    assert "One more" not in main_text.main_text(page)
    monkeypatch.setattr(main_text, "DOUBTFUL_SHARE", 1e-9)  # no score is too low now
    assert "One more" in main_text.main_text(page)


@pytest.mark.parametrize("page", ["<b>x<p>y " * 60_000, "<b>" * 60_000 + "<td>a.</td>" * 60_000, "<i>" + "<b>" * 60_000 + "<div>" + "</i>" * 60_000])
def test_broken_pages_take_time_by_their_length(page):
    start = time.process_time()
    main_text.main_text(page)
    assert time.process_time() - start < 30
