"""Quality rules, language identification and URL rules."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from tabstack.llm.language import held_out, identify_languages
from tabstack.llm.quality import fit_rule_weights, judge_quality, measure, repeated_words
from tabstack.llm.url_rules import judge_urls, leads_to
from tests.llm.helpers import documents


def slow_measures(text: str) -> tuple[int, int, int, int, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = text.split("\n")
    repeats = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def test_measures_against_plain_counting():
    draw = random.Random(3)
    for _ in range(300):
        text = "".join(draw.choices(["a", "bé", "c#", " ", " ", "\n", "\t", "\xa0", "a b c d e f g h i\n", "**"], k=draw.randrange(60)))
        assert measure(text.encode())[:5] == slow_measures(text)
    assert repeated_words([]) == 0


def test_model_trusts_votes_that_agree():
    patterns = [((1, 1, 0), 900), ((-1, 0, -1), 80), ((1, 1, -1), 2), ((0, 1, 0), 18)]
    bias, weights = fit_rule_weights(patterns)
    assert weights[0][0] < -2 < 0 < weights[0][1]
    assert all(bad <= 0 <= good for bad, good in weights)
    assert bias > 0
    assert fit_rule_weights([]) == (0.0, [])


# Made up for this test: prose, the same with symbols between the words, and repeated text.
PROSE = "Every morning the old baker opened his shop and greeted the first people who came for bread. " * 1


def test_quality_of_odd_rows(spark):
    good = [(i, f"{PROSE}Number {i} was the last that day, and nobody else came before evening fell.") for i in range(60)]
    noisy = [(100 + i, " ".join(f"{w}### {i}$$$" for w in PROSE.split())) for i in range(6)]
    rows = [*good, *noisy, (200, None), (201, ""), (202, PROSE * 40), (3, good[3][1])]
    found = judge_quality(documents(spark, rows))
    assert found.columns == [*documents(spark, []).columns, "quality"]
    kept = sorted(r.doc_id for r in found.where("quality.kept").select("doc_id").collect())
    assert kept == sorted([*range(60), 3])
    assert {r.doc_id for r in found.where("quality.base_failed").select("doc_id").collect()} == {200, 201, 202}
    assert judge_quality(documents(spark, [])).count() == 0


WORDS = {"en": "the and of with from this that water house", "de": "und der nicht über schön wasser haus straße", "fr": "le été où garçon maison être avec une"}


def test_language_on_held_out_texts(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(WORDS[lang].split(), k=12)), lang) for i, lang in enumerate([*WORDS] * 60)]
    odd = [(900, None, "en"), (901, "", None), (902, "12 + 3 = ?", "fr"), (903, "Wasser über der Straße " * 20_000, None)]
    docs = documents(spark, [*rows, *odd])
    found = {r.doc_id: r for r in identify_languages(docs).select("doc_id", held_out(docs.doc_id).alias("out"), "language.*").collect()}
    unseen = [(found[i].lang_pred, lang) for i, _, lang in rows if found[i].out]
    assert len(unseen) > 20 and all(a == b for a, b in unseen)
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert found[903].lang_pred == "de" and 0 <= found[903].score <= 1


def test_texts_in_no_labelled_language(spark):
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choices(WORDS[lang].split(), k=40)), lang) for i, lang in enumerate([*WORDS] * 60)]
    others = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
        # Random letters made up for this test.
        " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)),
    ]
    docs = documents(spark, [*rows, *((1000 + i, text) for i, text in enumerate(others))])
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == set(range(len(rows)))


def test_language_without_labels_or_rows(spark):
    assert [r.language.lang_pred for r in identify_languages(documents(spark, [(1, "text")])).collect()] == ["und"]
    assert identify_languages(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("html", "found"),
    [
        ('<link href="/b?x=1&amp;y=2" rel="Canonical">', ["https://a.org/b?x=1&y=2"]),
        ("<META http-equiv=refresh content='0; URL=http://c.net/'>", ["http://c.net/"]),
        ('<link rel="stylesheet" href="/s.css"><meta name="refresh" content="0;url=/n">', []),
        ("<link rel=canonical>", ["https://a.org/p/q"]),
    ],
)
def test_addresses_that_a_page_leads_to(html, found):
    assert leads_to("https://a.org/p/q", html) == found


def test_blocks_reach_aliases_but_not_allowed_addresses(spark):
    rules = [("block", "bad.org/"), ("allow", "bad.org/ok/"), ("block", "net/x")]

    def canonical(url):
        return f'<head><link rel="canonical" href="{url}"></head>'

    pages = [
        (1, "http://Bad.ORG/page?q=1#top", None),
        (2, "http://one.com/a", canonical("http://two.com/b")),
        (3, "http://two.com/b#part", canonical("//www.bad.org/page")),
        (4, "http://bad.org/ok/1", canonical("http://two.com/b")),
        (5, "http://notbad.org/", ""),
        (6, None, canonical("http://bad.org/")),
        (7, "no address", None),
        (8, "http://sub.net/xy", None),
        (8, "http://sub.net/xy", None),
        (9, "http://sub.net", None),
    ]
    table = spark.createDataFrame([(*p, "mine") for p in pages], "page_id long, url string, html string, verdict string")
    found = sorted(tuple(r) for r in judge_urls(table, rules).select("page_id", "host", "path", "rule", "verdict").collect())
    assert found == [
        (1, "bad.org", "/page", "bad.org/", "block"),
        (2, "one.com", "/a", None, "block"),
        (3, "two.com", "/b", None, "block"),
        (4, "bad.org", "/ok/1", "bad.org/ok/", "allow"),
        (5, "notbad.org", "/", None, "allow"),
        (6, "", "", None, "allow"),
        (7, "", "", None, "allow"),
        (8, "sub.net", "/xy", "net/x", "block"),
        (8, "sub.net", "/xy", "net/x", "block"),
        (9, "sub.net", "", None, "allow"),
    ]
    assert judge_urls(table.limit(0), rules).count() == 0
