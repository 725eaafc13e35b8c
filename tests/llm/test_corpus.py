"""Main text, source mixing, neighbours, chat transcripts and the whole pipeline."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabstack.llm.chat import render_conversations
from tabstack.llm.main_text import extract_main_text, main_text
from tabstack.llm.mixing import mix_sources, mixed_documents, source_targets, with_draws
from tabstack.llm.neighbours import nearest
from tabstack.llm.quality import judge_quality
from tests.llm.helpers import documents, needs_tokenizers

LONG = "A paragraph with commas, full stops, and enough words to count as prose; it goes on."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<nav><a>Home</a></nav><footer>&copy; me</footer>", ""),
        (f"<body><nav>Menu</nav><article><h1>Title</h1><p>{LONG}<p>Short.</article><div class=ad>Buy, now.</div>", f"Title\n{LONG}\nShort."),
        (f"<div id=wrap><div class='side-bar sidebar'>Links, more.</div><div><h2>T &amp; t</h2><p>{LONG}</p><ul><li>One<li>Two</ul><p>{LONG}</p></div></div>", f"T & t\n{LONG}\nOne\nTwo\n{LONG}"),
        (f"<article><p>{LONG}</p><section class='comments'><p>{LONG}</p></section><form>{LONG}</form><script>'</p>'</script></article>", LONG),
        (f"<header><h1>Site</h1></header><main><header><h1>Head</h1></header><p>{LONG[:9]}<b>{LONG[9:]}</b></main>", f"Head\n{LONG}"),
        (f"<p>{LONG}<!-- hidden --> a&nbsp;\n b<br>c", f"{LONG} a b c"),
        (f"<body><form id=aspnetForm><nav>Menu</nav><div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div><footer>Me, 2020.</footer></form>", f"Title\n{LONG}\n{LONG}"),
        (f"<div class='page has-sidebar'><div><p>{LONG}</p><p>{LONG}</p></div><div class=sidebar><p>{LONG}</p></div></div>", f"{LONG}\n{LONG}"),
        (f"<div class=with-comments><div><p>{LONG}</p></div><ol class=comments>{f'<li class=comment>{LONG}</li>' * 9}</ol></div>", LONG),
        (f"<p>{LONG} <span class=ad>Buy, now.</span>End.<div hidden><p>{LONG * 3}</div>", f"{LONG} End."),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_main_text_keeps_rows_and_long_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, f"<article>{'<p>x.' * 50_000}"), (2, "<div>" * 20_000 + "deep")], "page_id long, html string")
    assert [len(r[0]) for r in pages.orderBy("page_id", F.length("html")).select(extract_main_text(F.col("html"))).collect()] == [0, 4, 149_999]


def test_targets_share_what_small_sources_cannot_take(spark):
    sizes = {"a": 1000, "b": 10, "c": 400, None: 200}
    found = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    left = sum(sizes.values()) - 30
    assert found == pytest.approx({"a": left / 5, "b": 30, "c": 3 * left / 5, None: left / 5})


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randrange(200), None, draw.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    docs = documents(spark, [*rows, (5000, None, None, "d"), (5001, None, None, "d")])
    found = mix_sources(docs)
    by_source = found.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect()
    assert sum(r.target for r in by_source) == pytest.approx(sum(r["size"] for r in by_source))
    for r in by_source:
        assert r["size"] == r.source_size
        assert r.taken == pytest.approx(r.target, abs=3)
    assert found.where("taken > 3 * size").count() == 0
    again = mix_sources(docs.repartition(7))
    assert found.exceptAll(again).count() == 0
    taken = {r.doc_id: r.taken for r in found.where("taken > 0").collect()}
    held = mixed_documents(docs).groupBy("doc_id").agg(F.count("*").alias("n"), F.first("text").alias("text")).where("text like '%w%'").collect()
    assert {r.doc_id: r.n * len(r.text.split()) for r in held} == taken
    assert mix_sources(documents(spark, [])).count() == 0


def test_key_ranges_are_small_for_every_weight(spark):
    for text in ("plain words only", "# a * b | c"):
        drawn = with_draws(documents(spark, [(i, text, None, "a") for i in range(4000)]))
        assert drawn.groupBy("mix_range").count().agg(F.max("count")).first()[0] < 20


def test_neighbours_against_all_distances(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((20, 24))
    vectors = (centres[draw.integers(0, 20, 700)] + 0.4 * draw.standard_normal((700, 24))).astype(np.float32)
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [0.0] * 24), (1020, [float("nan")] * 24), (1030, [None] * 24), (1040, [1.0]), (10, rows[10][1])]
    table = spark.createDataFrame([(*r, 1, 0.5) for r in [*rows, *odd]], "vec_id long, embedding array<float>, rank int, score double")
    found = nearest(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, 700, 10):
        distance = np.sqrt(((vectors.astype(float) - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(700), distance))[:10]
        own = [r for r in found if r.query_id == q]
        assert [r.rank for r in own] == list(range(1, 11))
        assert [r.score for r in own] == pytest.approx([distance[r.vec_id] for r in own])
        hits += len({r.vec_id for r in own} & set(best.tolist()))
        if q == 0:
            assert [r.vec_id for r in own] == best.tolist()
    assert len(found) == 700 and hits >= 0.9 * 700


def test_neighbours_where_the_first_ids_are_copies(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((4000, 32)).astype(np.float32)
    vectors[:400] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    queries = range(400, 4000, 40)
    found = nearest(table, (F.col("vec_id") >= 400) & (F.col("vec_id") % 40 == 0)).collect()
    hits = 0
    for q in queries:
        distance = np.sqrt(((vectors.astype(float) - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.lexsort((np.arange(4000), distance))[:10].tolist()))
    assert hits >= 0.95 * 10 * len(queries)


def test_neighbours_of_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 3.0]), (2, [4.0, 2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 3.0)]
    assert nearest(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert nearest(table, F.col("vec_id") == 9).count() == 0


# Chat turns made up for this test.
HELLO, ANSWER, MORE = ("user", "Hello"), ("assistant", "Hi there."), ("user", "More?")


def test_snapshots_of_longer_chats_are_dropped(spark):
    chats = {1: [HELLO], 2: [HELLO, ANSWER], 3: [HELLO, ANSWER, MORE], 4: [HELLO, ANSWER, MORE], 5: [ANSWER, HELLO], 6: [(None, None)], 7: [("", None)]}
    rows = [(conv, turn, *said, 9) for conv, turns in chats.items() for turn, said in enumerate(turns)]
    table = spark.createDataFrame([*rows, rows[3]], "conv_id long, turn int, role string, text string, turns int")
    found = {r.conv_id: r for r in render_conversations(table).collect()}
    assert sorted(found) == [3, 5, 6, 7]
    assert (found[3].n_turns, found[3].n_copies) == (3, 2)
    assert found[3].text == "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi there.<|im_end|>\n<|im_start|>user\nMore?<|im_end|>\n"
    assert found[6].text == "<|im_start|>unknown\n<|im_end|>\n"
    assert render_conversations(table.limit(0)).count() == 0


@needs_tokenizers
def test_pipeline_over_the_smallest_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    now = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, sf0001)
        assert now.columns == docs.columns
        assert 0 < now.count()
    encoded = corpus_pipeline.run(spark, sf0001)
    assert encoded.columns == ["doc_id", "ids"]
    assert encoded.count() == now.count()


def test_mixing_keeps_columns_whose_names_it_uses_itself(spark):
    rows = [(i, f"some words of text {i}", f"s{i % 2}", 7, f"t{i}", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_size int, target string, mix_times int")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= set(rows) and mixed.count() > 20


def test_capitals_among_other_letters_are_no_defect(spark):
    # Made up for this test: a Russian text with a Latin abbreviation.
    text = "Вчера вечером представители NATO встретились в столице и долго обсуждали новые планы на следующий год."
    judged = judge_quality(documents(spark, [(1, text)] + [(i, f"{text} {i}".replace("NATO", "союза")) for i in range(2, 40)]))
    assert judged.select(F.round("quality.probability", 6)).distinct().count() == 1
