"""The conversation trie against one that is built from whole turn sequences."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tabstack.llm import prefix_trie
from tabstack.llm.prefix_trie import DoubleArray

SCHEMA = "conv_id long, turn int, role string, text string, n long, path string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [p for p in members if p[: len(node)] == node]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), sum(len(p) == len(node) + 1 for p in below), len(leaves), saved, digest))
    return sorted(rows)


@pytest.mark.parametrize("shard_turns", [10_000, 40, 6])
def test_figures_do_not_depend_on_how_the_trie_is_cut(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "BLOCK_IDS", 3)
    draw = random.Random(1)
    # Made-up turns: few texts, so that many conversations begin alike or are copies.
    said = [("user", "a b"), ("bot", "a b"), ("user", "x y z"), ("user", "")]
    conversations = {i: draw.choices(said, [6, 2, 1, 1], k=draw.randrange(5)) for i in range(60)}
    rows = [(i, turn, *t, 1, "p") for i, turns in conversations.items() for turn, t in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert sorted(map(tuple, found.collect())) == plain_trie(conversations)


def test_odd_rows(spark):
    # Made up: a null turn stands first, null texts are empty, repeated rows are repeated turns.
    rows = [(7, 1, "user", "two words"), (7, None, None, None), (7, 1, "user", "two words"), (8, 4, "", ""), (None, 1, "user", "nobody's")]
    found = prefix_trie.prefix_trie(spark.createDataFrame([(*r, 1, "p") for r in rows], SCHEMA))
    assert sorted(map(tuple, found.collect())) == plain_trie({7: [("", ""), ("user", "two words"), ("user", "two words")], 8: [("", "")]})
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_double_array_finds_exactly_the_children_it_was_given():
    draw, trie, known = np.random.default_rng(2), DoubleArray(8), {}
    parents = np.array([0])
    for _ in range(4):
        pairs = sorted({(int(p), int(t)) for p in parents for t in draw.integers(0, 300, draw.integers(1, 9))})
        level = np.array(pairs)
        trie.add_level(level[:, 0], level[:, 1])
        parents = trie.children(level[:, 0], level[:, 1])
        known |= dict(zip(pairs, parents.tolist(), strict=True))
    assert len(set(known.values())) == len(known) and min(known.values()) > 0
    for node in [0, *known.values()]:
        found = trie.children(np.full(300, node), np.arange(300))
        assert {(node, t): s for t, s in enumerate(found.tolist()) if s >= 0} == {k: s for k, s in known.items() if k[0] == node}
