"""Near-duplicate detection against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tabstack.llm.components import connected_components
from tabstack.llm.simhash import fingerprint, keep_one_per_group, near_links, simhash_components
from tests.llm.helpers import documents


def slow_fingerprint(text: str, n: int = 4) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", ["", "One", "one two three", "A b c d E f g " * 30, "é ü ß ñ ö", " \n\t "])
def test_fingerprint_is_the_bitwise_majority(text):
    assert fingerprint(text.encode(), 4) & (1 << 64) - 1 == slow_fingerprint(text)


def components_of_all_pairs(bits: dict[int, int], most: int) -> dict[int, int]:
    group = {k: k for k in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= most and group[b] > group[a]:
                    group[b] = group[a]
                    changed = True
    return group


@pytest.mark.parametrize(("most", "block_rows"), [(1, 2048), (4, 2048), (4, 7), (7, 50)])
def test_links_connect_what_all_pairs_connect(spark, most, block_rows):
    draw = random.Random(most)
    bits = {}
    for i in range(160):
        base = bits[draw.randrange(i)] if i and draw.random() < 0.8 else draw.getrandbits(64)
        for _ in range(draw.randrange(most + 3)):
            base ^= 1 << draw.randrange(64)
        bits[i] = base
    signed = [(k, int(np.uint64(v).view(np.int64))) for k, v in bits.items()]
    links = near_links(spark.createDataFrame(signed, "node long, bits long"), most, block_rows)
    found = {k: k for k in bits} | {r.node: r.component for r in connected_components(links).collect()}
    assert found == components_of_all_pairs(bits, most)


def test_a_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (200, 201), (201, 200)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {i: 0 for i in range(61)} | {200: 200, 201: 200}


def test_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog and runs away"
    rows = [(5, text), (3, text.upper()), (9, None), (7, ""), (8, " \n"), (4, "something else entirely is written here"), (4, "something else entirely is written here"), (2, "word " * 50_000)]
    found = simhash_components(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(2, 2), (3, 3), (4, 4), (4, 4), (5, 3), (7, 7), (8, 7), (9, 7)]
    assert {r.fingerprint for r in found if r.doc_id > 6} == {"0" * 16}
    kept = keep_one_per_group(documents(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 7]
    assert kept.columns == documents(spark, rows).columns


def test_documents_without_an_id_stay_unless_copied(spark):
    texts = [f"{word} stands at the start of a text that has {word} and {word} in many of its {word} places" for word in ("apple", "river", "stone")]
    rows = [(1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1].upper()), (None, texts[2])]
    kept = keep_one_per_group(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, texts[1]), (0, texts[2]), (1, texts[0])]


def test_empty_table(spark):
    assert simhash_components(documents(spark, [])).count() == 0


def test_near_copies_without_ids(spark):
    text = " ".join(f"word{i}" for i in range(400))
    docs = documents(spark, [(None, text), (5, f"{text} more"), (None, "quite another text without a twin"), (9, "one of its own")])
    found = {r.fingerprint: (r.doc_id, r.component_id) for r in simhash_components(docs).collect()}
    assert sorted(found.values(), key=str) == sorted([(None, 5), (5, 5), (None, None), (9, 9)], key=str)
