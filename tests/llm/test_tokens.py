"""Streaming encoder, decoder and token counts against the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabstack.llm.byte_bpe import ByteBpe, encode_documents, merge_lookahead, round_trip_digests
from tabstack.llm.token_counts import TokenCounter, count_tokens
from tests.llm.helpers import documents, needs_tokenizers, tokenizer

PARTS = ["the", "Er", "in", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "'", "é", "Σ", "日本", "!", "123", "<|endoftext|>", "<|endof", "aaaa", "\U0001f4a1", "́"]


def odd_texts(n: int) -> list[str]:
    """Made-up texts of pieces that tokenizers treat in special ways."""
    draw = random.Random(n)
    return ["".join(draw.choices(PARTS, k=draw.randrange(250))) for _ in range(n)]


def test_lookahead_covers_a_chain_of_merges():
    # A later "d" decides about "cd", so about "bc", so about "ab": three bytes back.
    assert merge_lookahead([(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]) == 3
    assert merge_lookahead([]) == 0


@needs_tokenizers
def test_windows_of_any_size_give_the_tokens_of_the_whole_text():
    path = tokenizer("byte_bpe_50k.json")
    library, large, small = Tokenizer.from_file(path), ByteBpe(path), ByteBpe(path, window=40)
    for text in [*odd_texts(400), "a" * 5000, "日本語" * 900, " " * 3000 + "x", "ab1" * 900, "etaoin" * 700]:
        ids = library.encode(text, add_special_tokens=False).ids
        for bpe in (large, small):
            assert [int(i) for run in bpe.encode(text) for i in run] == ids
            assert "".join(bpe.decode(bpe.encode(text))) == library.decode(ids, skip_special_tokens=False)


@needs_tokenizers
def test_round_trip_of_odd_rows(spark):
    path = tokenizer("byte_bpe_50k.json")
    rows = [(1, None), (2, ""), (3, "Some text."), (3, "Some text."), (4, "long text " * 20_000)]
    found = sorted(round_trip_digests(documents(spark, rows), path).collect())
    assert [r.n_tokens for r in found[:2]] == [0, 0]
    for row, (_, text) in zip(found, rows, strict=True):
        ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert [len(r.ids) for r in sorted(encode_documents(documents(spark, rows), path).collect())] == [r.n_tokens for r in found]
    assert round_trip_digests(documents(spark, []), path).count() == 0


@needs_tokenizers
def test_spliced_chunks_count_like_the_whole_text():
    path = tokenizer("word_bpe_49k.json")
    library, large, small = Tokenizer.from_file(path), TokenCounter(path), TokenCounter(path, chunk_chars=60, overlap_chars=4)
    for text in [*odd_texts(400), "word " * 2000, "unbroken" * 300, "x" * 150 + " y"]:
        assert large.count(text) == small.count(text) == len(library.encode(text, add_special_tokens=False).ids)


@needs_tokenizers
def test_counts_of_odd_rows(spark):
    rows = documents(spark, [(1, None), (2, ""), (3, "two words"), (3, "two words")])
    counted = rows.select("doc_id", count_tokens(F.col("text"), tokenizer("word_bpe_49k.json")).alias("n"))
    assert sorted(map(tuple, counted.collect())) == [(1, 0), (2, 0), (3, 2), (3, 2)]


@needs_tokenizers
def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(tokenizer("word_bpe_49k.json"))
