"""The BPE transducer against the tiktoken library."""

from __future__ import annotations

import random

import numpy as np
import tiktoken

from tabstack.llm.bpe_transducer import ID, PIECES, STRETCH, Transducer, decode_documents, encode_documents
from tests.llm.helpers import documents, needs_tokenizers, tokenizer

# Made-up pieces that meet in ways which BPE has to sort out.
PARTS = ["the", "Er", "in", " ", "  ", "\n", "\x1c", "\x85", "'s", "'", "é", "日本", "!", "123", "aaaa", "ab", "ing", "tion", "--", "<|endoftext|>", "\U0001f4a1"]


def ids_of(transducer: Transducer, text: str) -> list[int]:
    return np.frombuffer(b"".join(transducer.encode(text)), ID).tolist()


@needs_tokenizers
def test_ids_equal_those_of_the_library_whether_states_are_kept_or_dropped():
    large = Transducer(tokenizer("byte_bpe_50k.tiktoken"))
    small = Transducer(tokenizer("byte_bpe_50k.tiktoken"), max_states=20)
    library = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=large.ranks, special_tokens={})
    draw = random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(60))) for _ in range(500)]
    texts += ["".join(draw.choices("abcdeinorst"[: draw.randrange(2, 11)], k=60)) for _ in range(500)]
    texts += ["a" * (3 * STRETCH + 5), "ab" * STRETCH, "日本語" * STRETCH, " " * 9000 + "x"]
    for text in texts:
        ids = library.encode_ordinary(text)
        assert ids_of(large, text) == ids_of(small, text) == ids
        assert "".join(large.decode(np.array([i], ID).tobytes() for i in ids)) == text


@needs_tokenizers
def test_a_long_piece_gives_its_first_ids_before_its_end_is_read():
    transducer, read = Transducer(tokenizer("byte_bpe_50k.tiktoken")), []

    class Piece(bytes):
        def __getitem__(self, part):
            read.append(part.stop)
            return bytes.__getitem__(self, part)

    next(transducer.encode_piece(Piece(b"etaoin" * STRETCH)))
    assert read == [STRETCH]


@needs_tokenizers
def test_odd_rows(spark):
    path = tokenizer("byte_bpe_50k.tiktoken")
    rows = [(1, None), (2, ""), (3, "Some text."), (3, "Some text."), (4, "long text " * 20_000), (None, "no id")]
    found = decode_documents(encode_documents(documents(spark, rows), path), path).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted((i or 0, text or "") for i, text in rows)
    assert {r.doc_id: len(r.ids) for r in found}[1] == 0
    assert sorted(map(str, encode_documents(documents(spark, rows), path, decode=True).collect())) == sorted(map(str, found))
    assert encode_documents(documents(spark, []), path).count() == 0
    broken = spark.createDataFrame([(1, np.array([transducer_id(path, b"\xe6")], ID).tobytes()), (2, None)], "doc_id long, ids binary")
    assert sorted((r.doc_id, r.text) for r in decode_documents(broken, path).collect()) == [(1, "�"), (2, "")]


def transducer_id(path: str, token: bytes) -> int:
    return Transducer(path).ranks[token]
