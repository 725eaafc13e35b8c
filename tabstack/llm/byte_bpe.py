"""Byte-level BPE encoding and decoding of whole texts in constant memory.

The encoder is a streaming transducer. It reads a text window by window and emits a token as
soon as no later character can change it:

- Pieces never reach over the start of white space that follows a word, so all tokens before
  the last such place in a window are final.
- Inside one piece longer than a window, a change of later bytes moves back through merges of
  rising rank only. The longest way back that the merge list allows is the lookahead;
  tokens that end further than that before the window's end are final.

The decoder turns token ids back into text as they come, holding only the bytes of a
character that is not complete yet.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a text is cut into pieces before merging; the tokenizer files of this kind all use it.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW = 1 << 16
# The end of the last word in a window that white space follows.
LAST_WORD_END = re.compile(r"(?s:.*)\S(?=[ \n])")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the tokenizer file's token strings."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def merge_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes that a change of later text can reach back over, at most.

    Where two texts begin to differ, the token after the common part differs. A merge of the
    last common token with it moves that place back by the token's length; what follows it is
    then the merged token in one text and the unmerged one in the other. Merges apply in
    order of rank, so going through the list from its end gives, for each token, how far a
    difference that starts with it can still move.
    """
    reach: dict[bytes, int] = {}
    for left, right in reversed(merges):
        after = max(reach.get(left, 0), reach.get(left + right, 0))
        reach[right] = max(reach.get(right, 0), len(left) + after)
        reach[left] = max(reach.get(left, 0), reach.get(left + right, 0))
    return max(reach.values(), default=0)


class ByteBpe:
    """Streaming encoder and decoder for one tokenizer file (byte-level BPE, JSON)."""

    def __init__(self, path: str, window: int = WINDOW) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        step = spec["pre_tokenizer"]
        if spec["normalizer"] or spec["model"]["type"] != "BPE" or (step["type"], step["add_prefix_space"], step["use_regex"]) != ("ByteLevel", False, True):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        alphabet = byte_alphabet()

        def raw(token: str) -> bytes:
            return bytes(alphabet[c] for c in token)

        merges = [tuple(map(raw, m.split(" ") if isinstance(m, str) else m)) for m in spec["model"]["merges"]]
        ids = {raw(token): i for token, i in spec["model"]["vocab"].items()}
        ranked = list(dict.fromkeys([*(bytes([b]) for b in range(256)), *(a + b for a, b in merges)]))
        ranks = {token: rank for rank, token in enumerate(ranked)}
        self.id_of_rank = np.array([ids[token] for token in ranked], np.int64)
        self.merge = tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.merge_one = tiktoken.Encoding("one-piece", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.length_of_rank = np.array([len(token) for token in ranked], np.int64)
        self.pieces = regex.compile(PIECES)
        self.lookahead = merge_lookahead(merges)
        self.window = window
        self.special = added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        known = [*ids.items(), *((token.encode(), i) for token, i in added.items())]
        self.bytes_of_id = [b""] * (1 + max(i for _, i in known))
        for token, i in known:
            self.bytes_of_id[i] = token

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """Token ids of the whole text, in runs that are final when they are given."""
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                yield np.array([self.special[part]])
            elif part:
                yield from self._encode_ordinary(part)

    def _encode_ordinary(self, text: str) -> Iterator[np.ndarray]:
        at = 0
        while len(text) - at > self.window:
            if final := LAST_WORD_END.match(text, at, at + self.window):
                end = final.end()
            else:
                end, first = at, None
                for piece in self.pieces.finditer(text, at):
                    first = first or piece
                    if piece.end() > at + self.window:
                        break
                    # A cut inside white space would change how the rest of it is divided.
                    end = end if piece[0].isspace() else piece.end()
                if end == at:
                    yield from self._encode_piece(first[0])
                    at = first.end()
                    continue
            yield self.id_of_rank[self.merge.encode_ordinary(text[at:end])]
            at = end
        if at < len(text):
            yield self.id_of_rank[self.merge.encode_ordinary(text[at:])]

    def _encode_piece(self, piece: str) -> Iterator[np.ndarray]:
        """Tokens of one piece that is longer than a window."""
        at, window = 0, self.window + self.lookahead
        while len(piece) - at > window:
            read = piece[at : at + window].encode()
            ranks = self.merge_one.encode_ordinary(piece[at : at + window])
            ends = np.cumsum(self.length_of_rank[ranks])
            final = int(np.searchsorted(ends, len(read) - self.lookahead, side="right"))
            while final and read[ends[final - 1]] & 0xC0 == 0x80:  # inside a character
                final -= 1
            if final:
                yield self.id_of_rank[ranks[:final]]
                at += len(read[: ends[final - 1]].decode())
            else:
                window *= 2
        yield self.id_of_rank[self.merge_one.encode_ordinary(piece[at:])]

    def decode(self, runs: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of the token ids, given as soon as its characters are complete."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for run in runs:
            yield state.decode(b"".join(map(self.bytes_of_id.__getitem__, run.tolist())))
        yield state.decode(b"", final=True)


@functools.lru_cache(maxsize=2)
def load_byte_bpe(path: str) -> ByteBpe:
    """The tokenizer of a file, read once in each Python worker."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids) with the token ids of each whole text; a null or empty text has none.

    ``tokenizer_path`` must be readable on every executor. Strings of special tokens that
    occur in a text become those tokens. Repeated rows each get their row; other columns of
    ``docs`` are ignored.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_byte_bpe(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [np.concatenate([np.empty(0, np.int64), *bpe.encode(x.as_py() or "")]) for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(each, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of each text, encoded and decoded again.

    The digests are taken while tokens stream through, so neither the ids nor the decoded
    text of a document are held whole. ``ids_sha256`` covers the decimal ids joined by commas,
    ``decoded_sha256`` the decoded text in UTF-8. A null text counts as empty.
    """

    def digests(bpe: ByteBpe, text: str) -> tuple[int, str, str]:
        n, of_ids, of_text = 0, hashlib.sha256(), hashlib.sha256()

        def passing() -> Iterator[np.ndarray]:
            nonlocal n
            for run in bpe.encode(text):
                of_ids.update(("," * bool(n) + ",".join(map(str, run.tolist()))).encode())
                n += len(run)
                yield run

        for decoded in bpe.decode(passing()):
            of_text.update(decoded.encode())
        return n, of_ids.hexdigest(), of_text.hexdigest()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_byte_bpe(tokenizer_path)
        for batch in batches:
            n, ids, text = zip(*(digests(bpe, x.as_py() or "") for x in batch.column(1)), strict=True) if batch.num_rows else ([], [], [])
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(text, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(each, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
