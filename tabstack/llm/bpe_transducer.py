"""Byte-level BPE as a finite-state transducer that is built while texts pass through it.

Two tokens may stand side by side only if BPE would merge nothing across their border. So at
every place in a piece of text where a token may end, exactly one token can end. A state of
the transducer is what the bytes read so far leave open: each token that may have begun, with
the token before it. States and steps are made when a text first needs them and kept for the
texts that follow, so most bytes cost one lookup.

The tokens that all open ways share are final and leave the transducer. None of these ways
began further back than the longest token reaches, which bounds how long tokens wait.

The decoder holds no more than the bytes of a character that is not complete yet.
"""

from __future__ import annotations

import base64
import codecs
import functools
from collections.abc import Iterable, Iterator
from itertools import batched
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a text is cut into pieces that are encoded one by one, for vocabularies of this kind.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Ids are kept as unsigned 32-bit integers in this byte order.
ID = np.dtype("<u4")
# States, and short pieces with their ids, that a worker keeps before it starts afresh.
MAX_STATES, MAX_PIECES, SHORT = 250_000, 250_000, 40
# Bytes of a long piece after which its final tokens are given, and pieces in a run.
STRETCH, PIECES_PER_RUN = 4096, 10_000
NEVER = float("inf")


class State(dict):
    """Maps the next byte to the next state."""

    __slots__ = ("transducer", "ways", "ended")

    def __init__(self, transducer: Transducer, ways: tuple[bytes, ...]) -> None:
        # For each way a begun token and the token before it; on the last way none is begun.
        self.transducer, self.ways, self.ended = transducer, ways, ways[-1]

    def __missing__(self, byte: int) -> State:
        following = self[byte] = self.transducer.step(self.ways, byte)
        return following


class Transducer(dict):
    """Encoder and decoder for a file of token ranks; as a dict, it maps known pieces to their ids."""

    def __init__(self, path: str, max_states: int = MAX_STATES) -> None:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.ranks, self.max_states = ranks, max_states
        self.token_of_id = dict(zip(ranks.values(), ranks, strict=True))
        # Each beginning of a token, and each token, as the one object that all states share.
        self.begun = {part: part for token in ranks for part in (token[:n] for n in range(1, len(token)))}
        self.whole = {token: token for token in ranks}
        self.edge = functools.lru_cache(1 << 17)(self._edge)
        self.apart = functools.lru_cache(1 << 17)(self._apart)
        self.states: dict[tuple, State] = {}
        self.start = State(self, (b"", b""))

    def halves(self, token: bytes) -> list[bytes]:
        """The two tokens that the last merge within ``token`` joins."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[bytes]:
        """What stands at one end of ``token`` from its single bytes up to the whole token."""
        found = [token]
        while len(found[-1]) > 1:
            found.append(self.halves(found[-1])[side])
        return found[::-1]

    def _apart(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves the border between two tokens alone.

        Merges happen by rank, the first in the text first where ranks are equal. So the tokens
        at the border grow in the order of their ranks, until they would merge with each other.
        """
        before, after, i, j = self.edge(left, -1), self.edge(right, 0), 0, 0
        while True:
            grows_left = self.ranks[before[i + 1]] if i + 1 < len(before) else NEVER
            grows_right = self.ranks[after[j + 1]] if j + 1 < len(after) else NEVER
            across = self.ranks.get(before[i] + after[j], NEVER)
            if across < grows_left and across <= grows_right:
                return across == NEVER
            if grows_left == grows_right == NEVER:
                return True
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1

    def step(self, ways: tuple[bytes, ...], byte: int) -> State:
        """The state after one more byte."""
        found, ended, read = [], b"", bytes((byte,))
        for begun, before in batched(ways, 2):
            token = begun + read
            if token in self.begun:
                found += (self.begun[token], before)
            if not ended and token in self.ranks and (not before or self.apart(before, token)):
                ended = self.whole[token]
        key = (*found, b"", ended)
        state = self.states.get(key)
        if state is None:
            if len(self.states) >= self.max_states:
                for known in [self.start, *self.states.values()]:
                    known.clear()  # they refer to each other
                self.states.clear()
            state = self.states[key] = State(self, key)
        return state

    def encode_piece(self, piece: bytes) -> Iterator[int]:
        """The ids of one piece, given as soon as no later byte can change them."""
        state, ends = self.start, []
        for at in range(0, len(piece), STRETCH):
            for byte in piece[at : at + STRETCH]:
                state = state[byte]
                ends.append(state.ended)
            last = at + STRETCH >= len(piece)
            places = {len(ends)} if last else {len(ends) - len(begun) for begun in state.ways[::2]}
            while len(places) > 1:  # go back to where all ways are one
                latest = max(places)
                places.remove(latest)
                places.add(latest - len(ends[latest - 1]))
            final, ids = places.pop(), []
            left = final
            while left:
                ids.append(self.ranks[ends[left - 1]])
                left -= len(ends[left - 1])
            yield from reversed(ids)
            del ends[:final]

    def __missing__(self, piece: str) -> bytes:
        read = piece.encode()
        ids = np.fromiter([self.ranks[read]] if read in self.ranks else self.encode_piece(read), ID).tobytes()
        if len(piece) <= SHORT:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> Iterator[bytes]:
        """The ids of the whole text, in runs."""
        for pieces in batched(map(itemgetter(0), regex.finditer(PIECES, text)), PIECES_PER_RUN):
            yield b"".join(map(self.__getitem__, pieces))

    def decode(self, runs: Iterable[bytes]) -> Iterator[str]:
        """The text of the ids, given as soon as its characters are complete."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for run in runs:
            yield state.decode(b"".join(map(self.token_of_id.__getitem__, np.frombuffer(run, ID).tolist())))
        yield state.decode(b"", final=True)


@functools.lru_cache(maxsize=2)
def load_transducer(path: str) -> Transducer:
    """The transducer of a file, which a Python worker keeps for all its tasks."""
    return Transducer(path)


def encode_documents(docs: DataFrame, ranks_path: str, decode: bool = False) -> DataFrame:
    """(doc_id, ids) with the token ids of each whole text as little-endian 32-bit integers.

    ``ranks_path`` names a file of token ranks that every executor can read. There are no
    special tokens: their strings in a text are ordinary text. A null or empty text has no ids.
    With ``decode``, a column ``text`` follows that is decoded from the ids. Repeated rows each
    get their row; other columns of ``docs`` are ignored, and an empty table gives an empty
    result.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_transducer(ranks_path)
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                ids = [b"".join(bpe.encode(text.as_py() or "")) for text in part.column(1)]
                columns = {"doc_id": part.column(0), "ids": pa.array(ids, pa.binary())}
                if decode:
                    columns["text"] = pa.array(["".join(bpe.decode([x])) for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(each, "doc_id long, ids binary" + ", text string" * decode)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, text) with the text that ``ids``, as ``encode_documents`` gives them, stand for.

    Bytes that form no character become U+FFFD; null ids give an empty text.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_transducer(ranks_path)
        for batch in batches:
            texts = ["".join(bpe.decode([ids.as_py() or b""])) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(each, "doc_id long, ids binary, text string")
