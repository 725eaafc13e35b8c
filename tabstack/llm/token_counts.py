"""Token counts of whole documents, with huge ones encoded in overlapping chunks."""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CHUNK_CHARS, OVERLAP_CHARS = 1 << 16, 1 << 9
# Words whose counts a worker remembers; the memory of them stays near 60 MB.
REMEMBERED_WORDS = 400_000
# Code points with the Unicode property White_Space; no token reaches over one of them.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD, SPACE = re.compile(f"[^{WHITE_SPACE}]+"), re.compile(f"[{WHITE_SPACE}]")


class TokenCounter:
    """Counts tokens of texts for a tokenizer file whose tokens end at white space."""

    def __init__(self, path: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        return self._count_words(text) if len(text) <= self.chunk_chars else self._count_chunks(text)

    def _count_words(self, text: str) -> int:
        words = WORD.findall(text)
        if missing := list(set(words).difference(self.known)):
            if len(self.known) + len(missing) > REMEMBERED_WORDS:
                self.known.clear()
                missing = list(set(words))
            encoded = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
            self.known.update(zip(missing, map(len, encoded), strict=True))
        return sum(map(self.known.__getitem__, words))

    def _token_ends(self, text: str, start: int, end: int) -> np.ndarray:
        """Where in the text each token of the chunk from ``start`` to ``end`` ends."""
        offsets = self.tokenizer.encode(text[start:end], add_special_tokens=False).offsets
        return start + np.array([b for _, b in offsets], np.int64)

    def _count_chunks(self, text: str) -> int:
        """Tokens of a text longer than a chunk.

        Neighbouring chunks overlap. They are spliced where both have a token end that white
        space follows: what stands on one side of such a place has no influence on the
        other. Without such a place the overlap is doubled, and the chunk too once the
        overlap fills it.
        """
        total, counted_to, start, size = 0, 0, 0, self.chunk_chars
        ends = self._token_ends(text, 0, size)
        while start + size < len(text):
            stop, overlap = start + size, self.overlap_chars
            while True:
                following = max(start, stop - overlap)
                next_ends = self._token_ends(text, following, following + self.chunk_chars + overlap)
                shared = np.intersect1d(ends[ends > counted_to], next_ends)
                stable = [e for e in shared[::-1].tolist() if e < stop and SPACE.match(text, e)][:1]
                if stable or following == start:
                    break
                overlap *= 2
            if not stable:  # no white space in the whole chunk
                size *= 2
                ends = self._token_ends(text, start, start + size)
                continue
            total += int(np.count_nonzero((ends > counted_to) & (ends <= stable[0])))
            counted_to, start, size, ends = stable[0], following, self.chunk_chars + overlap, next_ends
        return total + int(np.count_nonzero(ends > counted_to))


@functools.lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, set up once in each Python worker."""
    return TokenCounter(path)


def count_tokens(text: Column, tokenizer_path: str) -> Column:
    """Tokens of each whole text (long); 0 for a null or empty one.

    ``tokenizer_path`` must be readable on every executor. No tokens are added for begin or
    end; strings of special tokens that occur in a text count as those tokens.
    """

    @F.arrow_udf("long")
    def each(texts: pa.Array) -> pa.Array:
        counter = load_counter(tokenizer_path)
        return pa.array([counter.count(x.as_py() or "") for x in texts], pa.int64())

    return each(text)
