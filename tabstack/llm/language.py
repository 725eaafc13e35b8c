"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
# Labelled documents of each language that are learned from, about.
TRAIN_DOCS = 3000
# Characters that are scored at once; a longer text is scored in parts whose sums add up.
PART_CHARS = 1 << 18
UNKNOWN = "und"
# Share of a language's own texts that may be taken for another language.
UNUSUAL = 0.01
# How far the mean log-probability of n n-grams may fall by chance, times the root of n.
CHANCE = 8.0


@functools.lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For each code point, the code point of its lower-case letter; 0 if it is no letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def hashed_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, text number) of every n-gram of the texts, and the letters in each text.

    What lies between two words counts as one blank; n-grams do not reach from text to text.
    """
    codes = letter_codes()[np.frombuffer(" ".join(texts).encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])[: len(codes)]
    letters = np.bincount(owner[codes > 0], minlength=len(texts))
    kept = (codes > 0) | np.r_[True, codes[:-1] > 0][: len(codes)]
    codes, owner = codes[kept], owner[kept]
    buckets, owners = [], []
    for n in ORDERS:
        if len(codes) < n:
            continue
        mixed = np.full(len(codes) - n + 1, n, np.uint32)
        for k in range(n):
            mixed = (mixed ^ codes[k : len(codes) - n + 1 + k]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        whole = owner[: len(mixed)] == owner[n - 1 :]
        buckets.append((mixed % BUCKETS)[whole])
        owners.append(owner[: len(mixed)][whole])
    return np.concatenate([np.empty(0, np.uint32), *buckets]), np.concatenate([np.empty(0, np.int64), *owners]), letters


def parts(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of text pieces of about PART_CHARS characters together, with their texts' numbers."""
    numbers, pieces, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), PART_CHARS):
            piece = text[at : at + PART_CHARS]
            numbers.append(i)
            pieces.append(piece)
            size += len(piece)
            if size >= PART_CHARS:
                yield numbers, pieces
                numbers, pieces, size = [], [], 0
    if pieces:
        yield numbers, pieces


def training_texts(labelled: DataFrame, train_docs: int = TRAIN_DOCS) -> tuple[list[str], DataFrame]:
    """(languages, rows (lang, text)) to learn from, out of rows (doc_id, text, lang).

    Of each language about ``train_docs`` documents are used, chosen by a hash of doc_id, with
    their whole texts.
    """
    labelled = labelled.where("lang is not null")
    held = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not held:
        return [], labelled.select("lang", "text")
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in held.items() for x in (lang, min(1.0, train_docs / n)))), F.col("lang"))
    return sorted(held), labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")


def count_grams(languages: list[str], chosen: DataFrame) -> np.ndarray:
    """Smoothed n-gram counts by bucket and language from rows (lang, text).

    The driver gets one number for each language and bucket.
    """
    if not languages:
        return np.zeros((BUCKETS, 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for numbers, pieces in parts(texts):
                bucket, owner, _ = hashed_grams(pieces)
                of = np.array([langs[i] for i in numbers], object)
                for lang in set(of):
                    counts = np.bincount(bucket[(of == lang)[owner]], minlength=BUCKETS)
                    totals[lang] = totals.get(lang, 0) + counts
        for lang, counts in totals.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(counts[some])], ["lang", "bucket", "n"])

    summed = chosen.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    column = {lang: i for i, lang in enumerate(languages)}
    counts = np.full((BUCKETS, len(languages)), 0.1)
    counts[summed["bucket"].to_numpy(), [column[x] for x in summed["lang"].to_pylist()]] += summed["n"].to_numpy()
    return counts


def scrambled(text: str) -> str:
    """``text`` with its letters in random order, the same for every call; words keep their lengths."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()
    at = np.flatnonzero(letter_codes()[codes])
    codes[at] = np.random.default_rng(0).permutation(codes[at])
    return codes.tobytes().decode("utf-32-le")


def least_fits(languages: list[str], chosen: DataFrame, counts: np.ndarray) -> np.ndarray:
    """For each language, the mean log-probability per n-gram below which a text is not in it.

    That is half way between its training texts, each without its own share of the counts, and
    the same texts with their letters scrambled; but never so high that more than UNUSUAL of
    the training texts fall below. The driver gets two numbers for each text.
    """
    shared = chosen.sparkSession.sparkContext.broadcast(counts)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, rows = shared.value, []
        totals = table.sum(0)
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for numbers, pieces in parts(batch.column(1).to_pylist()):
                for i, piece in zip(numbers, pieces, strict=True):
                    bucket, _, letters = hashed_grams([piece])
                    if letters[0]:
                        k = languages.index(langs[i])
                        values, n = np.unique(bucket, return_counts=True)
                        own = n @ np.log((table[values, k] - n) / (totals[k] - len(bucket))) / len(bucket)
                        mixed = np.log(table[hashed_grams([scrambled(piece)])[0], k] / totals[k]).mean()
                        rows.append({"k": k, "own": own, "mixed": mixed})
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"k": pa.int32(), "own": pa.float64(), "mixed": pa.float64()}))

    found = chosen.mapInArrow(measure, "k int, own double, mixed double").toArrow()
    of, own, mixed = (found[c].to_numpy() for c in ("k", "own", "mixed"))
    limits = np.full(len(languages), -1e9)
    for k in set(of.tolist()):
        usual, random = np.median(own[of == k]), np.median(mixed[of == k])
        limits[k] = min((usual + random) / 2, np.quantile(own[of == k], UNUSUAL))
    return limits


def predict_language(docs: DataFrame, languages: list[str], log_probabilities: np.ndarray, limits: np.ndarray | None = None) -> Column:
    """A struct (lang_pred, score) for the text of each row of ``docs``; only the text is read.

    With ``limits``, a text that fits its best language less well than that gets ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(log_probabilities)

    @F.arrow_udf("lang_pred string, score double")
    def each(texts: pa.Array) -> pa.Array:
        table, n = shared.value, len(texts)
        sums, letters, grams = np.zeros((n, table.shape[1])), np.zeros(n, np.int64), np.zeros(n, np.int64)
        for start in range(0, n, 512):
            for numbers, pieces in parts(texts.slice(start, 512).to_pylist()):
                bucket, owner, found = hashed_grams(pieces)
                at = start + np.array(numbers)
                np.add.at(letters, at, found)
                np.add.at(grams, at, np.bincount(owner, minlength=len(pieces)))
                for k in range(table.shape[1]):
                    np.add.at(sums[:, k], at, np.bincount(owner, table[bucket, k], minlength=len(pieces)))
        if not languages:
            letters[:] = 0
            sums = np.zeros((n, 1))
        best = sums.argmax(1) if n else np.zeros(0, np.int64)
        score = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1) if n else np.zeros(0)
        known = letters > 0
        if limits is not None and languages:
            # The mean over few n-grams varies by chance.
            known &= sums.max(1) >= limits[best] * grams - CHANCE * np.sqrt(grams)
        names = [languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), known.tolist(), strict=True)]
        fields = [pa.field("lang_pred", pa.string()), pa.field("score", pa.float64())]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))], fields=fields)

    return each(F.col("text"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is left out of training: a quarter of them, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, name: str = "language", train_docs: int = TRAIN_DOCS, only_known: bool = False) -> DataFrame:
    """``docs`` with a struct column ``name``: lang_pred and score (0 to 1).

    The model learns from documents that have a ``lang`` and are not held out; a prediction
    uses the text alone. A text that is null, empty or without letters gets ``und`` and score
    0, and so does every text when no document has a language. Repeated rows get equal
    results. A column that is already called ``name`` is replaced.

    The score compares the languages with each other, so it is high for a text in none of them
    too. With ``only_known`` such a text gets ``und`` and 0 as well.
    """
    labelled = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang")
    languages, chosen = training_texts(labelled, train_docs)
    counts = count_grams(languages, chosen)
    limits = least_fits(languages, chosen, counts) if only_known and languages else None
    table = np.log(counts / counts.sum(0)).astype(np.float32)
    others = [F.col(f"`{c}`") for c in docs.columns if c != name]
    return docs.select(*others, predict_language(docs, languages, table, limits).alias(name))
