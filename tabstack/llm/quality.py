"""Document quality from rules that vote, weighted by how far they can be trusted.

No rule decides alone. Each votes for good, votes for bad or abstains; expectation
maximisation over the counts of all vote patterns estimates how accurate each rule is, and a
document is kept when its probability of being good is at least one half.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.sources.sinks import materialize

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
WINDOW = 8
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
# ASCII characters that are neither letters nor white space.
OTHER = bytes(b for b in range(128) if not chr(b).isalpha() and b not in SPACES)
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower", "n_letters", "n_letter_words"]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside ``window``-word windows that occur twice or more, the first one included."""
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - window + 1
    rolled = np.zeros(n, np.uint64)
    for k in range(window):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    order = np.argsort(rolled, kind="stable")
    same = rolled[order[1:]] == rolled[order[:-1]]
    if not same.any():
        return 0
    starts = order[np.r_[same, False] | np.r_[False, same]]
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[starts + k] = True
    return int(covered.sum())


def measure(text: bytes | None) -> tuple[int, ...]:
    """The values of MEASURES for one text in UTF-8; all zero for a null or empty one."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    without = len(text.translate(None, SYMBOLS)), len(text.translate(None, UPPER)), len(text.translate(None, LOWER))
    n_symbols, n_upper, n_lower = (len(text) - x for x in without)
    word_chars = len(text.translate(None, SPACES + CONTINUATION_BYTES))
    letters = text.translate(None, OTHER)
    of_letters = len(letters.translate(None, SPACES + CONTINUATION_BYTES)), len(letters.split())
    return len(words), word_chars, n_symbols, len(lines) - len(set(lines)), repeated_words(words), len(lines), n_upper, n_lower, *of_letters


def measures(text: Column) -> Column:
    """A struct of MEASURES for each text."""
    kind = pa.struct([(name, pa.int64()) for name in MEASURES])

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def each(texts: pa.Array) -> pa.Array:
        values = np.array([measure(x.as_py()) for x in texts], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(column) for column in values.T.copy()], fields=list(kind))

    return each(text.cast("binary"))


def votes(m: Column) -> dict[str, Column]:
    """What each rule says of a document with measures ``m``: 1 good, -1 bad, 0 no opinion.

    That one defect is missing says little, so most rules abstain unless they find theirs.
    """

    def bad_if(condition: Column) -> Column:
        return F.when(condition, -1).otherwise(0)

    def by_share(part: Column, whole: Column, bad_below: float, good_from: float) -> Column:
        share = part / F.greatest(whole, F.lit(1))
        return F.when(share < bad_below, -1).when(share >= good_from, 1).otherwise(0)

    words = F.greatest(m["n_words"], F.lit(1))
    return {
        "letters": by_share(m["n_letters"], m["word_chars"], 0.75, 0.9),
        "words_with_letters": by_share(m["n_letter_words"], m["n_words"], 0.8, 0.95),
        "word_length": bad_if(~(m["word_chars"] / words).between(2.5, 15)),
        "symbols": bad_if(m["n_symbols"] / words >= 0.1),
        # Only A-Z and a-z are counted, so a text mostly in other letters is not judged.
        "capitals": bad_if((m["n_upper"] > m["n_lower"]) & (2 * (m["n_upper"] + m["n_lower"]) >= m["n_letters"])),
        "repeated_lines": bad_if(2 * m["n_dup_lines"] >= F.greatest(m["n_lines"], F.lit(3))),
    }


def fit_rule_weights(patterns: Iterable[tuple[tuple[int, ...], int]], rounds: int = 200) -> tuple[float, list[tuple[float, float]]]:
    """(bias, (weight of a bad vote, weight of a good vote) of each rule) from counts of vote patterns.

    The weights add up to the log-odds that a document is good. Rules are taken as independent
    given the document's quality. How often the documents of a vote are good, compared with
    all documents, is the vote's accuracy; a vote never counts against what it says.
    """
    rows = list(patterns)
    if not rows:
        return 0.0, []

    def log_odds(p: np.ndarray | float) -> np.ndarray:
        return np.log(p) - np.log1p(-p)

    vote, count = np.array([v for v, _ in rows]), np.array([n for _, n in rows], float)
    cast = np.concatenate([vote < 0, vote > 0], axis=1).astype(float)
    says_good = np.repeat([0, 1], vote.shape[1])
    weight, bias = np.where(says_good, 1.5, -1.5), 0.0
    for _ in range(rounds):
        good = 1 / (1 + np.exp(-(bias + cast @ weight)))
        share = np.clip(count @ good / count.sum(), 0.1, 0.9)
        accuracy = ((count * good) @ cast + share) / (count @ cast + 1)
        before, bias = weight, float(log_odds(share))
        weight = np.clip(log_odds(np.clip(accuracy, 0.001, 0.999)) - bias, np.where(says_good, 0, -8), np.where(says_good, 8, 0))
        if np.abs(weight - before).max() < 1e-9:
            break
    bad, good = np.split(weight, 2)
    return bias, list(zip(bad.tolist(), good.tolist(), strict=True))


def judge_quality(docs: DataFrame, name: str = "quality", carry: list[str] | None = None) -> DataFrame:
    """``docs`` (or only its columns ``carry``) with a struct column ``name``: the measures, base_failed, probability and kept.

    ``base_failed`` marks documents under 20 words and those with over 30% of their words in
    repeated windows; they are never kept. A null or empty text has no words and so fails.
    Repeated rows are judged alike. A column that is already called ``name`` is replaced.
    The rules' accuracies come from all rows: only counts of vote patterns, at most
    3 to the power of the rules, reach the driver.
    """
    others = [F.col(f"`{c}`") for c in (docs.columns if carry is None else carry) if c != name]
    measured = materialize(docs.select(*others, measures(F.col("text")).alias(name)), "quality-measures")
    m = F.col(name)
    said = votes(m)
    patterns = measured.groupBy(*(v.alias(rule) for rule, v in said.items())).count().collect()
    bias, weights = fit_rule_weights((tuple(row)[:-1], row["count"]) for row in patterns)
    odds = F.lit(bias)
    for vote, (bad, good) in zip(said.values(), weights or [(0.0, 0.0)] * len(said), strict=True):
        odds = odds + F.when(vote < 0, F.lit(bad)).when(vote > 0, F.lit(good)).otherwise(0.0)
    probability = 1 / (1 + F.exp(-odds))
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    verdict = [*(m[x].alias(x) for x in MEASURES), failed.alias("base_failed"), probability.alias("probability")]
    return measured.withColumn(name, F.struct(*verdict, (~failed & (probability >= 0.5)).alias("kept")))
