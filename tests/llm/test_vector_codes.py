"""Codebooks and codes against k-means that compares every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from tabstack.llm import vector_codes
from tabstack.llm.vector_codes import compress_vectors, search_all, search_near

SCHEMA = "vec_id long, embedding array<double>, label int, codes string"


def plain_codes(rows: np.ndarray) -> tuple[list[tuple[str, int]], np.ndarray]:
    """Codes and errors of vectors in the order of their ids, and the codebooks."""
    parts = np.floor(rows * 1024).astype(np.int64).reshape(len(rows), 4, -1).swapaxes(0, 1)
    entries = parts[:, :256].copy()
    for number in range(5):
        apart = ((parts[:, :, None] - entries[:, None]) ** 2).sum(3)
        codes = apart.argmin(2)
        for p, c in [(p, c) for p in range(4) for c in np.unique(codes[p]) if number < 4]:
            entries[p, c] = parts[p][codes[p] == c].sum(0) // (codes[p] == c).sum()
    return [(bytes(c.tolist()).hex(), int(e)) for c, e in zip(codes.T, apart.min(2).sum(0), strict=True)], entries


@pytest.mark.parametrize("n", [3, 700])
def test_codes_equal_those_of_plain_k_means(spark, n):
    draw = np.random.default_rng(3)
    # Groups, and components on a coarse grid, so that ties and repeated vectors occur.
    vectors = np.round(draw.normal(size=(n, 16)) * 0.2 + draw.integers(-1, 2, (n, 1)), 1)
    found, entries = compress_vectors(spark.createDataFrame([(i, v.tolist(), i % 3, "c") for i, v in enumerate(vectors)], SCHEMA).repartition(3))
    codes, plain_entries = plain_codes(vectors)
    assert [(bytes(r.codes).hex(), r.error) for r in sorted(found.collect())] == codes
    assert (entries == plain_entries).all()


def test_bounds_spare_most_comparisons_once_entries_rest():
    draw = np.random.default_rng(4)
    parts, entries = draw.integers(-900, 900, (500, 8)), draw.integers(-900, 900, (256, 8))
    state = search_all(parts, entries, 16)
    moved = entries + draw.integers(-2, 3, entries.shape)
    by = np.sqrt(((moved - entries) ** 2).sum(1)) * (1 + vector_codes.SLACK)
    code, near, bounds, needed = search_near(parts, moved, by, *state, 8)
    apart = ((parts[:, None] - moved) ** 2).sum(2)
    assert (code == apart.argmin(1)).all() and near.shape == (500, 8)
    assert (needed <= 4).mean() > 0.9
    kept = np.take_along_axis(apart, near.astype(int), 1)
    others = apart.copy()
    others[np.arange(500), code] = np.iinfo(np.int64).max
    np.put_along_axis(others, near.astype(int), np.iinfo(np.int64).max, 1)
    assert (bounds[:, :-1] <= np.sqrt(kept)).all() and (bounds[:, -1] <= np.sqrt(others.min(1))).all()


def test_odd_rows(spark):
    good = [0.5, -0.25, 0.0, 1.0, 0.1]
    rows = [(1, good), (1, good), (None, good), (2, None), (3, [None, *good[1:]]), (4, [float("nan"), *good[1:]]), (5, [float("inf"), *good[1:]]), (6, [1.0]), (7, []), (8, [0.0] * 5)]
    found, entries = compress_vectors(spark.createDataFrame([(*r, None, "c") for r in rows], SCHEMA), ["vec_id", "label"])
    assert sorted(((r.vec_id, r.error) for r in found.collect()), key=str) == [(1, 0), (1, 0), (8, 0), (None, 0)]
    assert entries.shape == (4, 4, 2)
    found, entries = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and entries.size == 0
    with pytest.raises(Exception, match="too large"):
        compress_vectors(spark.createDataFrame([(1, [1e12] * 4, 0, "c")], SCHEMA))
