"""Exact medians against Python's, with values that share a range or lie far apart."""

from __future__ import annotations

import random
import statistics

from tabstack.operators.stats import exact_median


def test_median_of_every_group(spark):
    draw = random.Random(1)
    groups = {
        None: [draw.uniform(-1e3, 1e3) for _ in range(301)],
        "close together": [30_000 + draw.randrange(40) / 10 for _ in range(400)],
        "far apart": [1e300, -1e300, 5.0, -0.5],
        "across zero": [-1.0, 1.0],
        "repeated": [7.0] * 50 + [8.0] * 50,
        "one": [3.5],
        "empty": [],
    }
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]]
    draw.shuffle(rows)
    found = exact_median(spark.createDataFrame(rows, "grp string, value double"), ["grp"], "value").collect()
    assert {r.grp: (r.n, r.median) for r in found} == {g: (len(v), statistics.median(v)) for g, v in groups.items() if v}


def test_median_of_counted_values(spark):
    rows = spark.createDataFrame([("a", 1.0, 3), ("a", 2.0, 2), ("a", 9.0, 1), ("b", 4.0, 1)], "grp string, value double, times long")
    found = exact_median(rows, ["grp"], "value", weight_col="times").collect()
    assert {r.grp: (r.n, r.median) for r in found} == {"a": (6, 1.5), "b": (1, 4.0)}
