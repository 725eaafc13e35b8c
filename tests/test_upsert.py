"""The keyed upsert against a brute-force merge on small rows built here."""

from __future__ import annotations

from tabstack.operators.upsert import upsert_by_key


def test_upsert_newest_version_wins(spark):
    schema = "country string, state string, city string, col_1 double, version int"
    current = spark.createDataFrame(
        [("A", None, "x", 1.0, 0), ("A", "s", "y", 2.0, 0), ("B", None, "z", 3.0, 0)], schema
    )
    updates = spark.createDataFrame(
        [("A", None, "x", 10.0, 1), ("A", None, "x", 11.0, 2), ("C", None, "w", 5.0, 1), ("B", None, "z", 3.5, 1)], schema
    )
    out = {(r["country"], r["state"], r["city"]): r["col_1"] for r in upsert_by_key(current, updates, ["country", "state", "city"], "version").collect()}
    assert out == {("A", None, "x"): 11.0, ("A", "s", "y"): 2.0, ("B", None, "z"): 3.5, ("C", None, "w"): 5.0}


def test_upsert_without_versions_prefers_updates(spark):
    schema = "k string, v double"
    current = spark.createDataFrame([("a", 1.0), (None, 2.0)], schema)
    updates = spark.createDataFrame([("a", 5.0), (None, 7.0)], schema)
    out = {r["k"]: r["v"] for r in upsert_by_key(current, updates, ["k"]).collect()}
    assert out == {"a": 5.0, None: 7.0}
