"""Spelling variants of places: normalized names, matches and the places that names mean."""

from __future__ import annotations

import statistics
import unicodedata
from collections import Counter

from pyspark.sql import functions as F
from tabstack.plans import audits, places
from tabstack.plans.inputs import Workspace

KEYS = ("country", "state", "city")


def plain(name: str | None) -> str | None:
    return " ".join(unicodedata.normalize("NFC", name).split()).lower() or None if name else None


def test_normalized_keys_match_python(spark, sf001):
    names = [*KEYS, "role"]
    found = places.normalize_place_keys(spark, sf001)
    assert found.columns == ["split", "row_id", *names]
    ws = Workspace(spark, sf001)
    wanted = Counter()
    for split, table, key in (("train", ws.obs, "obs_id"), ("request", ws.requests, "request_id"), ("cost", ws.costs.withColumns({"id": F.lit(None), "role": F.lit(None)}), "id")):
        wanted.update((split, r[0], *map(plain, r[1:])) for r in table.select(key, *names).collect())
    assert Counter(map(tuple, found.collect())) == wanted


def test_matches_before_and_after_normalizing(spark, sf001):
    ws = Workspace(spark, sf001)
    costs = [tuple(r) for r in ws.costs.select(*KEYS).collect()]
    stored, normal = {tuple(p or None for p in c) for c in costs}, {tuple(map(plain, c)) for c in costs}
    for r in places.normalized_key_matches(spark, sf001).collect():
        rows = [tuple(x) for x in (ws.clean_obs if r.split == "train" else ws.requests).select(*KEYS).collect()]
        counts = len(rows), sum(tuple(p or None for p in x) in stored for x in rows), sum(tuple(map(plain, x)) in normal for x in rows)
        assert (r.n_rows, r.n_matched_raw, r.n_matched_normalized) == counts


def meant(name: tuple, costs: set[tuple]) -> tuple:
    """What a stored name means, by comparison with every cost place."""
    country, state, city = map(plain, name)
    if city is None:
        return ("none", None, None, None)
    if (country, state, city) in costs:
        return ("full", country, state, city)
    fits = [c for c in costs if c[2] == city and country in (None, c[0]) and state in (None, c[1])]
    return ("completed", *fits[0]) if len(fits) == 1 else ("ambiguous" if fits else "none", None, None, None)


def test_resolved_places_against_all_comparisons(spark, sf001, tmp_path):
    # Names made up for this test: missing parts, namesakes and spelling variants.
    costs = [("US", "IL", "Springfield"), ("US", "MA", "springfield "), ("FR", None, "Paris"), ("US", "TX", "Paris"), ("PE", None, "Lima"), (None, None, "Atlantis"), ("US", None, "Springfield"), ("PE", "", "LIMA"), ("X", None, None)]
    names = [("us", "il", "SPRINGFIELD"), ("US", None, "Springfield"), (None, None, "Springfield"), (None, "MA", "Springfield"), ("US", None, "Paris"), (None, None, "Lima"), ("", None, "Lima"), ("GR", None, "Atlantis"), (None, None, "Atlantis"), ("X", None, None), ("X", None, " "), ("PE", "LI", "Lima"), (None, None, "Nowhere")]
    read = Workspace(spark, sf001)
    for table, rows, key in (("living_costs", costs, None), ("salary_obs", [*names, *names[:3]], "obs_id"), ("score_requests", names[2:6], "request_id")):
        like = {"living_costs": read.costs, "salary_obs": read.obs, "score_requests": read.requests}[table]
        made = spark.createDataFrame(rows, "country string, state string, city string")
        made.select(*[F.col(f.name) if f.name in KEYS else F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema]).write.parquet(f"{tmp_path}/{table}.parquet")
    for folder in (str(tmp_path), sf001):
        ws = Workspace(spark, folder)
        known = {tuple(map(plain, r)) for r in ws.costs.select(*KEYS).collect()}
        n_obs, n_requests = (Counter(map(tuple, t.select(*KEYS).collect())) for t in (ws.obs, ws.requests))
        wanted = {(*name, n_obs[name], n_requests[name], *meant(name, known)) for name in {*n_obs, *n_requests}}
        found = [tuple(r) for r in places.resolve_places(spark, folder).collect()]
        assert len(found) == len(wanted) and set(found) == wanted


def test_implausible_salaries_against_plain_medians(spark, sf001):
    rows = Workspace(spark, sf001).clean_obs.select("obs_id", "country", "salary_average").collect()
    pay: dict[str | None, list[float]] = {}
    for r in rows:
        pay.setdefault(plain(r.country), []).append(r.salary_average)
    usual = {c: statistics.median(v) for c, v in pay.items()}
    for factor in (10.0, 2.0):
        wanted = {r.obs_id for r in rows if not 1 / factor <= r.salary_average / usual[plain(r.country)] <= factor}
        found = audits.implausible_salaries(spark, sf001, factor).collect()
        assert {r.obs_id for r in found} == wanted and len(found) == len(wanted)
        assert all(r.country_median == usual[r.country] and r.ratio == r.salary_average / r.country_median for r in found)
    assert wanted
