"""Audit jobs: reference SQL where exact, brute force for the approximate and Unicode ones."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from tabstack.plans import audits as jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.namesake_cities, jobs.NAMESAKE_CITIES_SQL),
    (jobs.duplicate_cost_keys, jobs.DUPLICATE_COST_KEYS_SQL),
    (jobs.duplicate_observations, jobs.DUPLICATE_OBSERVATIONS_SQL),
    (jobs.late_arrival_report, jobs.LATE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_cost_keys_odd_rows(spark, folder):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(jobs.duplicate_cost_keys(spark, d), duck(d), jobs.DUPLICATE_COST_KEYS_SQL)


def test_approx_distinct_values_within_error(spark, sf001):
    con = duck(sf001)
    got = {r["column_name"]: r["n_distinct"] for r in jobs.approx_distinct_values(spark, sf001).collect()}
    for c in ("country", "state", "city", "role"):
        exact = con.sql(
            f"SELECT count(DISTINCT {c}) FROM salary_obs WHERE salary_average > 0 AND NOT isnan(salary_average)"
        ).fetchall()[0][0]
        if exact < 100:
            assert got[c] == exact
        else:
            assert abs(got[c] - exact) <= 0.1 * exact


def test_approx_salary_quantiles_rank_error(spark, sf001):
    rows = jobs.approx_salary_quantiles(spark, sf001).collect()
    obs = jobs.Workspace(spark, sf001).clean_obs.select("country", "salary_average").collect()
    by = {}
    for r in obs:
        by.setdefault(r["country"], []).append(r["salary_average"])
    for r in rows:
        xs = sorted(by[r["country"]])
        n = len(xs)
        assert r["n_rows"] == n and r["p10"] <= r["p50"] <= r["p90"]
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            pos = [i for i, x in enumerate(xs) if x == v]
            assert pos and min(abs(p - q * n) for p in pos) <= 0.01 * n + 1
