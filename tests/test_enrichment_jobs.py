"""Enrichment and regional-median jobs against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabstack.plans import enrichment as jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.enrich_observations, jobs.ENRICH_OBSERVATIONS_SQL),
    (jobs.enrich_requests, jobs.ENRICH_REQUESTS_SQL),
    (jobs.join_miss_report, jobs.JOIN_MISS_REPORT_SQL),
    (jobs.tagged_union_rows, jobs.TAGGED_UNION_ROWS_SQL),
    (jobs.group_indicator_medians, jobs.GROUP_INDICATOR_MEDIANS_SQL),
    (jobs.attach_country_medians, jobs.ATTACH_COUNTRY_MEDIANS_SQL),
    (jobs.attach_state_medians, jobs.ATTACH_STATE_MEDIANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_approx_country_medians_within_rank_error(spark, sf001):
    exact = jobs.group_indicator_medians(spark, sf001).where(F.col("level") == "country")
    approx = jobs.approx_country_medians(spark, sf001)
    train = jobs.enrich_observations(spark, sf001)
    got = {(r["country"], r["indicator"]): (r["n_rows"], r["median"]) for r in approx.collect()}
    want = {(r["group_value"], r["indicator"]): r["n_rows"] for r in exact.collect()}
    assert set(got) == set(want)
    # rank check on a few groups: the approximate value sits near the middle position
    values = {}
    for r in train.select("country", "col_1", "col_2").collect():
        if r["country"] is not None:
            values.setdefault(r["country"], []).append((r["col_1"], r["col_2"]))
    for country, vals in list(values.items())[:30]:
        for j in (1, 2):
            xs = sorted(v[j - 1] for v in vals)
            n = len(xs)
            n_rows, med = got[(country, j)]
            assert n_rows == n
            positions = [i for i, x in enumerate(xs) if x == med]
            assert positions, (country, j, med)
            assert min(abs(p - n / 2) for p in positions) <= 0.01 * n + 1
