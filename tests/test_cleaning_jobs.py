"""Cleaning jobs against their reference SQL on DuckDB, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from tabstack.plans import cleaning as jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.clean_observations, jobs.CLEAN_OBSERVATIONS_SQL),
    (jobs.quarantine_observations, jobs.QUARANTINE_OBSERVATIONS_SQL),
    (jobs.clean_requests, jobs.CLEAN_REQUESTS_SQL),
    (jobs.parse_indicators, jobs.PARSE_INDICATORS_SQL),
    (jobs.indicator_medians, jobs.INDICATOR_MEDIANS_SQL),
    (jobs.clean_living_costs, jobs.CLEAN_LIVING_COSTS_SQL),
    (jobs.indicator_parse_failures, jobs.INDICATOR_PARSE_FAILURES_SQL),
    (jobs.table_profile, jobs.TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_clean_and_quarantine_partition_ids(spark, sf001):
    clean = jobs.clean_observations(spark, sf001).select("obs_id")
    bad = jobs.quarantine_observations(spark, sf001).select("obs_id")
    total = spark.read.parquet(f"{sf001}/salary_obs.parquet").count()
    assert clean.count() + bad.count() == total
    assert clean.join(bad, "obs_id").count() == 0
