"""Jobs that read the raw tables and produce clean, typed ones.

Each job is a function of (spark, data_dir) returning a DataFrame. Where SQL can state the
result, the module keeps that SQL beside the job (``*_SQL``); the tests run it on DuckDB
over the same files and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabstack.operators import cleaning
from tabstack.operators.stats import table_profile as profile_tables
from tabstack.plans.inputs import Workspace
from tabstack.plans.sql_fragments import CLEAN_COSTS_SQL, INDICATORS, USABLE_OBS_SQL, parse_sql
from tabstack.sources.sinks import materialize


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable salary observations with their log salary, written as a table.

    The rejected rows go to a quarantine table in the same run, so the two outputs
    partition the input by obs_id.
    """
    ws = Workspace(spark, data_dir)
    materialize(cleaning.quarantine_observations(ws.obs), "quarantine_observations")
    return materialize(ws.clean_obs, "clean_observations")


CLEAN_OBSERVATIONS_SQL = USABLE_OBS_SQL


def quarantine_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations that cannot be training rows, with reason 'missing' or 'non_positive'."""
    ws = Workspace(spark, data_dir)
    return materialize(cleaning.quarantine_observations(ws.obs), "quarantine_observations")


QUARANTINE_OBSERVATIONS_SQL = """
SELECT obs_id, CASE WHEN isnan(salary_average) THEN NULL ELSE salary_average END AS salary_average,
       CASE WHEN salary_average IS NULL OR isnan(salary_average) THEN 'missing' ELSE 'non_positive' END AS reason
FROM salary_obs
WHERE salary_average IS NULL OR isnan(salary_average) OR salary_average <= 0
"""


def clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests that can be scored; those without a city go to a quarantine table."""
    ws = Workspace(spark, data_dir)
    materialize(cleaning.rejected_requests(ws.requests), "rejected_requests")
    return cleaning.clean_requests(ws.requests)


CLEAN_REQUESTS_SQL = """
SELECT request_id, country, state, city, role, requested_at
FROM score_requests WHERE city IS NOT NULL AND trim(city) <> ''
"""


def parse_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator cell of the cost table with its parsed value (NULL if not a number)."""
    return cleaning.parse_indicators(Workspace(spark, data_dir).costs)


# DuckDB's UNPIVOT drops NULL cells unless told to include them.
COSTS_LONG_SQL = (
    "SELECT country, state, city, CAST(substr(name, 5) AS INTEGER) AS indicator, raw "
    "FROM living_costs UNPIVOT INCLUDE NULLS (raw FOR name IN (" + ", ".join(INDICATORS) + ")) "
)

PARSE_INDICATORS_SQL = f"""
SELECT country, state, city, indicator, raw, {parse_sql('raw')} AS value
FROM ({COSTS_LONG_SQL}) t
"""


def indicator_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator: values present, values missing and the exact median (the fill value)."""
    return cleaning.indicator_medians(Workspace(spark, data_dir).costs)


INDICATOR_MEDIANS_SQL = f"""
SELECT indicator, count(value) AS n_present, count(*) - count(value) AS n_missing, median(value) AS median
FROM ({PARSE_INDICATORS_SQL}) p GROUP BY indicator
"""


def clean_living_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost table as numbers, each gap filled with its indicator's median; written as a table."""
    ws = Workspace(spark, data_dir)
    return materialize(ws.clean_costs, "clean_living_costs")


CLEAN_LIVING_COSTS_SQL = CLEAN_COSTS_SQL


def indicator_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator: cells, missing-value tokens and text that is not a number."""
    return cleaning.indicator_parse_failures(Workspace(spark, data_dir).costs)


INDICATOR_PARSE_FAILURES_SQL = f"""
SELECT indicator, count(*) AS n_cells,
       count(*) FILTER (WHERE raw IS NULL OR trim(raw) IN ('', 'NA', 'Na', 'na', 'N/A', 'null', 'NaN', '-')) AS n_null_token,
       count(*) FILTER (WHERE NOT (raw IS NULL OR trim(raw) IN ('', 'NA', 'Na', 'na', 'N/A', 'null', 'NaN', '-'))
                          AND {parse_sql('raw')} IS NULL) AS n_failed
FROM ({COSTS_LONG_SQL}) t GROUP BY indicator
"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and NULL count (NaN included for doubles) of every column of the raw inputs."""
    ws = Workspace(spark, data_dir)
    return profile_tables({"salary_obs": ws.obs, "score_requests": ws.requests, "living_costs": ws.costs})


def _profile_sql(table: str, cols: list[tuple[str, bool]]) -> str:
    parts = []
    for c, is_double in cols:
        cond = f"{c} IS NULL" + (f" OR isnan({c})" if is_double else "")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {cond}) AS n_null FROM {table}"
        )
    return " UNION ALL ".join(parts)


TABLE_PROFILE_SQL = " UNION ALL ".join(
    [
        _profile_sql(
            "salary_obs",
            [(c, c == "salary_average") for c in
             ["obs_id", "country", "state", "city", "role", "salary_average", "reported_at", "ingested_at"]],
        ),
        _profile_sql(
            "score_requests",
            [(c, False) for c in ["request_id", "country", "state", "city", "role", "requested_at"]],
        ),
        _profile_sql("living_costs", [(c, False) for c in ["country", "state", "city", *INDICATORS]]),
    ]
)

