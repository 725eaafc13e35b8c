"""Shared pieces of the reference SQL that tests run on DuckDB against the same tables.

Each job module states the SQL of what its job returns next to the job's code; these
fragments hold the parts several of them repeat: number parsing, the cleaned dimension,
and the enriched train and request rows.
"""

from __future__ import annotations

INDICATORS = [f"col_{j}" for j in range(1, 53)]

NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_sql(expr: str) -> str:
    """DuckDB expression: a plain decimal number in trimmed ``expr``, else NULL."""
    return (
        f"CASE WHEN regexp_matches(trim({expr}), '{NUMBER_PATTERN}') "
        f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END"
    )


USABLE_OBS_SQL = """
SELECT obs_id, country, state, city, role, salary_average, ln(1 + salary_average) AS log_salary
FROM salary_obs
WHERE salary_average IS NOT NULL AND NOT isnan(salary_average) AND salary_average > 0
"""

INDICATOR_MEDIANS_ROW_SQL = "SELECT " + ", ".join(
    f"median({parse_sql(c)}) AS m{j}" for j, c in enumerate(INDICATORS, start=1)
) + " FROM living_costs"

CLEAN_COSTS_SQL = (
    "SELECT nullif(country, '') AS country, nullif(state, '') AS state, nullif(city, '') AS city, "
    + ", ".join(f"coalesce({parse_sql(c)}, med.m{j}) AS {c}" for j, c in enumerate(INDICATORS, start=1))
    + f" FROM living_costs, ({INDICATOR_MEDIANS_ROW_SQL}) med"
)


def enriched_sql(facts_sql: str, id_col: str, extra_cols: str) -> str:
    """Left join of facts onto the cleaned dimension with missing-equals-missing keys."""
    cols = ", ".join(f"coalesce(d.{c}, med.m{j}) AS {c}" for j, c in enumerate(INDICATORS, start=1))
    return f"""
SELECT f.{id_col}, f.country, f.state, f.city, f.role{extra_cols},
       coalesce(d.hit, false) AS matched, {cols}
FROM ({facts_sql}) f
LEFT JOIN (SELECT *, true AS hit FROM ({CLEAN_COSTS_SQL})) d
  ON nullif(f.country, '') IS NOT DISTINCT FROM d.country
 AND nullif(f.state, '') IS NOT DISTINCT FROM d.state
 AND nullif(f.city, '') IS NOT DISTINCT FROM d.city
CROSS JOIN ({INDICATOR_MEDIANS_ROW_SQL}) med
"""


TRAIN_ROWS_SQL = enriched_sql(USABLE_OBS_SQL, "obs_id", ", f.log_salary")
REQUEST_ROWS_SQL = enriched_sql(
    "SELECT request_id, country, state, city, role FROM score_requests", "request_id", ""
)
