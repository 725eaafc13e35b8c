"""Data-quality audits of the raw feeds: repeats, namesakes, lateness, implausible values, profiles.

All of these are single grouped aggregations (or a semi-join against distinct keys) over
the raw tables; approximate variants use bounded sketches (HyperLogLog, quantile
summaries) so their memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.functions.scalars import blank_to_null, month_start_utc
from tabstack.operators.names import composed_names, normalize_names
from tabstack.operators.stats import exact_median
from tabstack.plans.inputs import Workspace
from tabstack.plans.sql_fragments import INDICATORS, USABLE_OBS_SQL
from tabstack.sources.tables import PLACE_KEYS

LATE_AFTER_DAYS = 7


def namesake_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names found in two or more countries among usable observations."""
    obs = Workspace(spark, data_dir).clean_obs.where(F.col("country").isNotNull())
    return (
        obs.groupBy("city")
        .agg(F.countDistinct("country").cast("bigint").alias("n_countries"), F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .where(F.col("n_countries") >= 2)
    )


NAMESAKE_CITIES_SQL = f"""
SELECT city, count(DISTINCT country) AS n_countries, count(*) AS n_rows
FROM ({USABLE_OBS_SQL}) WHERE country IS NOT NULL GROUP BY city HAVING count(DISTINCT country) >= 2
"""


def duplicate_cost_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-of-living keys held by more than one row (empty and NULL key parts alike)."""
    costs = Workspace(spark, data_dir).costs
    keyed = costs.select(
        *[blank_to_null(k).alias(f"_k_{k}") for k in PLACE_KEYS],
        F.struct(*[F.col(c) for c in costs.columns]).alias("_row"),
    )
    return (
        keyed.groupBy(*[f"_k_{k}" for k in PLACE_KEYS])
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.countDistinct("_row").cast("bigint").alias("n_distinct"))
        .where(F.col("n_rows") >= 2)
        .select(*[F.col(f"_k_{k}").alias(k) for k in PLACE_KEYS], "n_rows", "n_distinct")
    )


DUPLICATE_COST_KEYS_SQL = f"""
SELECT nullif(country, '') AS country, nullif(state, '') AS state, nullif(city, '') AS city,
       count(*) AS n_rows, count(DISTINCT (country, state, city, {', '.join(INDICATORS)})) AS n_distinct
FROM living_costs GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary postings repeated under different observation ids (timestamps ignored)."""
    obs = Workspace(spark, data_dir).obs
    keys = ["country", "state", "city", "role", "salary_average"]
    return (
        obs.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.min("obs_id").alias("first_obs_id"))
        .where(F.col("n_rows") >= 2)
    )


DUPLICATE_OBSERVATIONS_SQL = """
SELECT country, state, city, role, salary_average, count(*) AS n_rows, min(obs_id) AS first_obs_id
FROM salary_obs GROUP BY ALL HAVING count(*) >= 2
"""


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per month of posting (UTC): rows, rows that arrived later than the limit, largest lag."""
    obs = Workspace(spark, data_dir).obs
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("reported_at")
    return (
        obs.select(month_start_utc("reported_at").alias("month"), lag_us.alias("_lag"), "ingested_at")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_if(F.col("_lag") > F.lit(late_after_days * 86_400_000_000)).cast("bigint").alias("n_late"),
            (F.max("_lag") / F.lit(3_600_000_000.0)).alias("max_lag_hours"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(date_trunc('month', reported_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(reported_at) > 7 * 86400000000) AS n_late,
       max(epoch_us(ingested_at) - epoch_us(reported_at)) / 3600000000.0 AS max_lag_hours,
       max(ingested_at) AS last_ingested_at
FROM salary_obs GROUP BY 1
"""

def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL countries, states, cities and roles among usable observations.

    One pass with a sketch of 2^14 registers for each column (relative error below 1%).
    """
    return distinct_counts(Workspace(spark, data_dir).clean_obs, ["country", "state", "city", "role"])


def distinct_counts(rows: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, n_distinct): estimated distinct non-NULL values of each text column."""
    sketched = rows.agg(*[F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, 14)), F.lit(0)).alias(c) for c in cols])
    return sketched.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n_distinct")) for c in cols])))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of usable salaries per country."""
    obs = Workspace(spark, data_dir).clean_obs
    q = F.percentile_approx("salary_average", [0.1, 0.5, 0.9], 10000)
    return obs.groupBy("country").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), q.alias("_q")).select(
        "country", "n_rows", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def implausible_salaries(spark: SparkSession, data_dir: str, factor: float = 10.0) -> DataFrame:
    """Salaries more than ``factor`` times above or below the median of their country.

    Spelling variants of a country count as one; rows without a country form one group.
    """
    obs = Workspace(spark, data_dir).clean_obs.select("obs_id", "country", "salary_average")
    obs = normalize_names(obs, ["country"], composed_names((obs, ["country"])))
    usual = exact_median(obs, ["country"], "salary_average", median_col="country_median").select(F.col("country").alias("_country"), "country_median")
    far = obs.join(usual, F.col("country").eqNullSafe(F.col("_country"))).withColumn("ratio", F.col("salary_average") / F.col("country_median"))
    return far.where((F.col("ratio") > factor) | (F.col("ratio") < 1 / factor)).select("obs_id", "country", "salary_average", "country_median", "ratio").distinct()
