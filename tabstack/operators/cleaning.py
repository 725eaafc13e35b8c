"""Cleaning of the raw inputs: usable targets, quarantines and numeric indicators.

The target filter runs before any statistic is taken from training rows, so rejected rows
never count towards a median, frequency, scaler or vocabulary. Indicators are parsed on the
dimension table before any join, which is both cheaper (the dimension is the small side)
and what defines the fill median: each dimension row counts once, however many facts
later match it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstack.functions.scalars import blank_to_null, is_null_token, log_target, nan_to_null, parse_number, usable_salary
from tabstack.operators.stats import exact_median, unpivot_columns
from tabstack.sources.tables import INDICATOR_COLUMNS, PLACE_KEYS

OBS_TEXT_COLUMNS = ["country", "state", "city", "role"]


def clean_observations(obs: DataFrame) -> DataFrame:
    """Observations whose salary is a usable target, with ``log_salary = ln(1 + salary)``.

    NaN salaries become NULL on entry; text columns are copied unchanged.
    """
    salary = nan_to_null("salary_average")
    return (
        obs.select("obs_id", *OBS_TEXT_COLUMNS, salary.alias("salary_average"))
        .where(usable_salary("salary_average"))
        .withColumn("log_salary", log_target("salary_average"))
    )


def quarantine_observations(obs: DataFrame) -> DataFrame:
    """Observations that cannot be training rows, with the reason.

    'missing' for a NULL or NaN salary, 'non_positive' for 0 or below. Together with
    ``clean_observations`` this partitions the input by obs_id.
    """
    salary = nan_to_null("salary_average")
    return (
        obs.select("obs_id", salary.alias("salary_average"))
        .where(~usable_salary("salary_average"))
        .withColumn(
            "reason",
            F.when(F.col("salary_average").isNull(), F.lit("missing")).otherwise(F.lit("non_positive")),
        )
    )


def request_is_scorable() -> F.Column:
    """A scoring request needs a city that is not NULL or blank."""
    return F.col("city").isNotNull() & (F.trim(F.col("city")) != "")


def clean_requests(requests: DataFrame) -> DataFrame:
    """Scoring requests that can be scored, columns as stored."""
    return requests.where(request_is_scorable())


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Scoring requests without a usable city, for the quarantine table."""
    return requests.where(~request_is_scorable()).withColumn("reason", F.lit("missing_city"))


def parse_indicators(costs: DataFrame) -> DataFrame:
    """Long form of the indicator cells: (country, state, city, indicator, raw, value)."""
    long = unpivot_columns(costs, PLACE_KEYS, INDICATOR_COLUMNS, "indicator", "raw")
    return long.select(*PLACE_KEYS, F.col("indicator").cast("int"), "raw", parse_number("raw").alias("value"))


def indicator_medians(costs: DataFrame) -> DataFrame:
    """Per indicator: parsed values present, missing, and their exact median."""
    long = parse_indicators(costs)
    counts = long.groupBy("indicator").agg(
        F.count("value").alias("n_present"),
        (F.count(F.lit(1)) - F.count("value")).alias("n_missing"),
    )
    med = exact_median(long, ["indicator"], "value").select("indicator", "median")
    return counts.join(med, "indicator", "left").select(
        "indicator", F.col("n_present").cast("bigint"), F.col("n_missing").cast("bigint"), "median"
    )


def fit_indicator_medians(costs: DataFrame) -> list[float | None]:
    """The 52 fill values, in indicator order (None when an indicator has no value).

    Fitted state the size of the indicator list; it is collected like an imputer's
    surrogates and applied as literals.
    """
    rows = indicator_medians(costs).select("indicator", "median").collect()
    by_ind = {r["indicator"]: r["median"] for r in rows}
    return [by_ind.get(j) for j in range(1, len(INDICATOR_COLUMNS) + 1)]


def fill_indicators(df: DataFrame, medians: list[float | None], cols: list[str] = INDICATOR_COLUMNS) -> list[F.Column]:
    """Expressions that fill each indicator column's NULLs with its median."""
    out = []
    for c, m in zip(cols, medians):
        fill = F.lit(m).cast("double")
        out.append(F.coalesce(F.col(c).cast("double"), fill).alias(c))
    return out


def clean_living_costs(costs: DataFrame, medians: list[float | None]) -> DataFrame:
    """Numeric cost-of-living rows: parsed indicators with gaps filled by the medians.

    Empty key text becomes NULL; repeated rows are kept.
    """
    parsed = costs.select(
        *[blank_to_null(k).alias(k) for k in PLACE_KEYS],
        *[parse_number(c).alias(c) for c in INDICATOR_COLUMNS],
    )
    return parsed.select(*PLACE_KEYS, *fill_indicators(parsed, medians))


def indicator_parse_failures(costs: DataFrame) -> DataFrame:
    """Per indicator: cells, missing-value tokens, and cells holding text but no number."""
    long = unpivot_columns(costs, [], INDICATOR_COLUMNS, "indicator", "raw")
    token = is_null_token("raw")
    failed = ~token & parse_number("raw").isNull()
    return long.groupBy("indicator").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cells"),
        F.count_if(token).cast("bigint").alias("n_null_token"),
        F.count_if(failed).cast("bigint").alias("n_failed"),
    ).select(F.col("indicator").cast("int"), "n_cells", "n_null_token", "n_failed")
