"""Jobs that enrich facts with the cost dimension and derive regional medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstack.operators import regional
from tabstack.operators.stats import unpivot_columns, value_range
from tabstack.plans.inputs import Workspace
from tabstack.plans.sql_fragments import INDICATORS, REQUEST_ROWS_SQL, TRAIN_ROWS_SQL
from tabstack.sources.tables import INDICATOR_COLUMNS

TRAIN_COLUMNS = ["obs_id", "country", "state", "city", "role", "log_salary", "matched", *INDICATOR_COLUMNS]
REQUEST_COLUMNS = ["request_id", "country", "state", "city", "role", "matched", *INDICATOR_COLUMNS]


def enrich_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable observations with their city's cleaned indicators (medians on a join miss).

    These are the train rows of every later job; the table is written once and re-read.
    """
    ws = Workspace(spark, data_dir)
    return ws.train_rows.select(*TRAIN_COLUMNS)


ENRICH_OBSERVATIONS_SQL = TRAIN_ROWS_SQL


def enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring request with its city's cleaned indicators (medians on a join miss)."""
    ws = Workspace(spark, data_dir)
    return ws.request_rows.select(*REQUEST_COLUMNS)


ENRICH_REQUESTS_SQL = REQUEST_ROWS_SQL


def join_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and country: enriched rows and rows that found no cost row."""
    ws = Workspace(spark, data_dir)
    both = ws.both_rows(["country", "matched"])
    return both.groupBy("split", "country").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(~F.col("matched")).cast("bigint").alias("n_unmatched"),
    )


JOIN_MISS_REPORT_SQL = f"""
SELECT split, country, count(*) AS n_rows, count(*) FILTER (WHERE NOT matched) AS n_unmatched
FROM (SELECT 'train' AS split, country, matched FROM ({TRAIN_ROWS_SQL})
      UNION ALL SELECT 'request', country, matched FROM ({REQUEST_ROWS_SQL}))
GROUP BY split, country
"""


def tagged_union_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and request rows stacked into one table tagged by split (log_salary NULL for requests)."""
    ws = Workspace(spark, data_dir)
    t = ws.train_rows.select(
        F.lit("train").alias("split"), F.col("obs_id").alias("row_id"),
        "country", "state", "city", "role", "log_salary", "matched", *INDICATOR_COLUMNS,
    )
    r = ws.request_rows.select(
        F.lit("request").alias("split"), F.col("request_id").alias("row_id"),
        "country", "state", "city", "role", F.lit(None).cast("double").alias("log_salary"), "matched", *INDICATOR_COLUMNS,
    )
    return t.unionByName(r)


_IND = ", ".join(INDICATORS)

TAGGED_UNION_ROWS_SQL = f"""
SELECT 'train' AS split, obs_id AS row_id, country, state, city, role, log_salary, matched, {_IND} FROM ({TRAIN_ROWS_SQL})
UNION ALL
SELECT 'request', request_id, country, state, city, role, CAST(NULL AS DOUBLE), matched, {_IND} FROM ({REQUEST_ROWS_SQL})
"""


def group_indicator_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of every indicator over train rows by country and, separately, by state name."""
    ws = Workspace(spark, data_dir)
    return regional.group_indicator_medians(ws.train_places)


_TRAIN_LONG_BY_LEVEL_SQL = f"""
SELECT level, group_value, CAST(substr(name, 5) AS INTEGER) AS indicator, value
FROM (SELECT 'country' AS level, country AS group_value, {_IND} FROM ({TRAIN_ROWS_SQL}) WHERE country IS NOT NULL
      UNION ALL
      SELECT 'state', state, {_IND} FROM ({TRAIN_ROWS_SQL}) WHERE state IS NOT NULL)
UNPIVOT INCLUDE NULLS (value FOR name IN ({_IND}))
"""

GROUP_INDICATOR_MEDIANS_SQL = f"""
SELECT level, group_value, indicator, count(*) AS n_rows, median(value) AS median
FROM ({_TRAIN_LONG_BY_LEVEL_SQL}) GROUP BY level, group_value, indicator
"""


def indicator_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each indicator's distribution over request rows is from that over train rows.

    ``distance`` is the largest difference between the two shares of rows up to a value, and
    ``n_outside`` counts request rows outside the range of the train rows. Both are null or
    zero for an indicator that one side does not have.
    """
    rows = Workspace(spark, data_dir).both_places
    places = rows.groupBy("split", *INDICATOR_COLUMNS).agg(F.sum("n_rows").alias("n"))
    long = unpivot_columns(places, ["split", "n"], INDICATOR_COLUMNS, "indicator", "value")
    counted = [F.coalesce(F.sum(F.when((F.col("split") == s) & F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias(s) for s in ("train", "request")]
    values = long.groupBy("indicator", "value").agg(*counted).withColumn("range", value_range(F.col("value")))
    # Sums by value range come first, so that no task sorts all values of an indicator.
    of_train = F.when(F.col("train") > 0, F.col("value"))
    ranges = values.groupBy(F.col("indicator").alias("of_indicator"), F.col("range").alias("of_range")).agg(
        F.sum("train").alias("in_train"), F.sum("request").alias("in_request"), F.min(of_train).alias("least"), F.max(of_train).alias("most")
    )
    whole = Window.partitionBy("of_indicator")
    before = whole.orderBy("of_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "of_indicator", "of_range", *[F.sum(f"in_{s}").over(whole).alias(f"n_{s}") for s in ("train", "request")],
        *[F.coalesce(F.sum(f"in_{s}").over(before), F.lit(0)).alias(f"{s}_before") for s in ("train", "request")],
        F.min("least").over(whole).alias("low"), F.max("most").over(whole).alias("high"),
    )
    upto = Window.partitionBy("indicator", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    values = values.join(ranges, (F.col("indicator") == F.col("of_indicator")) & F.col("range").eqNullSafe(F.col("of_range"))).select(
        "indicator", "request", "value", "n_train", "n_request", "low", "high",
        *[(F.col(f"{s}_before") + F.sum(s).over(upto)).alias(f"{s}_upto") for s in ("train", "request")],
    )
    gap = F.abs(F.try_divide(F.col("train_upto"), F.col("n_train")) - F.try_divide(F.col("request_upto"), F.col("n_request")))
    outside = F.when((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")), F.col("request")).otherwise(0)
    return values.groupBy(F.col("indicator").cast("int").alias("indicator"), "n_train", "n_request").agg(
        F.max(gap).alias("distance"), F.sum(outside).cast("bigint").alias("n_outside")
    )


def approx_country_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-country indicator medians over train rows (rank error within 1%)."""
    # The rows are read once, so nothing is written.
    return regional.approx_group_medians(Workspace(spark, data_dir, persist=False).train_rows, "country")


def _attach(ws: Workspace, level: str, n_indicators: int, suffix: str) -> DataFrame:
    indicators = list(range(1, n_indicators + 1))
    medians = regional.group_indicator_medians(ws.train_places, levels=(level,), cols=INDICATOR_COLUMNS[:n_indicators])
    rows = ws.both_rows([level])
    return regional.attach_group_medians(rows, medians, level, indicators, suffix, keep=["split", "row_id"])


def attach_country_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train and request row with its country's medians of the first ten indicators.

    Rows whose country is NULL or has no train rows get the median over train rows of
    their own country medians.
    """
    return _attach(Workspace(spark, data_dir), "country", 10, "_country_med")


def attach_state_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train and request row with its state's medians of all 52 indicators.

    States group by name alone across countries; NULL or unseen states get the median over
    train rows of their own state medians.
    """
    return _attach(Workspace(spark, data_dir), "state", 52, "_state_med")


def _attach_sql(level: str, n: int, suffix: str) -> str:
    cols = INDICATORS[:n]
    med_cols = ", ".join(f"median({c}) AS {c}{suffix}" for c in cols)
    fb_cols = ", ".join(f"median(g.{c}{suffix}) AS {c}{suffix}" for c in cols)
    out_cols = ", ".join(f"coalesce(g.{c}{suffix}, fb.{c}{suffix}) AS {c}{suffix}" for c in cols)
    return f"""
WITH t AS ({TRAIN_ROWS_SQL}),
g AS (SELECT {level}, {med_cols} FROM t WHERE {level} IS NOT NULL GROUP BY {level}),
fb AS (SELECT {fb_cols} FROM t JOIN g ON t.{level} = g.{level}),
rows AS (SELECT 'train' AS split, obs_id AS row_id, {level} FROM t
         UNION ALL SELECT 'request', request_id, {level} FROM ({REQUEST_ROWS_SQL}))
SELECT split, row_id, {out_cols}
FROM rows LEFT JOIN g ON rows.{level} = g.{level} CROSS JOIN fb
"""


ATTACH_COUNTRY_MEDIANS_SQL = _attach_sql("country", 10, "_country_med")
ATTACH_STATE_MEDIANS_SQL = _attach_sql("state", 52, "_state_med")
