"""Declared schemas and readers for the project's input tables.

Every table is read with an explicit schema, so a producer that changes a column type
fails loudly at the scan instead of silently shifting results downstream. Parquet scans
keep predicate pushdown and column pruning: callers select columns after reading and
Catalyst prunes the ReadSchema accordingly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

N_INDICATORS = 52
INDICATOR_COLUMNS = [f"col_{j}" for j in range(1, N_INDICATORS + 1)]
PLACE_KEYS = ["country", "state", "city"]

SALARY_OBS_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType(), False),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType(), False),
        T.StructField("role", T.StringType()),
        T.StructField("salary_average", T.DoubleType()),
        T.StructField("reported_at", T.TimestampType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType(), False),
        T.StructField("role", T.StringType()),
        T.StructField("requested_at", T.TimestampType(), False),
    ]
)

LIVING_COSTS_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType(), False),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType(), False),
    ]
    + [T.StructField(c, T.StringType()) for c in INDICATOR_COLUMNS]
)

OOF_PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType(), False),
        T.StructField("fold", T.IntegerType(), False),
        T.StructField("pred_boost_cat", T.DoubleType()),
        T.StructField("pred_boost_sub", T.DoubleType()),
    ]
)

FOLD_PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("fold", T.IntegerType(), False),
        T.StructField("pred_boost_cat", T.DoubleType()),
        T.StructField("pred_boost_sub", T.DoubleType()),
    ]
)

FIT_ROUNDS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("model", T.StringType(), False),
        T.StructField("fold", T.IntegerType(), False),
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("train_rmse", T.DoubleType(), False),
        T.StructField("valid_rmse", T.DoubleType(), False),
    ]
)

SCHEMAS = {
    "salary_obs": SALARY_OBS_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "living_costs": LIVING_COSTS_SCHEMA,
    "oof_predictions": OOF_PREDICTIONS_SCHEMA,
    "fold_predictions": FOLD_PREDICTIONS_SCHEMA,
    "fit_rounds": FIT_ROUNDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Nullability in the declared schema documents the producer's promise; Spark reads
    parquet columns as nullable regardless, so no row is rejected by the reader itself.
    """
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
