"""Training curves: early-stopping rounds, restart detection, overfit gaps.

A curve is (run_id, model, fold) with one row per logged iteration. Windows partition by
curve; a curve holds at most the round cap of rows (thousands), so no window partition
grows with the number of curves or with the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CURVE = ["run_id", "model", "fold"]

# Early-stopping patience (rounds without a new best validation loss) per base model.
DEFAULT_PATIENCE = {"boost_cat": 150, "boost_sub": 200}


def patience_column(patience: Mapping[str, int], model_col: str = "model") -> Column:
    expr = None
    for name, p in patience.items():
        expr = (F.when(F.col(model_col) == name, F.lit(p))) if expr is None else expr.when(F.col(model_col) == name, F.lit(p))
    return expr


def distinct_rounds(rounds: DataFrame, curve: list[str] = CURVE) -> DataFrame:
    """Rows that repeat a (curve, iteration) are copies from a restart: keep one."""
    return rounds.dropDuplicates([*curve, "iteration"])


def best_iteration(rounds: DataFrame, patience: Mapping[str, int] = DEFAULT_PATIENCE, curve: list[str] = CURVE) -> DataFrame:
    """Where early stopping halts each curve and which round it keeps.

    best(i) is the earliest iteration with the lowest valid_rmse up to i; stopped_at is the
    first i with i - best(i) >= patience, else the last logged iteration; the kept round is
    best(stopped_at). Output: curve, best_iteration, best_valid_rmse, stopped_at, n_logged.
    """
    r = distinct_rounds(rounds, curve).withColumn("_patience", patience_column(patience))
    ordered = Window.partitionBy(*curve).orderBy("iteration")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = r.withColumn("_prev_min", F.min("valid_rmse").over(before))
    r = r.withColumn(
        "_new_best", F.col("_prev_min").isNull() | (F.col("valid_rmse") < F.col("_prev_min"))
    )
    r = r.withColumn("_best", F.max(F.when(F.col("_new_best"), F.col("iteration"))).over(upto))
    r = r.withColumn("_stop", (F.col("iteration") - F.col("_best")) >= F.col("_patience"))
    per_curve = r.groupBy(*curve).agg(
        F.min(F.when(F.col("_stop"), F.col("iteration"))).alias("_first_stop"),
        F.max("iteration").alias("_last"),
        F.count(F.lit(1)).alias("n_logged"),
    )
    stopped = per_curve.select(*curve, F.coalesce("_first_stop", "_last").alias("stopped_at"), "n_logged")
    at_stop = r.join(stopped, [*curve]).where(F.col("iteration") == F.col("stopped_at")).select(
        *curve, "stopped_at", "n_logged", F.col("_best").alias("best_iteration")
    )
    vals = r.select(*curve, F.col("iteration").alias("best_iteration"), F.col("valid_rmse").alias("best_valid_rmse"))
    return at_stop.join(vals, [*curve, "best_iteration"]).select(
        *curve,
        F.col("best_iteration").cast("int"),
        "best_valid_rmse",
        F.col("stopped_at").cast("int"),
        F.col("n_logged").cast("bigint"),
    )


def round_restarts(rounds: DataFrame, curve: list[str] = CURVE) -> DataFrame:
    """Per curve: rows, distinct iterations, repeated rows and the first repeated iteration."""
    per_iter = rounds.groupBy(*curve, "iteration").agg(F.count(F.lit(1)).alias("_c"))
    return per_iter.groupBy(*curve).agg(
        F.sum("_c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_iterations"),
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
        F.min(F.when(F.col("_c") > 1, F.col("iteration"))).cast("int").alias("first_repeated"),
    )


def overfit_gap(rounds: DataFrame, best: DataFrame, curve: list[str] = CURVE) -> DataFrame:
    """Train and validation RMSE logged at each curve's kept round, and their gap."""
    r = distinct_rounds(rounds, curve).select(*curve, F.col("iteration").alias("best_iteration"), "train_rmse", "valid_rmse")
    return best.select(*curve, "best_iteration").join(r, [*curve, "best_iteration"]).select(
        *curve, "best_iteration", "train_rmse", "valid_rmse", (F.col("valid_rmse") - F.col("train_rmse")).alias("gap")
    )
