"""Jobs over logged training curves: early stopping, restarts, overfit gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabstack.operators import curves
from tabstack.plans.inputs import Workspace


def best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where early stopping halts each logged curve and which round's model is used."""
    return curves.best_iteration(Workspace(spark, data_dir).table("fit_rounds"))


_DEDUP_SQL = "SELECT DISTINCT ON (run_id, model, fold, iteration) * FROM fit_rounds"

BEST_ITERATION_SQL = f"""
WITH r AS (
  SELECT *, CASE model WHEN 'boost_cat' THEN 150 WHEN 'boost_sub' THEN 200 END AS patience,
         min(valid_rmse) OVER (PARTITION BY run_id, model, fold ORDER BY iteration
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
  FROM ({_DEDUP_SQL})
), b AS (
  SELECT *, max(CASE WHEN prev_min IS NULL OR valid_rmse < prev_min THEN iteration END)
              OVER (PARTITION BY run_id, model, fold ORDER BY iteration ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM r
), s AS (
  SELECT run_id, model, fold,
         coalesce(min(CASE WHEN iteration - best >= patience THEN iteration END), max(iteration)) AS stopped_at,
         count(*) AS n_logged
  FROM b GROUP BY run_id, model, fold
)
SELECT s.run_id, s.model, s.fold, b.best AS best_iteration, v.valid_rmse AS best_valid_rmse, s.stopped_at, s.n_logged
FROM s JOIN b ON b.run_id = s.run_id AND b.model = s.model AND b.fold = s.fold AND b.iteration = s.stopped_at
JOIN ({_DEDUP_SQL}) v ON v.run_id = s.run_id AND v.model = s.model AND v.fold = s.fold AND v.iteration = b.best
"""


def fit_round_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curves whose log holds rounds written twice after a restart."""
    return curves.round_restarts(Workspace(spark, data_dir).table("fit_rounds"))


FIT_ROUND_RESTARTS_SQL = """
SELECT run_id, model, fold, sum(c) AS n_rows, count(*) AS n_iterations, sum(c) - count(*) AS n_repeated,
       min(CASE WHEN c > 1 THEN iteration END) AS first_repeated
FROM (SELECT run_id, model, fold, iteration, count(*) AS c FROM fit_rounds GROUP BY ALL) GROUP BY run_id, model, fold
"""


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation RMSE at each curve's kept round, and the gap between them."""
    rounds = Workspace(spark, data_dir).table("fit_rounds")
    return curves.overfit_gap(rounds, curves.best_iteration(rounds))


OVERFIT_GAP_SQL = f"""
SELECT b.run_id, b.model, b.fold, b.best_iteration, r.train_rmse, r.valid_rmse, r.valid_rmse - r.train_rmse AS gap
FROM ({BEST_ITERATION_SQL}) b JOIN ({_DEDUP_SQL}) r
  ON r.run_id = b.run_id AND r.model = b.model AND r.fold = b.fold AND r.iteration = b.best_iteration
"""
