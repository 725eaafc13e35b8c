"""Stacking and curve jobs: reference SQL, plus NumPy fits for the ridge blend."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstack.operators import curves, ridge
from tabstack.plans import curves as curve_jobs
from tabstack.plans import stacking as jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.blend_inputs, jobs.BLEND_INPUTS_SQL),
    (jobs.blend_input_audit, jobs.BLEND_INPUT_AUDIT_SQL),
    (jobs.oof_rmse, jobs.OOF_RMSE_SQL),
    (jobs.oof_rmse_by_country, jobs.OOF_RMSE_BY_COUNTRY_SQL),
    (jobs.oof_error_by_role, jobs.OOF_ERROR_BY_ROLE_SQL),
    (jobs.average_fold_predictions, jobs.AVERAGE_FOLD_PREDICTIONS_SQL),
    (jobs.fold_prediction_spread, jobs.FOLD_PREDICTION_SPREAD_SQL),
    (jobs.shuffled_kfold, jobs.SHUFFLED_KFOLD_SQL),
    (curve_jobs.best_iteration, curve_jobs.BEST_ITERATION_SQL),
    (curve_jobs.fit_round_restarts, curve_jobs.FIT_ROUND_RESTARTS_SQL),
    (curve_jobs.overfit_gap, curve_jobs.OVERFIT_GAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_best_iteration_example(spark):
    rows = [(1, "m", 0, i + 1, 0.0, float(v)) for i, v in enumerate([5, 4, 4.5, 4.2, 3])]
    df = spark.createDataFrame(rows, "run_id long, model string, fold int, iteration int, train_rmse double, valid_rmse double")
    assert curves.best_iteration(df, {"m": 2}).first()["best_iteration"] == 2
    assert curves.best_iteration(df, {"m": 3}).first()["best_iteration"] == 5


def test_ridge_example():
    m = ridge.Moments(2.0, np.array([0.0]), 4.0, np.array([[2.0]]), np.array([2.0]), 10.0)
    fit = ridge.fit_ridge(m, 1.0)
    assert abs(fit.weights[0] - 2 / 3) < 1e-12 and abs(fit.intercept - 2.0) < 1e-12


def test_pick_best_prefers_earliest_tie():
    assert ridge.pick_best([(0, 0.2), (1, 0.1), (2, 0.1)]) == 1


def _numpy_ridge(z, y, alpha):
    zm, ym = z.mean(axis=0), y.mean()
    zc, yc = z - zm, y - ym
    w = np.linalg.solve(zc.T @ zc + alpha * np.eye(z.shape[1]), zc.T @ yc)
    return w, ym - w @ zm


def test_ridge_search_and_fit_match_numpy(spark, sf001):
    b = jobs.blend_inputs(spark, sf001).toPandas()
    folds = jobs.shuffled_kfold(spark, sf001).toPandas()
    b = b.merge(folds, on="obs_id", suffixes=("", "_blend"))
    x = b[["pred_boost_cat", "pred_boost_sub"]].to_numpy()
    mean, std = x.mean(axis=0), x.std(axis=0)
    z = (x - mean) / std
    y = b["log_salary"].to_numpy()
    f = b["fold_blend"].to_numpy()
    cv = {}
    for a in jobs.ALPHAS:
        scores = []
        for k in range(5):
            w, c = _numpy_ridge(z[f != k], y[f != k], a)
            scores.append(math.sqrt(np.mean((y[f == k] - c - z[f == k] @ w) ** 2)))
        cv[a] = float(np.mean(scores))
    search = {r["alpha"]: r for r in jobs.ridge_alpha_search(spark, sf001).collect()}
    for a, s in cv.items():
        assert abs(search[a]["cv_rmse"] - s) < 1e-9
    best = min(jobs.ALPHAS, key=lambda a: (cv[a], jobs.ALPHAS.index(a)))
    assert search[best]["selected"] and sum(r["selected"] for r in search.values()) == 1
    fit = jobs.ridge_blend_fit(spark, sf001).first()
    w, c = _numpy_ridge(z, y, best)
    assert abs(fit["w_cat"] - w[0]) < 1e-9 and abs(fit["w_sub"] - w[1]) < 1e-9 and abs(fit["intercept"] - c) < 1e-9
    p = c + z @ w
    assert abs(fit["in_sample_rmse_log"] - math.sqrt(np.mean((y - p) ** 2))) < 1e-9
    oof = jobs.blend_oof_predictions(spark, sf001).toPandas()
    per_fold = oof.groupby("fold")["residual"].apply(lambda r: math.sqrt(np.mean(r ** 2)))
    assert abs(per_fold.mean() - fit["cv_rmse"]) < 1e-9


def test_submission_is_clipped_blend(spark, sf001):
    fit = jobs.ridge_blend_fit(spark, sf001).first()
    avg = jobs.average_fold_predictions(spark, sf001).toPandas().set_index("request_id")
    sub = jobs.write_submission(spark, sf001).toPandas().set_index("ID")
    assert len(sub) == len(avg)
    z1 = (avg["pred_boost_cat"] - fit["mean_cat"]) / fit["std_cat"]
    z2 = (avg["pred_boost_sub"] - fit["mean_sub"]) / fit["std_sub"]
    want = np.clip(np.expm1(fit["intercept"] + fit["w_cat"] * z1 + fit["w_sub"] * z2), 1000, 400000)
    got = sub["salary_average"].reindex(want.index)
    both = want.notna()
    assert np.allclose(got[both], want[both], rtol=1e-9)
    assert got[~both].isna().all()
    summary = jobs.prediction_summary_by_country(spark, sf001)
    assert summary.agg(F.sum("n_requests")).first()[0] == spark.read.parquet(f"{sf001}/score_requests.parquet").count()
