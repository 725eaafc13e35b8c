"""Drift, interval, coefficient and submission reports against plain computations."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstack.functions.scalars import parse_number
from tabstack.plans import stacking
from tabstack.plans.audits import distinct_counts
from tabstack.plans.encoding import noise_key
from tabstack.plans.enrichment import indicator_drift
from tabstack.plans.inputs import Workspace


def test_drift_sorts_values_within_ranges(spark, sf0001):
    plan = indicator_drift(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    sorts = re.findall(r"windowspecdefinition\(([^()]*), value#\d+ ASC", plan)
    assert sorts and all("range#" in keys for keys in sorts)


def test_drift_matches_numpy(spark, sf0001):
    ws = Workspace(spark, sf0001)
    train, requests = (t.select("col_1", "col_47").toPandas() for t in (ws.train_rows, ws.request_rows))
    found = {r.indicator: r for r in indicator_drift(spark, sf0001).collect()}
    assert sorted(found) == list(range(1, 53))
    for j in (1, 47):
        a, b = (np.sort(t[f"col_{j}"].dropna().to_numpy()) for t in (train, requests))
        at = np.union1d(a, b)
        gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert (found[j].n_train, found[j].n_request) == (len(a), len(b))
        assert found[j].distance == pytest.approx(gap)
        assert found[j].n_outside == ((b < a[0]) | (b > a[-1])).sum()


def test_intervals_follow_past_errors(spark, sf001):
    errors = stacking.blend_oof_predictions(spark, sf001).join(Workspace(spark, sf001).obs.select("obs_id", "role"), "obs_id").toPandas()
    errors["size"] = errors.residual.abs()

    def width(sizes):
        k = -(-9 * (len(sizes) + 1) // 10)
        return sorted(sizes)[k - 1] if k <= len(sizes) else None

    overall = width(errors["size"])
    by_role = errors[errors.role.notna()].groupby("role")["size"].apply(width).to_dict()
    role_of = {r.request_id: r.role for r in Workspace(spark, sf001).requests.select("request_id", "role").collect()}
    found = stacking.salary_intervals(spark, sf001).collect()
    assert len({r.ID for r in found}) == len(found) > 100
    for r in found:
        of_role = by_role.get(role_of.get(r.ID))
        assert r.log_width == pytest.approx(overall if of_role is None or math.isnan(of_role) else of_role)
        assert r.salary_average is None or r.lower <= r.salary_average <= r.upper


def test_coefficients_average_to_the_search(spark, sf001):
    rows = stacking.ridge_blend_coefficients_by_fold(spark, sf001).toPandas()
    search = {r.alpha: r for r in stacking.ridge_alpha_search(spark, sf001).collect()}
    assert len(rows) == 20
    for alpha, part in rows.groupby("alpha"):
        assert part.rmse.mean() == pytest.approx(search[alpha].cv_rmse)
        assert set(part.selected) == {search[alpha].selected}


def test_submission_file_holds_every_digit(spark, sf001, tmp_path):
    read = {r.ID: r.salary_average for r in stacking.write_submission_csv(spark, sf001, f"{tmp_path}/file").collect()}
    # Each run fits the blend anew, and sums of doubles depend on their order in the last digit.
    want = {r.ID: r.salary_average for r in stacking.write_submission(spark, sf001, f"{tmp_path}/folder").collect()}
    assert read == pytest.approx(want, rel=1e-12)
    (file,) = tmp_path.glob("file/*.csv")
    lines = file.read_text().splitlines()
    assert lines[0] == "ID,salary_average" and len(lines) == len(want) + 1
    assert {int(i): float(s) if s else None for i, s in (line.split(",") for line in lines[1:])} == read


def test_rmspe_matches_numpy(spark, sf001):
    rows = stacking.blend_inputs(spark, sf001).toPandas()
    found = {r.model: r.rmspe for r in stacking.oof_rmspe(spark, sf001).collect()}
    for model, column in stacking.MODELS.items():
        part = rows[rows[column].notna()]
        share = 1 - np.expm1(part[column]) / part.salary_average
        assert found[model] == pytest.approx(float(np.sqrt((share**2).mean())))


@pytest.mark.parametrize("n", [0, 99, 1000, 20_000])
def test_distinct_estimates(spark, n):
    rows = spark.range(3 * n).select((F.col("id") % max(n, 1)).cast("string").alias("a"), F.lit(None).cast("string").alias("b"))
    found = {r.column_name: r.n_distinct for r in distinct_counts(rows, ["a", "b"]).collect()}
    assert found["b"] == 0 and abs(found["a"] - n) <= 0.02 * n


def test_copies_of_a_row_have_noise_keys_of_their_own(spark):
    rows = spark.createDataFrame([(7, 1), (7, 2), (7, 3)], "obs_id long, copy int")
    assert [r[0] for r in rows.select(noise_key()).collect()] == ["7", "7:2", "7:3"]


def test_number_with_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r",), (" 12 ",)], "t string")
    assert [r[0] for r in rows.select(parse_number("t")).collect()] == [12.0, None, None, 12.0]
