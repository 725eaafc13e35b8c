"""Nearest points and comparable places against comparisons with every point."""

from __future__ import annotations

import numpy as np
import pytest
from tabstack.plans import embedding
from tabstack.plans.comparables import comparable_cities
from tabstack.plans.inputs import Workspace
from tabstack.sources.tables import INDICATOR_COLUMNS, PLACE_KEYS

TABLE = "id long, x array<double>"


def test_comparable_cities(spark, sf0001):
    found = comparable_cities(spark, sf0001).toPandas().astype({k: object for k in PLACE_KEYS})
    ws = Workspace(spark, sf0001)
    scaler = embedding.indicator_scaler(spark, sf0001).toPandas().sort_values("indicator")
    costs = ws.clean_costs.toPandas().groupby(PLACE_KEYS, dropna=False)[INDICATOR_COLUMNS].mean()
    x = ((costs.to_numpy() - scaler["mean"].to_numpy()) / scaler["std"].where(scaler["std"] > 0, np.inf).to_numpy())

    def place(row) -> tuple:
        return tuple(v if isinstance(v, str) and v else None for v in row)

    vector = dict(zip(map(place, costs.index), np.nan_to_num(x), strict=True))
    pay = ws.clean_obs.select(*PLACE_KEYS, "salary_average").toPandas()
    salaries: dict[tuple, list[float]] = {}
    for *key, salary in pay.itertuples(index=False):
        salaries.setdefault(place(key), []).append(salary)
    labelled = [p for p in salaries if p in vector]
    asked = {place(r) for r in ws.requests.select(*PLACE_KEYS).distinct().collect()} & set(vector)
    near = {q: sorted(float(np.linalg.norm(vector[q] - vector[p])) for p in labelled if p != q)[:5] for q in asked}

    assert len(found) == sum(map(len, near.values())) > 0
    for row in found.itertuples(index=False):
        query, other = place(row[:3]), place(row[4:7])
        assert row.distance == pytest.approx(near[query][row.rank - 1], abs=1e-6)
        assert row.distance == pytest.approx(float(np.linalg.norm(vector[query] - vector[other])), abs=1e-6)
        assert (row.n_obs, row.median_salary) == (len(salaries[other]), pytest.approx(np.median(salaries[other])))
