"""Ridge regression from sufficient statistics.

One grouped aggregation yields, per fold, the count and the sums of x, y, x x^T, x y and
y^2. Training moments of "all folds but f" are the totals minus fold f's, so the whole
alpha-by-fold grid needs a single pass over the data; the per-fold systems are p x p
(here 2 x 2) and are solved on the driver. The intercept is not penalized: the fit is
done on moments centred at the training means.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(
            self.n - other.n, self.sx - other.sx, self.sy - other.sy,
            self.sxx - other.sxx, self.sxy - other.sxy, self.syy - other.syy,
        )

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.n + other.n, self.sx + other.sx, self.sy + other.sy,
            self.sxx + other.sxx, self.sxy + other.sxy, self.syy + other.syy,
        )


@dataclass
class RidgeFit:
    alpha: float
    weights: np.ndarray
    intercept: float


def moments_by(df: DataFrame, features: Sequence[str], label: str, key: str | None = None) -> dict[object, Moments]:
    """Sufficient statistics of (features, label), per value of ``key`` (or one group)."""
    p = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(label).alias("sy"), F.sum(F.col(label) * F.col(label)).alias("syy")]
    for i, a in enumerate(features):
        aggs.append(F.sum(a).alias(f"sx{i}"))
        aggs.append(F.sum(F.col(a) * F.col(label)).alias(f"sxy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(F.col(a) * F.col(features[j])).alias(f"sxx{i}_{j}"))
    rows = (df.groupBy(key).agg(*aggs) if key else df.agg(*aggs)).collect()
    out = {}
    for r in rows:
        sxx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                sxx[i, j] = sxx[j, i] = r[f"sxx{i}_{j}"]
        out[r[key] if key else None] = Moments(
            float(r["n"]), np.array([r[f"sx{i}"] for i in range(p)], dtype=float), float(r["sy"]),
            sxx, np.array([r[f"sxy{i}"] for i in range(p)], dtype=float), float(r["syy"]),
        )
    return out


def total(moments: Sequence[Moments]) -> Moments:
    it = iter(moments)
    acc = next(it)
    for m in it:
        acc = acc + m
    return acc


def fit_ridge(m: Moments, alpha: float) -> RidgeFit:
    """Minimise sum (y - b - w.x)^2 + alpha |w|^2 with b unpenalized."""
    mx = m.sx / m.n
    my = m.sy / m.n
    cxx = m.sxx - m.n * np.outer(mx, mx)
    cxy = m.sxy - m.n * mx * my
    w = np.linalg.solve(cxx + alpha * np.eye(len(mx)), cxy)
    return RidgeFit(alpha, w, float(my - w @ mx))


def sse(m: Moments, fit: RidgeFit) -> float:
    """Sum of squared residuals of ``fit`` over the rows summarised by ``m``."""
    w, b = fit.weights, fit.intercept
    val = (
        m.syy + m.n * b * b + w @ m.sxx @ w
        - 2 * b * m.sy - 2 * (w @ m.sxy) + 2 * b * (w @ m.sx)
    )
    return float(max(val, 0.0))


def ridge_cv(by_fold: dict[object, Moments], alphas: Sequence[float]) -> list[tuple[float, float, dict[object, RidgeFit]]]:
    """For each alpha: mean over folds of the held-out RMSE, and the per-fold fits."""
    tot = total(list(by_fold.values()))
    out = []
    for a in alphas:
        fits, scores = {}, []
        for f, m in sorted(by_fold.items()):
            fit = fit_ridge(tot - m, a)
            fits[f] = fit
            scores.append(np.sqrt(sse(m, fit) / m.n))
        out.append((float(a), float(np.mean(scores)), fits))
    return out


def pick_best(scores: Sequence[tuple[float, float]]) -> int:
    """Position of the lowest score; the earliest wins a tie (strict comparison)."""
    best, best_i = None, -1
    for i, (_, s) in enumerate(scores):
        if best is None or s < best:
            best, best_i = s, i
    return best_i
