"""Encoding and fold jobs: reference SQL where it states the result, laws elsewhere."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabstack.operators.folds import greedy_fold_plan
from tabstack.plans import encoding as jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.frequency_encode, jobs.FREQUENCY_ENCODE_SQL),
    (jobs.city_role_frequency, jobs.CITY_ROLE_FREQUENCY_SQL),
    (jobs.crossed_key_collisions, jobs.CROSSED_KEY_COLLISIONS_SQL),
    (jobs.label_vocabulary, jobs.LABEL_VOCABULARY_SQL),
    (jobs.label_encode, jobs.LABEL_ENCODE_SQL),
    (jobs.unseen_categories, jobs.UNSEEN_CATEGORIES_SQL),
    (jobs.role_salary_stats, jobs.ROLE_SALARY_STATS_SQL),
    (jobs.hash_group_folds, jobs.HASH_GROUP_FOLDS_SQL),
    (jobs.target_encode_requests, jobs.TARGET_ENCODE_REQUESTS_SQL),
    (jobs.ordered_target_stats, jobs.ORDERED_TARGET_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def naive_greedy(sizes, k):
    loads = [0] * k
    for s in sorted(sizes, reverse=True):
        f = min(range(k), key=lambda i: (loads[i], i))
        loads[f] += s
    return sorted(loads)


@pytest.mark.parametrize(
    "sizes,k",
    [([5, 4, 3, 2, 2], 2), ([1] * 17, 5), ([9, 1, 1, 1, 1, 1, 1], 3), ([100, 3, 3, 3, 2, 2, 1, 1, 1, 1], 5), ([7] * 12 + [2] * 9, 4)],
)
def test_greedy_plan_matches_naive_loop(sizes, k):
    hist = Counter(sizes)
    plan = greedy_fold_plan(list(hist.items()), k)
    loads = [0] * k
    for s, f, t in plan:
        loads[f] += s * t
    assert sorted(loads) == naive_greedy(sizes, k)


def test_greedy_plan_random_histograms():
    import random

    rnd = random.Random(7)
    for _ in range(200):
        sizes = [rnd.choice([1, 1, 1, 2, 3, 5, 8, 40]) for _ in range(rnd.randint(5, 60))]
        k = rnd.randint(1, 6)
        hist = Counter(sizes)
        loads = [0] * k
        for s, f, t in greedy_fold_plan(list(hist.items()), k):
            loads[f] += s * t
        assert sorted(loads) == naive_greedy(sizes, k)


def test_group_kfold_laws(spark, sf001):
    gk = jobs.group_kfold(spark, sf001).collect()
    train = jobs.Workspace(spark, sf001).train_rows.select("obs_id", "city", "country").collect()
    for grouping in ("city", "country"):
        rows = [r for r in gk if r["grouping"] == grouping]
        assert len({r["obs_id"] for r in rows}) == len(rows)
        fold_of = {}
        for r in rows:
            assert fold_of.setdefault(r["group_value"], r["fold"]) == r["fold"]
        sizes = Counter(r[grouping] for r in train)
        loads = [0] * 5
        for g, n in sizes.items():
            loads[fold_of[g]] += n
        assert all(x > 0 for x in loads)
        assert sorted(loads) == naive_greedy(list(sizes.values()), 5)


def test_fold_sizes_match_greedy(spark, sf001):
    fs = jobs.fold_sizes(spark, sf001).collect()
    train = jobs.Workspace(spark, sf001).train_rows.select("city", "country").collect()
    for grouping in ("city", "country"):
        sizes = Counter(r[grouping] for r in train)
        got = sorted((r["size_rank"], r["n_rows"]) for r in fs if r["grouping"] == grouping)
        assert [n for _, n in got] == sorted(naive_greedy(list(sizes.values()), 5), reverse=True)


def _brute_oof(train, col, fold_col, fallback):
    out = {}
    for r in train:
        if r[col] is None:
            out[r["obs_id"]] = fallback
            continue
        vals = [x["log_salary"] for x in train if x[col] == r[col] and x[fold_col] != r[fold_col]]
        out[r["obs_id"]] = statistics.fmean(vals) if vals else fallback
    return out


def test_oof_target_encode_plain_matches_brute_force(spark, sf0001):
    enc = {r["obs_id"]: r for r in jobs.oof_target_encode_plain(spark, sf0001).collect()}
    ws = jobs.Workspace(spark, sf0001)
    t = jobs.train_with_folds(ws).select("obs_id", "role", "country", "city", "log_salary", "city_fold", "country_fold").collect()
    fallback = statistics.fmean(r["log_salary"] for r in t)
    assert len(enc) == len({r["obs_id"] for r in t})
    for col, fold_col in (("role", "city_fold"), ("country", "city_fold"), ("city", "country_fold")):
        want = _brute_oof(t, col, fold_col, fallback)
        for oid, v in want.items():
            assert abs(enc[oid][f"{col}_te"] - v) < 1e-9


def test_oof_target_encode_noise_is_small_and_centered(spark, sf001):
    noisy = jobs.oof_target_encode(spark, sf001).select("obs_id", "role_te", "country_te")
    plain = jobs.oof_target_encode_plain(spark, sf001).select(
        "obs_id", F.col("role_te").alias("p_role"), F.col("country_te").alias("p_country")
    )
    rows = noisy.join(plain, "obs_id").collect()
    diffs = [r["role_te"] - r["p_role"] for r in rows] + [r["country_te"] - r["p_country"] for r in rows]
    nonzero = [d for d in diffs if d != 0.0]
    assert len(nonzero) > 1000
    assert max(abs(d) for d in nonzero) <= 0.06
    assert abs(statistics.fmean(nonzero)) < 0.002
    assert 0.009 <= statistics.pstdev(nonzero) <= 0.011


def test_cross_fit_group_mean_matches_brute_force(spark, sf0001):
    ws = jobs.Workspace(spark, sf0001)
    t = jobs.train_with_folds(ws).select("obs_id", "role", "log_salary", "city_fold").collect()
    req = ws.request_rows.select("request_id", "role").collect()
    out = jobs.cross_fit_group_mean(spark, sf0001).collect()

    def model(f, role):
        others = [r for r in t if r["city_fold"] != f]
        same = [r["log_salary"] for r in others if role is not None and r["role"] == role]
        return statistics.fmean(same) if same else statistics.fmean(r["log_salary"] for r in others)

    train_pred = defaultdict(list)
    for r in out:
        if r["split"] == "train":
            train_pred[r["row_id"]].append((r["fold"], r["prediction"]))
    for r in t:
        fold, p = train_pred[r["obs_id"]][0]
        assert fold == r["city_fold"]
        assert abs(p - model(fold, r["role"])) < 1e-9
    req_pred = {r["row_id"]: r["prediction"] for r in out if r["split"] == "request"}
    for r in req[:60]:
        want = statistics.fmean(model(f, r["role"]) for f in range(5))
        assert abs(req_pred[r["request_id"]] - want) < 1e-9
