"""Jobs over stored base-model predictions: blend inputs, error reports, ridge blend, submission.

The blender is a two-input ridge regression on standardized out-of-fold predictions. Its
alpha is chosen by five seeded row-level folds; everything it needs comes from one
moments aggregation per fold (see ``operators.ridge``), so the search costs one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.functions.scalars import clip, inverse_log_target
from tabstack.operators import folds, ridge
from tabstack.operators.ranking import global_rank, rank_within
from tabstack.operators.stats import rmse, rmspe
from tabstack.plans.inputs import Workspace
from tabstack.plans.sql_fragments import USABLE_OBS_SQL
from tabstack.sources.csv import read_csv, write_csv
from tabstack.sources.sinks import fresh_table_path, materialize

MODELS = {"boost_cat": "pred_boost_cat", "boost_sub": "pred_boost_sub"}
ALPHAS = (0.1, 0.3, 1.0, 3.0)
K_FOLDS = 5
SEED = 42
CLIP_LOWER = 1000.0
CLIP_UPPER = 400000.0


def require_nonempty(df: DataFrame, name: str) -> None:
    """Stop the blend when a prediction table holds no rows."""
    if df.limit(1).count() == 0:
        raise ValueError(f"prediction table '{name}' is empty; the blend needs its rows")


def blend_frame(ws: Workspace, carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid observations with both stored out-of-fold predictions, their labels and the columns ``carry``."""
    oof = ws.table("oof_predictions")
    clean = ws.clean_obs.select("obs_id", "log_salary", "salary_average", *carry)
    return (
        oof.join(clean, "obs_id")
        .where(F.col("pred_boost_cat").isNotNull() & F.col("pred_boost_sub").isNotNull())
        .select("obs_id", "fold", "pred_boost_cat", "pred_boost_sub", "log_salary", "salary_average", *carry)
    )


def blend_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid observation's two stored out-of-fold predictions lined up with its label."""
    return blend_frame(Workspace(spark, data_dir))


_BLEND_SQL = f"""
SELECT o.obs_id, o.fold, o.pred_boost_cat, o.pred_boost_sub, c.log_salary, c.salary_average
FROM oof_predictions o JOIN ({USABLE_OBS_SQL}) c ON o.obs_id = c.obs_id
WHERE o.pred_boost_cat IS NOT NULL AND o.pred_boost_sub IS NOT NULL
"""
BLEND_INPUTS_SQL = _BLEND_SQL


def blend_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the ways stored predictions fail to cover observations and requests."""
    ws = Workspace(spark, data_dir)
    oof = ws.table("oof_predictions")
    fp = ws.table("fold_predictions")
    clean_ids = ws.clean_obs.select("obs_id")
    req_ids = ws.requests.select("request_id")
    oof_ids = oof.select("obs_id")

    def n(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit(name).alias("check_name"), "n")

    folds_per_req = fp.groupBy("request_id").agg(F.countDistinct("fold").alias("_k"))
    req_folds = req_ids.join(folds_per_req, "request_id", "left").where(F.coalesce(F.col("_k"), F.lit(0)) < K_FOLDS)
    parts = [
        n("obs_without_prediction", clean_ids.join(oof_ids, "obs_id", "left_anti")),
        n("prediction_without_obs", oof_ids.join(clean_ids, "obs_id", "left_anti")),
        n("oof_null_prediction", oof.where(F.col("pred_boost_cat").isNull() | F.col("pred_boost_sub").isNull())),
        n("request_missing_folds", req_folds),
        n("fold_row_without_request", fp.select("request_id").join(req_ids, "request_id", "left_anti")),
        n("fold_null_prediction", fp.where(F.col("pred_boost_cat").isNull() | F.col("pred_boost_sub").isNull())),
        fp.groupBy("request_id", "fold").agg(F.count(F.lit(1)).alias("_c")).agg(
            F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("n")
        ).select(F.lit("repeated_fold_row").alias("check_name"), "n"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


BLEND_INPUT_AUDIT_SQL = f"""
WITH c AS ({USABLE_OBS_SQL})
SELECT 'obs_without_prediction' AS check_name, count(*) AS n FROM c WHERE obs_id NOT IN (SELECT obs_id FROM oof_predictions)
UNION ALL SELECT 'prediction_without_obs', count(*) FROM oof_predictions WHERE obs_id NOT IN (SELECT obs_id FROM c)
UNION ALL SELECT 'oof_null_prediction', count(*) FROM oof_predictions WHERE pred_boost_cat IS NULL OR pred_boost_sub IS NULL
UNION ALL SELECT 'request_missing_folds', count(*) FROM score_requests r
  WHERE (SELECT count(DISTINCT fold) FROM fold_predictions f WHERE f.request_id = r.request_id) < 5
UNION ALL SELECT 'fold_row_without_request', count(*) FROM fold_predictions WHERE request_id NOT IN (SELECT request_id FROM score_requests)
UNION ALL SELECT 'fold_null_prediction', count(*) FROM fold_predictions WHERE pred_boost_cat IS NULL OR pred_boost_sub IS NULL
UNION ALL SELECT 'repeated_fold_row', coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM fold_predictions GROUP BY request_id, fold)
"""


def _by_model(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per input row and base model: (model, pred, *keep)."""
    pairs = F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).alias("pred")) for m, c in MODELS.items()])
    return df.select(*keep, F.inline(pairs))


def oof_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold RMSE of each base model per fold and pooled, on log and original scales."""
    b = _by_model(blend_frame(Workspace(spark, data_dir)), ["fold", "log_salary", "salary_average"])
    metrics = [
        F.count(F.lit(1)).cast("bigint").alias("n"),
        rmse("log_salary", "pred").alias("rmse_log"),
        rmse("salary_average", inverse_log_target("pred")).alias("rmse_real"),
    ]
    per_fold = b.groupBy("model", "fold").agg(*metrics)
    pooled = b.groupBy("model").agg(*metrics)
    mean_fold = per_fold.groupBy("model").agg(F.avg("rmse_log").alias("mean_fold_rmse_log"))
    pooled = pooled.join(mean_fold, "model").select(
        "model", F.lit(None).cast("int").alias("fold"), "n", "rmse_log", "rmse_real", "mean_fold_rmse_log"
    )
    return per_fold.select(
        "model", F.col("fold").cast("int"), "n", "rmse_log", "rmse_real", F.lit(None).cast("double").alias("mean_fold_rmse_log")
    ).unionByName(pooled)


_BY_MODEL_SQL = f"""
SELECT b.*, 'boost_cat' AS model, pred_boost_cat AS pred FROM ({_BLEND_SQL}) b
UNION ALL SELECT b.*, 'boost_sub', pred_boost_sub FROM ({_BLEND_SQL}) b
"""

OOF_RMSE_SQL = f"""
WITH m AS ({_BY_MODEL_SQL}),
f AS (SELECT model, fold, count(*) AS n, sqrt(avg(power(log_salary - pred, 2))) AS rmse_log,
             sqrt(avg(power(salary_average - (exp(pred) - 1), 2))) AS rmse_real FROM m GROUP BY model, fold)
SELECT model, fold, n, rmse_log, rmse_real, CAST(NULL AS DOUBLE) AS mean_fold_rmse_log FROM f
UNION ALL
SELECT p.model, NULL, p.n, p.rmse_log, p.rmse_real, (SELECT avg(rmse_log) FROM f WHERE f.model = p.model)
FROM (SELECT model, count(*) AS n, sqrt(avg(power(log_salary - pred, 2))) AS rmse_log,
             sqrt(avg(power(salary_average - (exp(pred) - 1), 2))) AS rmse_real FROM m GROUP BY model) p
"""


def oof_rmse_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold log RMSE of each base model per country of the observation."""
    b = blend_frame(Workspace(spark, data_dir), ("country",))
    return _by_model(b, ["country", "log_salary"]).groupBy("model", "country").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), rmse("log_salary", "pred").alias("rmse_log")
    )


OOF_RMSE_BY_COUNTRY_SQL = f"""
SELECT model, c.country, count(*) AS n, sqrt(avg(power(m.log_salary - pred, 2))) AS rmse_log
FROM ({_BY_MODEL_SQL}) m JOIN salary_obs c ON m.obs_id = c.obs_id GROUP BY model, c.country
"""


def oof_error_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold log RMSE and bias of each base model per role."""
    b = blend_frame(Workspace(spark, data_dir), ("role",))
    return (
        _by_model(b, ["role", "log_salary"])
        .where(F.col("pred").isNotNull())
        .groupBy("model", "role")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            rmse("log_salary", "pred").alias("rmse_log"),
            F.avg(F.col("pred") - F.col("log_salary")).alias("bias_log"),
        )
    )


OOF_ERROR_BY_ROLE_SQL = f"""
SELECT model, c.role, count(*) AS n, sqrt(avg(power(m.log_salary - pred, 2))) AS rmse_log, avg(pred - m.log_salary) AS bias_log
FROM ({_BY_MODEL_SQL}) m JOIN salary_obs c ON m.obs_id = c.obs_id WHERE pred IS NOT NULL GROUP BY model, c.role
"""


def one_row_per_fold(fold_preds: DataFrame) -> DataFrame:
    """Fold predictions reduced to one row per (request, fold model).

    Exact copies of a row collapse first; when a fold model still has several rows for a
    request (repeats that disagree), the fold counts once with the mean of those rows'
    non-NULL values, so the result does not depend on which copy a scan meets first.
    """
    fp = fold_preds.select("request_id", "fold", *MODELS.values()).distinct()
    return fp.groupBy("request_id", "fold").agg(*[F.avg(c).alias(c) for c in MODELS.values()])


def fold_rows(ws: Workspace) -> DataFrame:
    """Stored request predictions, one row per (request, fold model)."""
    return one_row_per_fold(ws.table("fold_predictions"))


def average_fold_predictions_frame(fold_preds: DataFrame) -> DataFrame:
    """Mean of each base model's non-NULL fold predictions per request, and folds present."""
    return fold_preds.groupBy("request_id").agg(
        F.avg("pred_boost_cat").alias("pred_boost_cat"),
        F.avg("pred_boost_sub").alias("pred_boost_sub"),
        F.countDistinct("fold").cast("bigint").alias("n_folds"),
    )


def average_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five fold models' stored predictions averaged per scoring request, per base model."""
    return average_fold_predictions_frame(fold_rows(Workspace(spark, data_dir)))


_FOLD_DEDUP_SQL = """
SELECT request_id, fold, avg(pred_boost_cat) AS pred_boost_cat, avg(pred_boost_sub) AS pred_boost_sub
FROM (SELECT DISTINCT request_id, fold, pred_boost_cat, pred_boost_sub FROM fold_predictions)
GROUP BY request_id, fold
"""

AVERAGE_FOLD_PREDICTIONS_SQL = f"""
SELECT request_id, avg(pred_boost_cat) AS pred_boost_cat, avg(pred_boost_sub) AS pred_boost_sub, count(DISTINCT fold) AS n_folds
FROM ({_FOLD_DEDUP_SQL}) GROUP BY request_id
"""


def fold_prediction_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the fold models disagree per request: population std and range per base model."""
    fp = fold_rows(Workspace(spark, data_dir))
    aggs = [F.countDistinct("fold").cast("bigint").alias("n_folds")]
    for m, c in MODELS.items():
        aggs.append(F.stddev_pop(c).alias(f"std_{m}"))
        aggs.append((F.max(c) - F.min(c)).alias(f"range_{m}"))
    return fp.groupBy("request_id").agg(*aggs)


FOLD_PREDICTION_SPREAD_SQL = f"""
SELECT request_id, count(DISTINCT fold) AS n_folds,
  stddev_pop(pred_boost_cat) AS std_boost_cat, max(pred_boost_cat) - min(pred_boost_cat) AS range_boost_cat,
  stddev_pop(pred_boost_sub) AS std_boost_sub, max(pred_boost_sub) - min(pred_boost_sub) AS range_boost_sub
FROM ({_FOLD_DEDUP_SQL}) GROUP BY request_id
"""


def shuffled_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded row-level folds of the blender rows, sizes within one of each other."""
    return folds.shuffled_kfold(blend_frame(Workspace(spark, data_dir)), "obs_id", K_FOLDS, SEED)


SHUFFLED_KFOLD_SQL = f"""
SELECT obs_id, CAST((row_number() OVER (ORDER BY CAST('0x' || substr(md5('42:' || CAST(obs_id AS VARCHAR)), 1, 8) AS BIGINT), obs_id) - 1) % 5 AS INTEGER) AS fold
FROM ({_BLEND_SQL})
"""


@dataclass
class BlendModel:
    alpha: float
    intercept: float
    w_cat: float
    w_sub: float
    mean_cat: float
    std_cat: float
    mean_sub: float
    std_sub: float
    cv_rmse: float
    search: list[tuple[float, float]]
    fold_fits: dict[int, ridge.RidgeFit]
    y_mean: float

    def z(self, col: str, mean: float, std: float) -> Column:
        """Standardized input; a constant input standardizes to 0."""
        return (F.col(col) - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0)

    def predict(self, cat: str = "pred_boost_cat", sub: str = "pred_boost_sub") -> Column:
        return (
            F.lit(self.intercept)
            + F.lit(self.w_cat) * self.z(cat, self.mean_cat, self.std_cat)
            + F.lit(self.w_sub) * self.z(sub, self.mean_sub, self.std_sub)
        )


def _standardized(b: DataFrame) -> tuple[DataFrame, dict]:
    st = b.agg(
        F.avg("pred_boost_cat").alias("mean_cat"), F.stddev_pop("pred_boost_cat").alias("std_cat"),
        F.avg("pred_boost_sub").alias("mean_sub"), F.stddev_pop("pred_boost_sub").alias("std_sub"),
        F.avg("log_salary").alias("y_mean"),
    ).first().asDict()

    def z(col, mean, std):
        return (F.col(col) - F.lit(mean)) / F.lit(std) if std and std > 0 else F.lit(0.0)

    out = b.select(
        "*",
        z("pred_boost_cat", st["mean_cat"], st["std_cat"]).alias("z_cat"),
        z("pred_boost_sub", st["mean_sub"], st["std_sub"]).alias("z_sub"),
        (F.col("log_salary") - F.lit(st["y_mean"])).alias("y_c"),
    )
    return out, st


def fit_blend(b: DataFrame, alphas=ALPHAS, k: int = K_FOLDS, seed: int = SEED) -> tuple[BlendModel, DataFrame]:
    """Standardize, search alpha over seeded row folds, refit on all rows.

    Returns the model and the standardized rows with their blender fold.
    """
    require_nonempty(b, "oof_predictions")
    zb, st = _standardized(b)
    fold_ids = folds.shuffled_kfold(b, "obs_id", k, seed).withColumnRenamed("fold", "blend_fold")
    zb = zb.join(fold_ids, "obs_id")
    by_fold = ridge.moments_by(zb, ["z_cat", "z_sub"], "y_c", "blend_fold")
    cv = ridge.ridge_cv(by_fold, alphas)
    best = ridge.pick_best([(a, s) for a, s, _ in cv])
    alpha, cv_rmse, fold_fits = cv[best]
    full = ridge.fit_ridge(ridge.total(list(by_fold.values())), alpha)
    y_mean = st["y_mean"]
    model = BlendModel(
        alpha=alpha, intercept=full.intercept + y_mean, w_cat=float(full.weights[0]), w_sub=float(full.weights[1]),
        mean_cat=st["mean_cat"], std_cat=st["std_cat"], mean_sub=st["mean_sub"], std_sub=st["std_sub"],
        cv_rmse=cv_rmse, search=[(a, s) for a, s, _ in cv], fold_fits=fold_fits, y_mean=y_mean,
    )
    return model, zb


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated log RMSE of each ridge penalty; the lowest is selected."""
    model, _ = fit_blend(blend_frame(Workspace(spark, data_dir)))
    best = ridge.pick_best(model.search)
    rows = [(float(a), float(s), i == best) for i, (a, s) in enumerate(model.search)]
    return spark.createDataFrame(rows, "alpha double, cv_rmse double, selected boolean")


def ridge_blend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ridge blend refit on all out-of-fold rows: weights, scaling, CV and in-sample scores."""
    b = blend_frame(Workspace(spark, data_dir))
    model, _ = fit_blend(b)
    scored = b.select("log_salary", "salary_average", model.predict().alias("p"))
    scores = scored.agg(
        rmse("log_salary", "p").alias("in_sample_rmse_log"),
        rmse("salary_average", inverse_log_target("p")).alias("in_sample_rmse_real"),
    )
    return scores.select(
        F.lit(model.alpha).alias("alpha"), F.lit(model.intercept).alias("intercept"),
        F.lit(model.w_cat).alias("w_cat"), F.lit(model.w_sub).alias("w_sub"),
        F.lit(model.mean_cat).alias("mean_cat"), F.lit(model.std_cat).alias("std_cat"),
        F.lit(model.mean_sub).alias("mean_sub"), F.lit(model.std_sub).alias("std_sub"),
        F.lit(model.cv_rmse).alias("cv_rmse"), "in_sample_rmse_log", "in_sample_rmse_real",
    )


def blend_oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each blender row's cross-validated blend prediction under the selected alpha, and residual."""
    b = blend_frame(Workspace(spark, data_dir))
    model, zb = fit_blend(b)
    params = spark.createDataFrame(
        [(int(f), float(fit.intercept + model.y_mean), float(fit.weights[0]), float(fit.weights[1])) for f, fit in model.fold_fits.items()],
        "blend_fold int, _b double, _wc double, _ws double",
    )
    # One parameter row per fold: the table is bounded by k.
    p = zb.join(F.broadcast(params), "blend_fold")
    pred = F.col("_b") + F.col("_wc") * F.col("z_cat") + F.col("_ws") * F.col("z_sub")
    return p.select(
        "obs_id", F.col("blend_fold").alias("fold"), pred.alias("pred_log"), (F.col("log_salary") - pred).alias("residual")
    )


def oof_rmspe(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSPE on the original scale of each base model and of the in-sample blend."""
    b = blend_frame(Workspace(spark, data_dir))
    model, _ = fit_blend(b)
    pairs = F.array(
        *[F.struct(F.lit(m).alias("model"), F.col(c).alias("pred")) for m, c in MODELS.items()],
        F.struct(F.lit("blend").alias("model"), model.predict().alias("pred")),
    )
    return b.select("salary_average", F.inline(pairs)).groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), rmspe("salary_average", inverse_log_target("pred")).alias("rmspe")
    )


def stack_blend_frame(ws: Workspace) -> DataFrame:
    fp = fold_rows(ws)
    require_nonempty(fp, "fold_predictions")
    model, _ = fit_blend(blend_frame(ws))
    avg = average_fold_predictions_frame(fp)
    return avg.select("request_id", model.predict().alias("pred_log"))


def stack_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's averaged base predictions blended with the fitted ridge weights (log scale)."""
    return stack_blend_frame(Workspace(spark, data_dir))


def submission_frame(blended: DataFrame) -> DataFrame:
    """Log predictions to clipped salaries: (ID, salary_average)."""
    return blended.select(
        F.col("request_id").alias("ID"),
        clip(inverse_log_target("pred_log"), CLIP_LOWER, CLIP_UPPER).alias("salary_average"),
    )


def write_submission(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clipped salary per request, written as a CSV folder with a header line.

    Without ``out_path`` the CSV goes to a new folder under the shared checkpoint folder.
    """
    sub = submission_frame(stack_blend_frame(Workspace(spark, data_dir)))
    write_csv(sub, out_path or fresh_table_path(spark, "submission_csv"))
    return sub


def write_submission_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The submission as one comma-separated file with a header, returned as read from that file.

    Without ``out_path`` the file goes to a new folder under the shared checkpoint folder.
    """
    path = out_path or fresh_table_path(spark, "submission_file")
    write_csv(submission_frame(stack_blend_frame(Workspace(spark, data_dir))), path, single_file=True)
    return read_csv(spark, path, "ID bigint, salary_average double")


def ridge_blend_coefficients_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blend's weights refit without each shuffled fold, for every penalty of the search."""
    model, rows = fit_blend(blend_frame(Workspace(spark, data_dir)))
    by_fold = ridge.moments_by(rows, ["z_cat", "z_sub"], "y_c", "blend_fold")
    fitted = [
        (int(f), a, a == model.alpha, fits[f].intercept + model.y_mean, *map(float, fits[f].weights), (ridge.sse(m, fits[f]) / m.n) ** 0.5)
        for a, _, fits in ridge.ridge_cv(by_fold, ALPHAS)
        for f, m in by_fold.items()
    ]
    return spark.createDataFrame(fitted, "fold int, alpha double, selected boolean, intercept double, w_cat double, w_sub double, rmse double")


def salary_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each predicted salary with a range that nine in ten past errors of its role stay within.

    The width of n past errors is the k-th smallest absolute one, k = 9 (n + 1) / 10 rounded
    up. Roles with too few errors for that, and requests without a role, use all errors.
    """
    ws = Workspace(spark, data_dir)
    errors = blend_oof_predictions(spark, data_dir).join(ws.obs.select("obs_id", "role"), "obs_id")
    errors = materialize(errors.where(F.col("residual").isNotNull()).select("role", "obs_id", F.abs("residual").alias("error")), "blend-errors")
    k = F.floor((9 * (F.col("n") + 1) + 9) / 10).cast("long")

    sizes = errors.where(F.col("role").isNotNull()).groupBy("role").agg(F.count("*").alias("n"))
    ranked = rank_within(errors.where(F.col("role").isNotNull()), ["role"], ["error", "obs_id"], rank_col="place")
    by_role = ranked.join(sizes, "role").where(F.col("place") == k - 1).select("role", F.col("error").alias("of_role"))
    n = errors.count()
    overall = global_rank(errors, ["error", "obs_id"], "place").where(F.col("place") == min((9 * (n + 1) + 9) // 10, n) - 1).first()

    priced = stack_blend_frame(ws).join(ws.requests.select("request_id", "role"), "request_id", "left").join(by_role, "role", "left")
    width = F.coalesce("of_role", F.lit(overall["error"] if overall else None).cast("double"))

    def salary(log_value: Column) -> Column:
        return clip(inverse_log_target(log_value), CLIP_LOWER, CLIP_UPPER)

    return priced.select(
        F.col("request_id").alias("ID"), salary(F.col("pred_log")).alias("salary_average"),
        salary(F.col("pred_log") - width).alias("lower"), salary(F.col("pred_log") + width).alias("upper"), width.alias("log_width"),
    )


def prediction_summary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted salaries summarized per country of the scoring requests."""
    ws = Workspace(spark, data_dir)
    sub = submission_frame(stack_blend_frame(ws))
    r = ws.requests.select("request_id", "country")
    j = r.join(sub, r["request_id"] == sub["ID"], "left")
    s = F.col("salary_average")
    return j.groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.count(s).cast("bigint").alias("n_predicted"),
        F.avg(s).alias("mean_salary"),
        F.min(s).alias("min_salary"),
        F.max(s).alias("max_salary"),
        F.count_if((s == CLIP_LOWER) | (s == CLIP_UPPER)).cast("bigint").alias("n_clipped"),
    )
