"""Jobs that encode categories and assign folds for grouped validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstack.functions.scalars import cross_columns
from tabstack.operators import encoders, folds
from tabstack.operators.crossfit import cross_fit_category_mean
from tabstack.plans.inputs import Workspace
from tabstack.plans.sql_fragments import REQUEST_ROWS_SQL, TRAIN_ROWS_SQL, USABLE_OBS_SQL

CATEGORIES = ["country", "state", "city", "role"]
K_FOLDS = 5
SEED = 42
NOISE_SIGMA = 0.01


def _h_sql(expr: str) -> str:
    """DuckDB form of h(s): the first 8 hex digits of MD5(s) as an integer."""
    return f"CAST('0x' || substr(md5({expr}), 1, 8) AS BIGINT)"


_BOTH_ROWS_SQL = f"""
SELECT 'train' AS split, obs_id AS row_id, country, state, city, role FROM ({TRAIN_ROWS_SQL})
UNION ALL SELECT 'request', request_id, country, state, city, role FROM ({REQUEST_ROWS_SQL})
"""


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country, state, city and role of train and request rows encoded by their train counts."""
    ws = Workspace(spark, data_dir)
    rows = ws.both_rows(CATEGORIES)
    enc = encoders.frequency_encode(rows, ws.train_keys, CATEGORIES)
    return enc.select("split", "row_id", *[f"{c}_freq" for c in CATEGORIES])


FREQUENCY_ENCODE_SQL = f"""
WITH t AS ({TRAIN_ROWS_SQL}), b AS ({_BOTH_ROWS_SQL})
SELECT split, row_id,
  coalesce((SELECT count(*) FROM t WHERE t.country = b.country), 0) AS country_freq,
  coalesce((SELECT count(*) FROM t WHERE t.state = b.state), 0) AS state_freq,
  coalesce((SELECT count(*) FROM t WHERE t.city = b.city), 0) AS city_freq,
  coalesce((SELECT count(*) FROM t WHERE t.role = b.role), 0) AS role_freq
FROM b
"""


def city_role_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crossed city_role key of train and request rows and its count among train rows."""
    ws = Workspace(spark, data_dir)
    rows = ws.both_rows(["city", "role"])
    enc = encoders.cross_frequency_encode(rows, ws.train_keys, ["city", "role"], "city_role")
    return enc.select("split", "row_id", "city_role", "city_role_freq")


_CROSS_SQL = "coalesce(city, 'nan') || '_' || coalesce(role, 'nan')"

CITY_ROLE_FREQUENCY_SQL = f"""
WITH t AS (SELECT {_CROSS_SQL} AS k FROM ({TRAIN_ROWS_SQL})),
c AS (SELECT k, count(*) AS n FROM t GROUP BY k)
SELECT split, row_id, {_CROSS_SQL} AS city_role, coalesce(c.n, 0) AS city_role_freq
FROM ({_BOTH_ROWS_SQL}) b LEFT JOIN c ON c.k = {_CROSS_SQL}
"""


def crossed_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossed city_role keys produced by two or more distinct (city, role) pairs."""
    ws = Workspace(spark, data_dir)
    rows = ws.both_rows(["city", "role"]).withColumn("city_role", cross_columns(["city", "role"]))
    # Pairs are compared with NULL distinct from the text 'nan'.
    pair = F.struct(F.col("city").isNull(), F.col("city"), F.col("role").isNull(), F.col("role"))
    per_pair = rows.groupBy("city_role", pair.alias("_pair")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_pair.groupBy("city_role")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_pairs"), F.sum("_n").cast("bigint").alias("n_rows"))
        .where(F.col("n_pairs") >= 2)
    )


CROSSED_KEY_COLLISIONS_SQL = f"""
WITH b AS (SELECT city, role, {_CROSS_SQL} AS city_role FROM ({_BOTH_ROWS_SQL})),
p AS (SELECT city_role, city IS NULL AS cn, city, role IS NULL AS rn, role, count(*) AS n
      FROM b GROUP BY ALL)
SELECT city_role, count(*) AS n_pairs, sum(n)::BIGINT AS n_rows FROM p GROUP BY city_role HAVING count(*) >= 2
"""

LABEL_COLUMNS = ["country", "state", "city", "role"]
LABEL_CROSSED = {"country_role": ["country", "role"]}


def _vocab(ws: Workspace) -> DataFrame:
    """The label vocabulary, written once per workspace: every code join reads it."""
    cols = ["country", "state", "city", "role"]
    return ws.once(
        "label_vocabulary",
        lambda: encoders.label_vocabulary(
            [ws.train_keys.select(*cols), ws.request_keys.select(*cols)], LABEL_COLUMNS, LABEL_CROSSED
        ),
    )


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer code of each category value: its rank in the sorted train-and-request vocabulary."""
    return _vocab(Workspace(spark, data_dir))


_VOCAB_LONG_SQL = f"""
SELECT 'country' AS column_name, coalesce(country, 'nan') AS value FROM ({_BOTH_ROWS_SQL})
UNION SELECT 'state', coalesce(state, 'nan') FROM ({_BOTH_ROWS_SQL})
UNION SELECT 'city', coalesce(city, 'nan') FROM ({_BOTH_ROWS_SQL})
UNION SELECT 'role', coalesce(role, 'nan') FROM ({_BOTH_ROWS_SQL})
UNION SELECT 'country_role', coalesce(country, 'nan') || '_' || coalesce(role, 'nan') FROM ({_BOTH_ROWS_SQL})
"""

LABEL_VOCABULARY_SQL = f"""
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1) AS code
FROM ({_VOCAB_LONG_SQL})
"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of country, state, city, role and country_role for every train and request row."""
    ws = Workspace(spark, data_dir)
    rows = ws.both_rows(["country", "state", "city", "role"])
    enc = encoders.label_encode(rows, _vocab(ws), LABEL_COLUMNS, LABEL_CROSSED)
    return enc.select("split", "row_id", "country_le", "state_le", "city_le", "role_le", "country_role_le")


LABEL_ENCODE_SQL = f"""
WITH v AS ({LABEL_VOCABULARY_SQL}), b AS ({_BOTH_ROWS_SQL})
SELECT split, row_id,
  (SELECT code FROM v WHERE column_name = 'country' AND value = coalesce(b.country, 'nan')) AS country_le,
  (SELECT code FROM v WHERE column_name = 'state' AND value = coalesce(b.state, 'nan')) AS state_le,
  (SELECT code FROM v WHERE column_name = 'city' AND value = coalesce(b.city, 'nan')) AS city_le,
  (SELECT code FROM v WHERE column_name = 'role' AND value = coalesce(b.role, 'nan')) AS role_le,
  (SELECT code FROM v WHERE column_name = 'country_role'
     AND value = coalesce(b.country, 'nan') || '_' || coalesce(b.role, 'nan')) AS country_role_le
FROM b
"""


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category column: scoring requests, NULL values, and values never seen in train rows."""
    ws = Workspace(spark, data_dir)
    out = None
    for c in CATEGORIES:
        seen = ws.train_keys.where(F.col(c).isNotNull()).select(F.col(c).alias("_v")).distinct().withColumn("_seen", F.lit(True))
        r = ws.requests.select(F.col(c).alias("_x"))
        joined = r.join(seen, r["_x"] == seen["_v"], "left")
        part = joined.agg(
            F.count(F.lit(1)).cast("bigint").alias("n_requests"),
            F.count_if(F.col("_x").isNull()).cast("bigint").alias("n_null"),
            F.count_if(F.col("_x").isNotNull() & F.col("_seen").isNull()).cast("bigint").alias("n_unseen"),
        ).select(F.lit(c).alias("column_name"), "n_requests", "n_null", "n_unseen")
        out = part if out is None else out.unionByName(part)
    return out


UNSEEN_CATEGORIES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_requests, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
    count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM ({TRAIN_ROWS_SQL}) WHERE {c} IS NOT NULL)) AS n_unseen
    FROM score_requests"""
    for c in CATEGORIES
)


def role_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log salary and rows per role over train rows, plus an overall row with role NULL."""
    ws = Workspace(spark, data_dir)
    t = ws.train_keys
    per_role = t.where(F.col("role").isNotNull()).groupBy("role").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.avg("log_salary").alias("mean_log_salary")
    )
    overall = t.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.avg("log_salary").alias("mean_log_salary")
    ).select(F.lit(None).cast("string").alias("role"), "n_rows", "mean_log_salary")
    return per_role.unionByName(overall)


ROLE_SALARY_STATS_SQL = f"""
SELECT role, count(*) AS n_rows, avg(log_salary) AS mean_log_salary FROM ({TRAIN_ROWS_SQL}) WHERE role IS NOT NULL GROUP BY role
UNION ALL SELECT NULL, count(*), avg(log_salary) FROM ({TRAIN_ROWS_SQL})
"""


def hash_group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train city's fold by a portable hash of its name, with its train row count."""
    ws = Workspace(spark, data_dir)
    return folds.hash_group_folds(ws.train_keys, "city", K_FOLDS, SEED)


HASH_GROUP_FOLDS_SQL = f"""
SELECT city, CAST({_h_sql("'42:' || city")} % 5 AS INTEGER) AS fold, count(*) AS n_rows
FROM ({TRAIN_ROWS_SQL}) GROUP BY city
"""


def train_with_folds(ws: Workspace, indicators: bool = False) -> DataFrame:
    """Train rows with ``city_fold`` (groups = cities) and ``country_fold`` (groups = countries).

    Several encodings and reports read these rows, so they are written once per workspace.
    The rows hold the indicator columns only if ``indicators`` asks for them.
    """

    def build() -> DataFrame:
        t = ws.train_rows if indicators else ws.train_keys
        city = folds.balanced_group_folds(t, "city", K_FOLDS, SEED)
        country = folds.balanced_group_folds(t, "country", K_FOLDS, SEED)
        t = folds.attach_group_fold(t, city.select("city", "fold"), "city", "city_fold")
        return folds.attach_group_fold(t, country.select("country", "fold"), "country", "country_fold")

    return ws.once("train_folds_wide" if indicators else "train_folds", build)


def noise_key() -> Column:
    """A text for each train row: the observation's id, with a number on its further copies."""
    return F.concat(F.col("obs_id").cast("string"), F.when(F.col("copy") > 1, F.concat(F.lit(":"), F.col("copy"))).otherwise(""))


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced grouped folds of the train rows, by city and by country."""
    ws = Workspace(spark, data_dir)
    t = train_with_folds(ws)
    by_city = t.select(F.lit("city").alias("grouping"), "obs_id", F.col("city").alias("group_value"), F.col("city_fold").alias("fold"))
    by_country = t.select(F.lit("country").alias("grouping"), "obs_id", F.col("country").alias("group_value"), F.col("country_fold").alias("fold"))
    return by_city.unionByName(by_country).distinct()


def fold_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and group counts of the five grouped folds, largest first, per grouping."""
    ws = Workspace(spark, data_dir)
    out = None
    for grouping in ("city", "country"):
        f = folds.balanced_group_folds(ws.train_keys, grouping, K_FOLDS, SEED)
        per_fold = f.groupBy("fold").agg(
            F.sum("n_rows").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_groups")
        )
        ranked = per_fold.withColumn(
            "size_rank", F.row_number().over(Window.orderBy(F.desc("n_rows"), F.desc("n_groups"), "fold")).cast("int")
        )
        part = ranked.select(F.lit(grouping).alias("grouping"), "size_rank", "n_rows", "n_groups")
        out = part if out is None else out.unionByName(part)
    return out


def oof_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold mean log salary of role, country (city folds) and city (country folds), with noise."""
    return _oof(Workspace(spark, data_dir), NOISE_SIGMA).select(
        "obs_id", "city_fold", "country_fold", "role_te", "country_te", "city_te"
    )


def oof_target_encode_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold mean log salary of role, country and city without noise; one row per obs_id."""
    return (
        _oof(Workspace(spark, data_dir), 0.0)
        .select("obs_id", "city_fold", "country_fold", "role_te", "country_te", "city_te")
        .dropDuplicates(["obs_id"])
    )


def _oof(ws: Workspace, sigma: float) -> DataFrame:
    base = train_with_folds(ws)
    fallback = encoders.global_mean(ws.train_keys, "log_salary")
    t = base
    for col, fold_col in (("role", "city_fold"), ("country", "city_fold"), ("city", "country_fold")):
        t = encoders.oof_target_encode(t, col, fold_col, "log_salary", fallback, sigma, noise_key(), SEED, stats_rows=base)
    return t


def target_encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role, country and city of each scoring request encoded by full-train mean log salary."""
    ws = Workspace(spark, data_dir)
    fallback = encoders.global_mean(ws.train_keys, "log_salary")
    r = ws.requests.select("request_id", "role", "country", "city")
    for c in ("role", "country", "city"):
        r = encoders.target_encode(r, ws.train_keys, c, "log_salary", fallback)
    return r.select("request_id", "role_te", "country_te", "city_te")


TARGET_ENCODE_REQUESTS_SQL = f"""
WITH t AS ({TRAIN_ROWS_SQL}), g AS (SELECT avg(log_salary) AS m FROM t),
r AS (SELECT role, avg(log_salary) AS m FROM t WHERE role IS NOT NULL GROUP BY role),
c AS (SELECT country, avg(log_salary) AS m FROM t WHERE country IS NOT NULL GROUP BY country),
y AS (SELECT city, avg(log_salary) AS m FROM t WHERE city IS NOT NULL GROUP BY city)
SELECT q.request_id, coalesce(r.m, g.m) AS role_te, coalesce(c.m, g.m) AS country_te, coalesce(y.m, g.m) AS city_te
FROM score_requests q LEFT JOIN r ON q.role = r.role LEFT JOIN c ON q.country = c.country
LEFT JOIN y ON q.city = y.city CROSS JOIN g
"""


def ordered_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role and city of each observation encoded by the smoothed mean of earlier rows' log salary."""
    ws = Workspace(spark, data_dir)
    obs = ws.clean_obs.select("obs_id", "role", "city", "log_salary")
    prior = encoders.global_mean(obs, "log_salary")
    for c in ("role", "city"):
        obs = encoders.ordered_target_stats(obs, c, "log_salary", "obs_id", prior, SEED)
    return obs.select("obs_id", "role_ots", "city_ots")


ORDERED_TARGET_STATS_SQL = f"""
WITH o AS (SELECT obs_id, role, city, log_salary, {_h_sql("'42:' || CAST(obs_id AS VARCHAR)")} AS h FROM ({USABLE_OBS_SQL})),
p AS (SELECT avg(log_salary) AS p FROM o)
SELECT obs_id,
  (coalesce(sum(log_salary) OVER (PARTITION BY role ORDER BY h, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + p.p)
    / (count(*) OVER (PARTITION BY role ORDER BY h, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1) AS role_ots,
  (coalesce(sum(log_salary) OVER (PARTITION BY city ORDER BY h, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + p.p)
    / (count(*) OVER (PARTITION BY city ORDER BY h, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1) AS city_ots
FROM o CROSS JOIN p
"""


def cross_fit_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-fit a per-role mean predictor on city folds: out-of-fold train predictions and
    fold-averaged request predictions."""
    ws = Workspace(spark, data_dir)
    t = train_with_folds(ws)
    return cross_fit_category_mean(t, ws.request_keys, "role", "city_fold", "log_salary", "obs_id", "request_id", K_FOLDS)
