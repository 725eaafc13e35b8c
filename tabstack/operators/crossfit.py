"""Cross-fitting: fit one model per fold on the other folds, predict held-out and new rows.

``cross_fit_category_mean`` is the closed-form learner (mean target per category). It needs
no loop over folds: per-(category, fold) sums minus the category totals give every fold
model at once, and the k models' predictions for new rows are averaged per category in a
table of (categories x k) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cross_fit_category_mean(
    train: DataFrame,
    new_rows: DataFrame,
    col: str,
    fold_col: str,
    target: str,
    train_id: str,
    new_id: str,
    k: int = 5,
) -> DataFrame:
    """Out-of-fold predictions of a per-category mean model, and fold-averaged predictions.

    The model of fold f predicts the mean target over other folds' rows with the same
    category, or, for a NULL or unseen category, the mean over all other folds' rows.
    Output: split ('train' / 'request'), row_id, fold (NULL for new rows), prediction.
    """
    per_fold = train.groupBy(F.col(fold_col).alias("_f")).agg(
        F.sum(target).alias("_fs"), F.count(F.lit(1)).alias("_fn")
    )
    all_w = Window.partitionBy()
    # k rows: the fallback mean of each fold's model.
    fold_means = per_fold.select(
        "_f",
        F.try_divide(F.sum("_fs").over(all_w) - F.col("_fs"), (F.sum("_fn").over(all_w) - F.col("_fn")).cast("double")).alias("_fallback"),
    )
    cat_fold = (
        train.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("_v"), F.col(fold_col).alias("_f"))
        .agg(F.sum(target).alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    by_value = Window.partitionBy("_v")
    cat_tot = cat_fold.select(
        "_v", "_f", "_s", "_n", F.sum("_s").over(by_value).alias("_tot_s"), F.sum("_n").over(by_value).alias("_tot_n")
    )
    # Every category with every fold model (categories x k rows).
    grid = (
        cat_tot.select("_v", "_tot_s", "_tot_n").distinct()
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_f"))
        .join(cat_tot.select("_v", "_f", "_s", "_n"), ["_v", "_f"], "left")
        .join(F.broadcast(fold_means), "_f")
    )
    grid = grid.select(
        "_v", "_f",
        F.coalesce(
            F.try_divide(
                F.col("_tot_s") - F.coalesce(F.col("_s"), F.lit(0.0)),
                (F.col("_tot_n") - F.coalesce(F.col("_n"), F.lit(0))).cast("double"),
            ),
            F.col("_fallback"),
        ).alias("_pred"),
    )
    oof = train.join(grid, (train[col] == grid["_v"]) & (train[fold_col] == grid["_f"]), "left").join(
        F.broadcast(fold_means.withColumnRenamed("_f", "_ff")), train[fold_col] == F.col("_ff")
    )
    train_out = oof.select(
        F.lit("train").alias("split"),
        F.col(train_id).alias("row_id"),
        F.col(fold_col).cast("int").alias("fold"),
        F.coalesce(F.col("_pred"), F.col("_fallback")).alias("prediction"),
    )
    per_cat = grid.groupBy("_v").agg(F.avg("_pred").alias("_avg"))
    # An unseen category gets each fold model's fallback; their mean is one number.
    unseen = fold_means.agg(F.avg("_fallback")).first()[0]
    scored = new_rows.join(per_cat, new_rows[col] == per_cat["_v"], "left")
    new_out = scored.select(
        F.lit("request").alias("split"),
        F.col(new_id).alias("row_id"),
        F.lit(None).cast("int").alias("fold"),
        F.coalesce(F.col("_avg"), F.lit(unseen)).alias("prediction"),
    )
    return train_out.unionByName(new_out)
