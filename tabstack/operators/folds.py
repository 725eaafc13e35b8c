"""Fold assignment: grouped folds (hash or balanced) and seeded row-level folds.

Balanced grouped folds reproduce the greedy rule "take groups by descending size, put each
into the fold with the fewest rows so far". The greedy step is sequential, but it only
needs the histogram of group sizes (at most sqrt(2n) distinct sizes), which is collected.
The driver turns it into a plan, "fold f takes m groups of size s", handing equal-sized
groups out in batches; Spark then ranks the groups within each size class by a portable
hash and maps each rank to its fold through the (small) plan table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstack.functions.hashing import seeded_hash
from tabstack.operators.ranking import global_rank, rank_within


def hash_group_folds(rows: DataFrame, group: str, k: int = 5, seed: int = 42) -> DataFrame:
    """One row per distinct group: fold = h('<seed>:' || group) mod k, and its row count."""
    return (
        rows.groupBy(group)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .select(group, (seeded_hash(seed, group) % k).cast("int").alias("fold"), "n_rows")
    )


def greedy_fold_plan(size_histogram: Sequence[tuple[int, int]], k: int) -> list[tuple[int, int, int]]:
    """Plan the greedy assignment from a histogram of group sizes.

    ``size_histogram`` holds (size, number of groups of that size). Groups are taken by
    descending size and each goes to the fold with the fewest rows (lowest index on a
    tie). Returns (size, fold, n_groups) segments in hand-out order; runs of groups that
    the greedy rule gives to one fold, or deals round-robin, are planned in one step.
    """
    loads = [0] * k
    plan: list[tuple[int, int, int]] = []
    for s, m in sorted(size_histogram, key=lambda t: -t[0]):
        remaining = m
        while remaining > 0:
            order = sorted(range(k), key=lambda f: (loads[f], f))
            if k > 1 and max(loads) - min(loads) < s and remaining >= k:
                # Every fold is within one group of the lightest: the next k groups go one
                # to each fold in this order, after which the order repeats.
                rounds = remaining // k
                for f in order:
                    plan.append((s, f, rounds))
                    loads[f] += rounds * s
                remaining -= rounds * k
                continue
            f0 = order[0]
            if k == 1:
                t = remaining
            else:
                f1 = order[1]
                gap = loads[f1] - loads[f0]
                if gap <= 0:
                    t = 1
                else:
                    t = -(-gap // s) + (1 if gap % s == 0 and f0 < f1 else 0)
            t = min(t, remaining)
            plan.append((s, f0, t))
            loads[f0] += t * s
            remaining -= t
    return plan


def balanced_group_folds(rows: DataFrame, group: str, k: int = 5, seed: int = 42) -> DataFrame:
    """One row per distinct group (NULL is one group) with its fold and row count.

    Fold sizes equal the greedy rule's; among groups of equal size, the portable hash of
    the group text decides which lands where.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"))
    hist = sizes.groupBy("n_rows").agg(F.count(F.lit(1)).alias("n_groups")).collect()
    n_groups = sum(r["n_groups"] for r in hist)
    if n_groups < k:
        raise ValueError(f"cannot split {n_groups} groups of '{group}' into {k} folds")
    plan = greedy_fold_plan([(r["n_rows"], r["n_groups"]) for r in hist], k)
    # Turn the plan into rank ranges per size class: [start, end) -> fold.
    segments, cursor = [], {}
    for s, f, t in plan:
        start = cursor.get(s, 0)
        segments.append((int(s), start, start + t, f))
        cursor[s] = start + t
    spark = rows.sparkSession
    seg_df = spark.createDataFrame(segments, "size long, start long, end long, fold int")
    tie_key = F.coalesce(seeded_hash(seed, group), F.lit(-1))
    ranked = rank_within(
        sizes.withColumn("_h", tie_key), ["n_rows"], ["_h", group], rank_col="_r"
    )
    assigned = ranked.join(
        seg_df,
        (ranked["n_rows"] == seg_df["size"]) & (ranked["_r"] >= seg_df["start"]) & (ranked["_r"] < seg_df["end"]),
    )
    return assigned.select(group, "fold", F.col("n_rows").cast("bigint"))


def attach_group_fold(rows: DataFrame, folds: DataFrame, group: str, fold_name: str = "fold") -> DataFrame:
    """Join each row to its group's fold (NULL group matches the NULL group)."""
    f = folds.select(F.col(group).alias("_g"), F.col("fold").alias(fold_name))
    joined = rows.join(f, rows[group].eqNullSafe(f["_g"]), "inner")
    return joined.drop("_g")


def shuffled_kfold(rows: DataFrame, id_col: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Seeded row-level folds: order by (h('<seed>:' || id), id), fold = position mod k."""
    keyed = rows.select(id_col).withColumn("_h", seeded_hash(seed, id_col))
    ranked = global_rank(keyed, ["_h", id_col], "_r")
    return ranked.select(id_col, (F.col("_r") % k).cast("int").alias("fold"))
