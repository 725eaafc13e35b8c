"""Category encoders: frequencies, label codes, out-of-fold and ordered target statistics.

All fitted tables (counts, means, vocabularies) stay DataFrames and reach rows through
joins; only scalars such as the global mean are collected. Out-of-fold means use one
aggregation per (category, fold) and subtract each fold's part from the category totals,
instead of one group-by per fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstack.functions.hashing import gaussian_noise, seeded_hash
from tabstack.functions.scalars import category_string, cross_columns
from tabstack.operators.ranking import global_rank


def frequency_encode(rows: DataFrame, train: DataFrame | None, cols: Sequence[str], suffix: str = "_freq", counts_table: DataFrame | None = None) -> DataFrame:
    """Add ``<col>_freq``: rows of ``train`` with the same value byte for byte, else 0.

    ``counts_table`` (column_name, value, n_rows), such as a stream keeps current, is read
    instead of ``train`` where it is given.

    One small count table per column is joined on; Catalyst broadcasts those under the
    size threshold and adaptive skew handling splits a hot value otherwise.
    """
    out = rows
    for c in cols:
        if counts_table is None:
            counts = train.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        else:
            counts = counts_table.where(F.col("column_name") == c).select(F.col("value").alias("_v"), F.col("n_rows").alias("_n"))
        out = out.join(counts, out[c] == counts["_v"], "left").select(
            *[out[x] for x in out.columns], F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(f"{c}{suffix}")
        )
    return out


def cross_frequency_encode(rows: DataFrame, train: DataFrame, cols: Sequence[str], name: str, sep: str = "_") -> DataFrame:
    """Add the crossed key ``name`` and ``<name>_freq``, its count among ``train`` rows."""
    r = rows.withColumn(name, cross_columns(cols, sep))
    t = train.withColumn(name, cross_columns(cols, sep))
    return frequency_encode(r, t, [name])


def label_vocabulary(frames: Sequence[DataFrame], cols: Sequence[str], crossed: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Codes of each column's values: zero-based rank in the code-point-sorted vocabulary.

    The vocabulary is the set of distinct strings over all ``frames`` (missing written
    'nan'). Binary string order in Spark is UTF-8 byte order, which is code-point order.
    Output: column_name, value, code.
    """
    crossed = crossed or {}
    exprs = [F.struct(F.lit(c).alias("column_name"), category_string(c).alias("value")) for c in cols]
    exprs += [F.struct(F.lit(n).alias("column_name"), cross_columns(parts).alias("value")) for n, parts in crossed.items()]
    long = None
    for df in frames:
        part = df.select(F.inline(F.array(*exprs)))
        long = part if long is None else long.unionByName(part)
    distinct = long.distinct()
    ranked = global_rank(distinct, ["column_name", "value"], "_r")
    starts = ranked.groupBy("column_name").agg(F.min("_r").alias("_start"))
    return ranked.join(F.broadcast(starts), "column_name").select(
        "column_name", "value", (F.col("_r") - F.col("_start")).cast("bigint").alias("code")
    )


def label_encode(rows: DataFrame, vocab: DataFrame, cols: Sequence[str], crossed: dict[str, Sequence[str]] | None = None, suffix: str = "_le") -> DataFrame:
    """Add ``<col>_le`` codes from ``vocab`` for plain and crossed columns."""
    crossed = crossed or {}
    out = rows
    targets = [(c, category_string(c)) for c in cols] + [(n, cross_columns(p)) for n, p in crossed.items()]
    for name, expr in targets:
        v = vocab.where(F.col("column_name") == name).select(F.col("value").alias("_v"), F.col("code").alias(f"{name}{suffix}"))
        keyed = out.withColumn("_key", expr)
        out = keyed.join(v, keyed["_key"] == v["_v"], "left").drop("_key", "_v")
    return out


def category_means(train: DataFrame, col: str, target: str) -> DataFrame:
    """Mean target and row count per non-NULL category (byte for byte)."""
    return train.where(F.col(col).isNotNull()).groupBy(col).agg(
        F.avg(target).alias("mean"), F.count(F.lit(1)).alias("n_rows")
    )


def global_mean(train: DataFrame, target: str) -> float:
    """Mean target over all train rows: the fallback of every target encoding."""
    return train.agg(F.avg(target)).first()[0]


def target_encode(rows: DataFrame, train: DataFrame, col: str, target: str, fallback: float, name: str | None = None) -> DataFrame:
    """Add ``<col>_te``: the full-train mean target of the row's value, else ``fallback``."""
    out_name = name or f"{col}_te"
    means = category_means(train, col, target).select(F.col(col).alias("_v"), F.col("mean").alias("_m"))
    joined = rows.join(means, rows[col] == means["_v"], "left")
    return joined.select(*[rows[c] for c in rows.columns], F.coalesce(F.col("_m"), F.lit(fallback)).alias(out_name))


def oof_target_encode(
    train: DataFrame,
    col: str,
    fold_col: str,
    target: str,
    fallback: float,
    noise_sigma: float = 0.0,
    noise_key: str | Column | None = None,
    seed: int = 42,
    name: str | None = None,
    stats_rows: DataFrame | None = None,
) -> DataFrame:
    """Add ``<col>_te``: the mean target of the row's value over the *other* folds' rows.

    Rows with a NULL value, or whose value occurs in no other fold, get ``fallback``
    exactly. With ``noise_sigma`` > 0, the out-of-fold mean gets repeatable Normal noise
    keyed by ``noise_key`` and salted by the column name; fallback rows get none.
    The window over a category's fold rows sees at most k rows per category.
    ``stats_rows`` (default ``train``) are the rows the sums come from; chained encodings
    pass their common base table so each aggregation reads it instead of the earlier joins.
    """
    out_name = name or f"{col}_te"
    source = train if stats_rows is None else stats_rows
    per_fold = (
        source.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("_v"), F.col(fold_col).alias("_f"))
        .agg(F.sum(target).alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    by_value = Window.partitionBy("_v")
    per_fold = per_fold.select(
        "_v", "_f",
        F.try_divide(F.sum("_s").over(by_value) - F.col("_s"), (F.sum("_n").over(by_value) - F.col("_n")).cast("double")).alias("_oof"),
    )
    joined = train.join(per_fold, (train[col] == per_fold["_v"]) & (train[fold_col] == per_fold["_f"]), "left")
    enc: Column = F.col("_oof")
    if noise_sigma > 0:
        enc = enc + gaussian_noise(noise_key, sigma=noise_sigma, seed=seed, salt=col)
    return joined.select(*[train[c] for c in train.columns], F.coalesce(enc, F.lit(fallback)).alias(out_name))


def ordered_target_stats(
    rows: DataFrame,
    col: str,
    target: str,
    id_col: str,
    prior: float,
    seed: int = 42,
    name: str | None = None,
    bucket_bits: int = 12,
    skip_copies: bool = False,
) -> DataFrame:
    """Add ``<col>_ots``: (sum of earlier targets of the value + prior) / (earlier rows + 1).

    "Earlier" is the order of (h('<seed>:' || id), id); NULL is a value of its own.
    To keep a hot value from landing in one task, each value's rows are split into
    2^bucket_bits hash-range buckets: the running sum runs within (value, bucket), and the
    totals of earlier buckets come from a small per-(value, bucket) table.
    With ``skip_copies``, rows that share an id do not count as earlier than each other.
    """
    out_name = name or f"{col}_ots"
    shift = 32 - bucket_bits
    keyed = rows.select(
        "*",
        F.col(col).isNull().alias("_isnull"),
        F.coalesce(F.col(col).cast("string"), F.lit("")).alias("_val"),
        seeded_hash(seed, id_col).alias("_h"),
    ).withColumn("_b", F.shiftright(F.col("_h"), shift))
    within = Window.partitionBy("_isnull", "_val", "_b").orderBy("_h", id_col).rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_s_in", F.coalesce(F.sum(target).over(within), F.lit(0.0))).withColumn(
        "_n_in", F.count(F.lit(1)).over(within)
    )
    if skip_copies:
        first = F.min(F.struct("_n_in", "_s_in")).over(Window.partitionBy("_isnull", "_val", "_b", id_col))
        keyed = keyed.withColumn("_first", first).withColumns({c: F.col("_first")[c] for c in ("_n_in", "_s_in")}).drop("_first")
    buckets = keyed.groupBy("_isnull", "_val", "_b").agg(F.sum(target).alias("_bs"), F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy("_isnull", "_val").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        "_isnull", "_val", "_b",
        F.coalesce(F.sum("_bs").over(before), F.lit(0.0)).alias("_s_prev"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_n_prev"),
    )
    joined = keyed.join(buckets, ["_isnull", "_val", "_b"])
    enc = (F.col("_s_prev") + F.col("_s_in") + F.lit(prior)) / (F.col("_n_prev") + F.col("_n_in") + F.lit(1))
    return joined.select(*[F.col(c) for c in rows.columns], enc.alias(out_name))
