"""Aggregates: exact and approximate medians, value counts, profiles, RMSE.

Exact medians are computed from a value histogram: rows are first counted per
(group, value) with map-side partial aggregation, so a hot group holding a third of all
rows is reduced to its distinct values before any shuffle. Counts by value range then tell
which range holds the middle position(s), and only the values of that range are sorted, so
no task sorts a whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Value ranges for each doubling of a value, by which the histogram of a group is split.
RANGES_PER_DOUBLING = 1024


def value_range(value: Column) -> Column:
    """A whole number that never falls as ``value`` grows; NaN counts as the largest value."""
    doublings = F.signum(value) * F.log2(1 + F.abs(value))
    return F.floor(F.nanvl(doublings, F.lit(float("inf"))) * RANGES_PER_DOUBLING)


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
    n_col: str = "n",
    median_col: str = "median",
) -> DataFrame:
    """Exact median of ``value_col`` per group of ``keys``, NULL values skipped.

    With an even count the median is the mean of the two middle values. ``weight_col``
    gives each row an integer multiplicity (a pre-aggregated count). Groups with no
    non-NULL value do not appear; callers left-join onto their own key list.
    Returns ``keys``, ``n_col`` (values counted) and ``median_col``.
    """
    w = F.col(weight_col) if weight_col else F.lit(1).cast("bigint")
    hist = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(w).alias("_w"))
        .withColumn("_range", value_range(F.col(value_col)))
    )
    by_group = Window.partitionBy(*keys)
    upto = by_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.floor(F.col("_n") / 2)
    middle = (
        hist.groupBy(*keys, "_range")
        .agg(F.sum("_w").alias("_rows"))
        .select("*", F.sum("_rows").over(upto).alias("_upto"), F.sum("_rows").over(by_group).alias("_n"))
        .where((F.col("_upto") > lo) & (F.col("_upto") - F.col("_rows") <= hi))
        .select(*[F.col(k).alias(f"_m_{k}") for k in [*keys, "_range"]], (F.col("_upto") - F.col("_rows")).alias("_before"), "_n")
    )
    near = hist.join(middle, [F.col(k).eqNullSafe(F.col(f"_m_{k}")) for k in [*keys, "_range"]])
    running = Window.partitionBy(*keys, "_range").orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = near.withColumn("_cum", F.col("_before") + F.sum("_w").over(running))
    return (
        near.where((F.col("_cum") > lo) & (F.col("_cum") - F.col("_w") <= hi))
        .groupBy(*keys)
        .agg(F.max("_n").alias(n_col), F.avg(value_col).alias(median_col))
    )


def unpivot_columns(df: DataFrame, ids: Sequence[str], cols: Sequence[str], index_name: str, value_name: str, index_values: Sequence[int] | None = None) -> DataFrame:
    """Long form of ``cols``: one output row per input row and column, tagged by position.

    ``index_values`` are the tags (default 1..len(cols)); the expansion happens inside the
    scan's stage, so a following aggregation combines map-side before shuffling.
    """
    tags = list(index_values) if index_values is not None else list(range(1, len(cols) + 1))
    pairs = F.array(*[F.struct(F.lit(t).alias(index_name), F.col(c).alias(value_name)) for t, c in zip(tags, cols)])
    return df.select(*ids, F.inline(pairs))


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and NULL count per column of each table (NaN counts as NULL in doubles).

    One aggregation pass per table; the per-column counts are then unpivoted.
    """
    out = None
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, field in enumerate(df.schema.fields):
            c = F.col(field.name)
            missing = c.isNull()
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                missing = missing | F.isnan(c)
            aggs.append(F.count_if(missing).alias(f"_n{i}"))
        row = df.agg(*aggs)
        long = row.select(
            F.lit(name).alias("table_name"),
            F.col("_rows").alias("n_rows"),
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("n_null"))
                        for i, f in enumerate(df.schema.fields)
                    ]
                )
            ),
        ).select("table_name", "column_name", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"))
        out = long if out is None else out.unionByName(long)
    return out


def rmse(label: str | Column, pred: str | Column) -> Column:
    """Root mean squared error aggregate."""
    lab = F.col(label) if isinstance(label, str) else label
    p = F.col(pred) if isinstance(pred, str) else pred
    return F.sqrt(F.avg(F.pow(lab - p, 2)))


def rmspe(label: str | Column, pred: str | Column) -> Column:
    """Root mean squared percentage error aggregate; rows with a zero label are skipped."""
    lab = F.col(label) if isinstance(label, str) else label
    p = F.col(pred) if isinstance(pred, str) else pred
    return F.sqrt(F.avg(F.pow(F.try_divide(lab - p, lab), 2)))
