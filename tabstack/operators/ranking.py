"""Distributed ranking without a single-partition window.

A window with no PARTITION BY moves every row into one task. Instead, rows are
range-partitioned on the sort key and sorted within each partition; the position inside a
partition comes from ``monotonically_increasing_id`` (partition index in the upper bits,
record number in the lower 33), and each partition's offset is the running total of the
partition sizes, a table with one row per partition. Range partitions hold contiguous key
ranges in partition order (also after adaptive coalescing), so offset + local position is
the global rank. The sort key must be a total order (ties broken by a unique id) for the
result to be deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstack.sources.sinks import cut_lineage

_LOCAL_BITS = 33


def global_rank(df: DataFrame, order_cols: Sequence[str | Column], rank_col: str = "rank", n_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the zero-based position of each row in the order of ``order_cols``."""
    spark = df.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    indexed = parts.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _LOCAL_BITS)
    )
    indexed = cut_lineage(indexed)
    sizes = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the offsets table is bounded by the partition count.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    ranked = indexed.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(rank_col, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")


def rank_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column], rank_col: str = "rank") -> DataFrame:
    """Zero-based rank inside each group, computed as a global rank minus the group's start.

    Skew-safe: a group holding most rows is spread over many range partitions.
    """
    ranked = global_rank(df, [*group_cols, *order_cols], "_grank")
    starts = ranked.groupBy(*[F.col(g).alias(f"_gs{i}") for i, g in enumerate(group_cols)]).agg(
        F.min("_grank").alias("_gstart")
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_gs{i}")) for i, g in enumerate(group_cols)]
    joined = ranked.join(starts, cond)
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_grank") - F.col("_gstart")).alias(rank_col),
    )
