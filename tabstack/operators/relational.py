"""The enrichment join of fact rows with the cost dimension.

The enrichment join leaves the choice of algorithm to Catalyst and AQE: the cost dimension
is broadcast only when its measured size is under the session's broadcast threshold, and a
sort-merge join otherwise. Adaptive skew handling splits the hot city's partition on the
fact (outer) side, so a city holding a third of all observations does not serialize the
join. Null-safe equality keeps a hash-join strategy: Spark rewrites ``<=>`` keys into
(coalesce, is-null) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstack.functions.scalars import blank_to_null
from tabstack.sources.tables import INDICATOR_COLUMNS, PLACE_KEYS


def enrich_left(
    facts: DataFrame,
    dim: DataFrame,
    medians: Sequence[float | None],
    keys: Sequence[str] = PLACE_KEYS,
    value_cols: Sequence[str] = INDICATOR_COLUMNS,
) -> DataFrame:
    """Left-join the cleaned dimension onto fact rows by place key.

    Keys compare byte for byte, with NULL and empty text both missing and missing equal
    to missing. A fact row matching k dimension rows gives k rows; an unmatched row gives
    one row with ``matched`` false and each value column set to its median.
    Output: the fact columns, ``matched``, then the value columns.
    """
    d = dim.select(
        *[blank_to_null(k).alias(f"_dk_{k}") for k in keys],
        *[F.col(c) for c in value_cols],
        F.lit(True).alias("_matched"),
    )
    f = facts.select("*", *[blank_to_null(k).alias(f"_fk_{k}") for k in keys])
    cond = [F.col(f"_fk_{k}").eqNullSafe(F.col(f"_dk_{k}")) for k in keys]
    joined = f.join(d, cond, "left")
    fills = [
        F.coalesce(F.col(c), F.lit(m).cast("double")).alias(c) if m is not None else F.col(c)
        for c, m in zip(value_cols, medians)
    ]
    return joined.select(
        *[F.col(c) for c in facts.columns],
        F.coalesce(F.col("_matched"), F.lit(False)).alias("matched"),
        *fills,
    )
