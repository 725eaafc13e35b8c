"""Keyed upsert of a dimension table: merge revised rows so each key keeps one current row.

Without a table format that supports MERGE, the merge is a union of the current table and
the revisions followed by "latest row per key": a window partitioned by the key, whose
groups hold one current row plus that key's revisions, so no group grows with the table.
Keys compare with NULL equal to NULL (and empty text already turned into NULL upstream).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert_by_key(
    current: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_col: str | None = None,
) -> DataFrame:
    """Rows of ``current`` whose key has no update, plus the newest update of every key.

    ``version_col`` orders updates of one key (the largest wins); without it, or on equal
    versions, an update beats the current row and ties among updates are broken by the
    row's content hash, so the result never depends on partitioning.
    """
    cols = [c for c in current.columns if c != version_col]
    version = F.col(version_col) if version_col else F.lit(0)
    tagged = current.select(*cols, version.alias("_ver"), F.lit(0).alias("_src")).unionByName(
        updates.select(*cols, version.alias("_ver"), F.lit(1).alias("_src"))
    )
    tagged = tagged.withColumn("_h", F.xxhash64(*cols))
    key_struct = [F.col(k).isNull() for k in keys] + [F.col(k) for k in keys]
    latest = Window.partitionBy(*key_struct).orderBy(F.col("_ver").desc(), F.col("_src").desc(), F.col("_h").desc())
    return tagged.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).select(*cols)
