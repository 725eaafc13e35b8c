"""Table sinks and lineage cuts.

Jobs that reuse an intermediate table write it as parquet into the shared folder the cluster
names in ``spark.checkpoint.dir``. Each write goes to a fresh sub-folder (never overwriting),
so a job never deletes output it did not create in the same run. A local session without that
setting gets a temporary folder; a cluster without it is an error, since its executors would
not see each other's files.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tabstack-checkpoints-"))
    return context.getCheckpointDir()


def fresh_table_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for table ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/tabstack-tables/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as parquet to a folder that must not exist yet."""
    df.write.mode("errorifexists").parquet(path)


def remove_table(spark: SparkSession, path: str) -> None:
    """Delete a table that this run wrote to a path from ``fresh_table_path`` and needs no more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and return the table read back.

    This both persists the job's output and cuts the lineage, so later stages re-read the
    written files instead of recomputing the plan (and survive executor loss).
    """
    spark = df.sparkSession
    path = fresh_table_path(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


def finished_table(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that an earlier run finished under ``folder``, or else that of ``build``.

    A table is written to a folder of its own attempt, and a marker that names this folder is
    written last. So a run that was stopped leaves nothing that looks finished.
    """
    try:
        attempt = spark.read.parquet(f"{folder}/finished").first()["attempt"]
    except AnalysisException:  # nothing was finished there
        attempt = f"{folder}/{uuid.uuid4().hex}"
        write_table(build(), attempt)
        spark.createDataFrame([(attempt,)], "attempt string").write.mode("append").parquet(f"{folder}/finished")
    return spark.read.parquet(attempt)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared folder.

    Used for iterative plans (boosting rounds, ranks) whose lineage would otherwise grow.
    ``localCheckpoint`` is never used: it does not survive the loss of an executor.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
