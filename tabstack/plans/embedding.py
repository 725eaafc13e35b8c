"""Jobs that embed the standardized indicators: scaler, principal components, clusters.

All three fit on train and request rows together, each row counted, so a city weighs as
much as its row count. Rows of one place share their indicators: they are counted first, the
fits run over places, and rows get their scores and clusters by a join with the cost rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabstack.operators import embedding
from tabstack.plans.inputs import Workspace
from tabstack.plans.sql_fragments import INDICATORS, REQUEST_ROWS_SQL, TRAIN_ROWS_SQL
from tabstack.sources.tables import INDICATOR_COLUMNS, PLACE_KEYS

N_COMPONENTS = 10
N_CLUSTERS = 8
N_RESTARTS = 10
SEED = 42


def indicator_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each indicator over train and request rows together."""
    return embedding.scaler_moments(Workspace(spark, data_dir).both_places, INDICATOR_COLUMNS)


_IND = ", ".join(INDICATORS)

INDICATOR_SCALER_SQL = f"""
SELECT CAST(substr(name, 5) AS INTEGER) AS indicator, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS std
FROM (SELECT {_IND} FROM ({TRAIN_ROWS_SQL}) UNION ALL SELECT {_IND} FROM ({REQUEST_ROWS_SQL}))
UNPIVOT INCLUDE NULLS (value FOR name IN ({_IND})) GROUP BY name
"""


def standardized_places(ws: Workspace) -> tuple[embedding.Scaler, DataFrame, list[str]]:
    """The scaler, and the places of all rows in its units with their ``n_rows``."""
    scaler = embedding.fit_scaler(ws.both_places, INDICATOR_COLUMNS)
    return scaler, *embedding.standardized(ws.both_places, scaler, ["n_rows"])


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train and request row projected on the top ten principal components."""
    ws = Workspace(spark, data_dir)
    scaler, places, zcols = standardized_places(ws)
    comps = embedding.fit_pca(places, zcols, N_COMPONENTS)
    costs, _ = embedding.standardized(ws.cost_rows(), scaler, [*PLACE_KEYS, "known"])
    return ws.with_place_values(costs.select("*", *comps.columns(zcols)), [f"pca_{i}" for i in range(N_COMPONENTS)])


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance of each of the top ten components and its share of the total."""
    _, places, zcols = standardized_places(Workspace(spark, data_dir))
    comps = embedding.fit_pca(places, zcols, N_COMPONENTS)
    rows = [(i, v, v / comps.total_variance if comps.total_variance else None) for i, v in enumerate(comps.variances)]
    return spark.createDataFrame(rows, "component int, eigenvalue double, explained_ratio double")


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train and request row's cost-of-living cluster (best of ten seeded k-means runs)."""
    ws = Workspace(spark, data_dir)
    scaler, places, zcols = standardized_places(ws)
    clusters = embedding.fit_kmeans(places, zcols, N_CLUSTERS, N_RESTARTS, SEED)
    costs, _ = embedding.standardized(ws.cost_rows(), scaler, [*PLACE_KEYS, "known"])
    return ws.with_place_values(embedding.assign_clusters(costs, zcols, clusters, [*PLACE_KEYS, "known"]), ["cost_cluster"])


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, centre and within-cluster sum of squares of the eight clusters."""
    _, places, zcols = standardized_places(Workspace(spark, data_dir))
    clusters = embedding.fit_kmeans(places, zcols, N_CLUSTERS, N_RESTARTS, SEED)
    return embedding.cluster_summary(embedding.assign_clusters(places, zcols, clusters, ["n_rows"]), zcols)
