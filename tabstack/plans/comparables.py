"""Places to be scored next to the labelled places that are most alike in cost of living."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.functions.scalars import blank_to_null
from tabstack.operators import embedding
from tabstack.operators.nearest import nearest_points
from tabstack.operators.stats import exact_median
from tabstack.plans.inputs import Workspace
from tabstack.sources.sinks import materialize
from tabstack.sources.tables import INDICATOR_COLUMNS, PLACE_KEYS

N_COMPARABLES = 5
# How much farther than the nearest places, as a share, those found among very many may be.
DISTANCE_SLACK = 0.05


def place_keys(prefix: str = "") -> list[Column]:
    """The place columns with empty text as missing, their names after ``prefix``."""
    return [blank_to_null(k).alias(prefix + k) for k in PLACE_KEYS]


def place_vectors(ws: Workspace) -> DataFrame:
    """(id, country, state, city, x): each place of the cost table with its standardized indicators.

    A place with several cost rows has their mean. An indicator without any number counts as 0.
    """
    scaler = embedding.fit_scaler(ws.both_places, INDICATOR_COLUMNS)
    places = ws.clean_costs.groupBy(*PLACE_KEYS).agg(*[F.avg(c).alias(c) for c in INDICATOR_COLUMNS])
    x = F.array(*[F.coalesce(z, F.lit(0.0)) for z in scaler.columns()])
    # The ids are fixed by writing the table.
    return materialize(places.select(F.monotonically_increasing_id().alias("id"), *PLACE_KEYS, x.alias("x")), "place-vectors")


def comparable_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each place to be scored, the five other labelled places nearest in cost of living.

    Distance is Euclidean over all standardized indicators. Among very many labelled places, those
    found may be slightly farther away than the nearest (see ``nearest_points``). Each row also says how many usable
    observations the labelled place has and their median salary.
    """
    ws = Workspace(spark, data_dir)
    places = place_vectors(ws)
    pay = exact_median(ws.clean_obs.select(*place_keys("near_"), "salary_average"), [f"near_{k}" for k in PLACE_KEYS], "salary_average", n_col="n_obs", median_col="median_salary")
    labelled = materialize(places.join(pay, [F.col(k).eqNullSafe(F.col(f"near_{k}")) for k in PLACE_KEYS]).drop(*PLACE_KEYS), "labelled-places")
    asked = ws.requests.select(*place_keys("asked_")).distinct()
    asked = materialize(places.join(asked, [F.col(k).eqNullSafe(F.col(f"asked_{k}")) for k in PLACE_KEYS], "left_semi"), "asked-places")
    found = nearest_points(labelled, asked, N_COMPARABLES, slack=DISTANCE_SLACK)
    named = found.join(asked.select(F.col("id").alias("query"), *PLACE_KEYS), "query").join(labelled.withColumnRenamed("id", "point"), "point")
    return named.select(*PLACE_KEYS, "rank", *[f"near_{k}" for k in PLACE_KEYS], "distance", "n_obs", "median_salary")
