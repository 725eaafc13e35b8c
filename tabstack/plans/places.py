"""Jobs on the spelling of place names, so that variants of one name meet in joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.functions.scalars import blank_to_null
from tabstack.operators.names import composed_names, normalize_names
from tabstack.plans.inputs import Workspace
from tabstack.sources.tables import PLACE_KEYS


def normalize_place_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and role names of observations, requests and cost rows in canonical spelling."""
    ws, names = Workspace(spark, data_dir), [*PLACE_KEYS, "role"]
    rows = ws.obs.select(F.lit("train").alias("split"), F.col("obs_id").alias("row_id"), *names)
    rows = rows.unionByName(ws.requests.select(F.lit("request").alias("split"), F.col("request_id").alias("row_id"), *names))
    rows = rows.unionByName(ws.costs.select(F.lit("cost").alias("split"), *PLACE_KEYS), allowMissingColumns=True)
    return normalize_names(rows, names, composed_names((rows, names))).select("split", "row_id", *names)


def _matched(places: DataFrame, costs: DataFrame, name: str) -> DataFrame:
    """``places`` with a flag ``name``: whether a cost row has the same key (missing equals missing)."""
    known = costs.select(*[F.col(k).alias(f"_c_{k}") for k in PLACE_KEYS]).distinct().withColumn("_known", F.lit(True))
    same = [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in PLACE_KEYS]
    return places.join(known, same, "left").select(*places.columns, F.coalesce("_known", F.lit(False)).alias(name))


def normalized_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: rows, rows matching a cost row as stored, and after normalizing names.

    Rows are counted by place first, so the joins see each place once.
    """
    ws, keys = Workspace(spark, data_dir), [blank_to_null(k).alias(k) for k in PLACE_KEYS]
    rows = ws.clean_obs.select(F.lit("train").alias("split"), *keys).unionByName(ws.requests.select(F.lit("request").alias("split"), *keys))
    places, costs = rows.groupBy("split", *PLACE_KEYS).agg(F.count("*").alias("n")), ws.costs.select(*keys)
    composed = composed_names((places, PLACE_KEYS), (costs, PLACE_KEYS))
    raw = normalize_names(_matched(places, costs, "raw"), PLACE_KEYS, composed)
    both = _matched(raw, normalize_names(costs, PLACE_KEYS, composed), "normalized")
    matched = [F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(f"n_matched_{c}") for c in ("raw", "normalized")]
    return both.groupBy("split").agg(F.sum("n").alias("n_rows"), *matched)


def resolve_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost-of-living place that each stored place name of observations and requests means.

    ``status`` is ``full`` where a cost place has the same three normalized parts, ``completed``
    where just one has the city and the parts that the name gives, ``ambiguous`` where several
    do, else ``none``; a name without a city is always ``none``.

    Each cost place is entered under its city with and without its country and state, and the
    places of each entry are counted. So a name needs one lookup, however many namesakes it has.
    """
    ws, parts = Workspace(spark, data_dir), [f"place_{k}" for k in PLACE_KEYS]
    facts = ws.obs.select(*PLACE_KEYS, F.lit(1).alias("o"), F.lit(0).alias("r")).unionByName(ws.requests.select(*PLACE_KEYS, F.lit(0).alias("o"), F.lit(1).alias("r")))
    stored = facts.groupBy(*PLACE_KEYS).agg(F.sum("o").alias("n_obs"), F.sum("r").alias("n_requests"))
    composed = composed_names((stored, PLACE_KEYS), (ws.costs, PLACE_KEYS))
    names = normalize_names(stored.withColumns({f"place_{k}": F.col(k) for k in PLACE_KEYS}), parts, composed)

    costs = normalize_names(ws.costs.select(*PLACE_KEYS), PLACE_KEYS, composed).where("city is not null").distinct()
    # An empty text stands for a part that the name does not give; normalized parts are never empty.
    given = {k: F.explode(F.array_distinct(F.array(F.lit(""), F.coalesce(k, F.lit(""))))) for k in ("country", "state")}
    entries = costs.select("*", given["country"].alias("for_country")).select("*", given["state"].alias("for_state"))
    is_full = (F.coalesce("country", F.lit("")) == F.col("for_country")) & (F.coalesce("state", F.lit("")) == F.col("for_state"))
    entries = entries.groupBy("for_country", "for_state", F.col("city").alias("for_city")).agg(
        F.count("*").alias("fitting"), F.max(is_full).alias("is_full"), F.min("country").alias("only_country"), F.min("state").alias("only_state")
    )
    same = [F.coalesce(f"place_{k}", F.lit("")) == F.col(f"for_{k}") for k in PLACE_KEYS]
    status = F.when(F.col("is_full"), "full").when(F.col("fitting") == 1, "completed").when(F.col("fitting") > 1, "ambiguous").otherwise("none")
    found = names.join(entries, same, "left").withColumn("status", status)
    place = {"country": F.col("only_country"), "state": F.col("only_state"), "city": F.col("place_city")}
    resolved = [F.when(F.col("status") == "full", F.col(f"place_{k}")).when(F.col("status") == "completed", place[k]).alias(f"place_{k}") for k in PLACE_KEYS]
    return found.select(*PLACE_KEYS, "n_obs", "n_requests", "status", *resolved)
