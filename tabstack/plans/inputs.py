"""Shared inputs of the named jobs: raw tables, cleaned tables, train and request rows.

A ``Workspace`` reads a data folder once per job and builds each derived table lazily, the
first time a job asks for it. Tables that later stages read several times are written to the
shared checkpoint folder, so each is computed once and later stages re-read the files. Jobs
that need no indicator read the key rows, which hold the same rows without the 52 columns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstack.functions.scalars import blank_to_null
from tabstack.operators import cleaning
from tabstack.operators.relational import enrich_left
from tabstack.sources.sinks import materialize
from tabstack.sources.tables import INDICATOR_COLUMNS, PLACE_KEYS, read_table


class Workspace:
    """Lazily built tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, persist: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.persist = persist
        self._built: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written once to the shared folder and read back (when persisting)."""
        return materialize(df, name) if self.persist else df

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Table ``name`` from ``build``, kept and built at most once per workspace."""
        if name not in self._built:
            self._built[name] = self.keep(build(), name)
        return self._built[name]

    @cached_property
    def obs(self) -> DataFrame:
        return self.table("salary_obs")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("score_requests")

    @cached_property
    def costs(self) -> DataFrame:
        return self.table("living_costs")

    @cached_property
    def clean_obs(self) -> DataFrame:
        """Usable observations (obs_id, keys, role, salary_average, log_salary)."""
        return cleaning.clean_observations(self.obs)

    @cached_property
    def medians(self) -> list[float | None]:
        """Fill value of each indicator, fitted on the raw dimension."""
        return cleaning.fit_indicator_medians(self.costs)

    @cached_property
    def clean_costs(self) -> DataFrame:
        return cleaning.clean_living_costs(self.costs, self.medians)

    def _enriched(self, facts: DataFrame, indicators: list[str]) -> DataFrame:
        """``facts`` once for each cost row of their place, which ``copy`` numbers from 1."""
        numbered = self._numbered(self.clean_costs if indicators else self.costs.select(*PLACE_KEYS))
        fills = [*(self.medians if indicators else []), 1.0]
        rows = enrich_left(facts, numbered, fills, value_cols=[*indicators, "copy"])
        return rows.withColumn("copy", F.col("copy").cast("int"))

    def _numbered(self, costs: DataFrame) -> DataFrame:
        """``costs`` with ``copy``, which numbers the rows of a place from 1."""
        place = Window.partitionBy(*[blank_to_null(k) for k in PLACE_KEYS]).orderBy(F.xxhash64(*costs.columns))
        return costs.withColumn("copy", F.row_number().over(place))

    @cached_property
    def train_facts(self) -> DataFrame:
        return self.clean_obs.select("obs_id", "country", "state", "city", "role", "log_salary")

    @cached_property
    def train_rows(self) -> DataFrame:
        """Usable observations enriched with indicators: the training rows of all jobs."""
        return self.keep(self._enriched(self.train_facts, INDICATOR_COLUMNS), "train_rows")

    @cached_property
    def train_keys(self) -> DataFrame:
        """The training rows without their indicators."""
        return self.keep(self._enriched(self.train_facts, []), "train_keys")

    @cached_property
    def request_rows(self) -> DataFrame:
        """Every scoring request enriched with indicators."""
        return self.keep(self._enriched(self.request_facts, INDICATOR_COLUMNS), "request_rows")

    @cached_property
    def request_facts(self) -> DataFrame:
        return self.requests.select("request_id", "country", "state", "city", "role")

    @cached_property
    def request_keys(self) -> DataFrame:
        """The enriched request rows without their indicators."""
        return self.keep(self._enriched(self.request_facts, []), "request_keys")

    @cached_property
    def train_places(self) -> DataFrame:
        """The places of the training rows with their indicators, and how many rows each stands for."""
        return self._places(self.train_facts, "train_places")

    @cached_property
    def both_places(self) -> DataFrame:
        """The places of train and request rows with their indicators: (split, n_rows, ...).

        Statistics of the indicators are taken from these: facts are counted by place before
        they meet the 52 columns, which therefore are never written for each fact.
        """
        requests = self._places(self.request_facts, "request_places")
        return self.train_places.withColumn("split", F.lit("train")).unionByName(requests.withColumn("split", F.lit("request")))

    def _places(self, facts: DataFrame, name: str) -> DataFrame:
        counted = facts.groupBy(*PLACE_KEYS).agg(F.count("*").alias("n_rows"))
        return self.keep(self._enriched(counted, INDICATOR_COLUMNS), name)

    def cost_rows(self) -> DataFrame:
        """The cleaned cost rows, and with ``known`` false the one that stands for all other places.

        ``copy`` numbers the rows of a place as in the train and request rows.
        """
        schema = ", ".join([*(f"{k} string" for k in PLACE_KEYS), *(f"{c} double" for c in INDICATOR_COLUMNS)])
        missing = self.spark.createDataFrame([(None, None, None, *self.medians)], schema).withColumns({"copy": F.lit(1), "known": F.lit(False)})
        return self._numbered(self.clean_costs).withColumn("known", F.lit(True)).unionByName(missing)

    def attach_place_values(self, rows: DataFrame, values: DataFrame, cols: list[str]) -> DataFrame:
        """``rows``, which have a place and ``copy``, with ``cols`` of their own cost row in ``values``."""
        missing = values.where("not known").first()
        known = values.where("known").select(*[F.col(k).alias(f"_p_{k}") for k in [*PLACE_KEYS, "copy"]], *cols)
        same = [*[blank_to_null(k).eqNullSafe(F.col(f"_p_{k}")) for k in PLACE_KEYS], F.col("copy") == F.col("_p_copy")]
        return rows.join(known, same, "left").select(*rows.columns, *[F.coalesce(c, F.lit(missing[c])).alias(c) for c in cols])

    def with_place_values(self, values: DataFrame, cols: list[str]) -> DataFrame:
        """(split, row_id, *cols) for train and request rows, from ``cols`` of the cost rows."""
        values = self.keep(values.select(*PLACE_KEYS, "known", *cols), "place_values")
        missing, known = values.where("not known").first(), values.where("known")
        parts = [(self.train_facts, "obs_id", "train"), (self.request_facts, "request_id", "request")]
        found = [enrich_left(facts.select(F.lit(split).alias("split"), F.col(key).alias("row_id"), *PLACE_KEYS), known, [missing[c] for c in cols], value_cols=cols) for facts, key, split in parts]
        return found[0].unionByName(found[1]).select("split", "row_id", *[F.col(c).cast(values.schema[c].dataType) for c in cols])

    def both_rows(self, cols: list[str]) -> DataFrame:
        """Train and request rows stacked as (split, row_id, *cols)."""
        wide = not set(cols).isdisjoint(INDICATOR_COLUMNS)
        train, requests = (self.train_rows, self.request_rows) if wide else (self.train_keys, self.request_keys)
        t = train.select(F.lit("train").alias("split"), F.col("obs_id").alias("row_id"), *cols)
        r = requests.select(F.lit("request").alias("split"), F.col("request_id").alias("row_id"), *cols)
        return t.unionByName(r)
