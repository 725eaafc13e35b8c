"""Mixing sources to target weights by weighted random sampling without replacement.

A source with a target above its size is first taken whole as often as it fits. The rest is
an Efraimidis-Spirakis sample: every document draws an exponential key, divided by its quality
weight, and documents are taken in order of their keys until their sizes fill the rest. Keys
come from a hash of doc_id, so a second run gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstack.sources.sinks import materialize

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
# Key ranges for each doubling of a key, by which a source is summed; only one of them is ever
# sorted. Whatever the weight, none holds more than about one in 4,000 documents.
RANGES_PER_DOUBLING = 1024
# Sums of whole numbers and a rounded share are compared with this much room.
ROUNDING = 1e-6


def word_count(text: Column) -> Column:
    """Words of a text; 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Weight from 0.1 to 1 that falls with the share of symbols that prose hardly uses."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    share = symbols / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * share), F.lit(1.0))


def sampling_key(doc_id: Column, weight: Column) -> Column:
    """Exponential draw with rate ``weight``; the same for every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def with_draws(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns mix_size, mix_key and mix_range that the sampling goes by."""
    sized = docs.withColumns({"mix_size": word_count(F.col("text")), "mix_key": sampling_key(F.col("doc_id"), quality_weight(F.col("text")))})
    return sized.withColumn("mix_range", F.floor(F.log2(F.greatest("mix_key", F.lit(2.0**-60))) * RANGES_PER_DOUBLING).cast("int"))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (source, source_size: one row each) with the words to take as ``target``.

    In order of their names, nulls last, sources weigh ``weights`` in turn. All targets
    together make up all sizes. A target stops at ``max_repeats`` times its source's size and
    the others share what is left over: with sources in order of that limit per weight, those
    before the first whose limit exceeds the common level are the ones that stop.
    """
    numbered = sources.withColumn("nth", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("nth") % len(weights) + 1).cast("int")).cast("double")
    limited = numbered.withColumn("weight", weight).withColumn("limit", max_repeats * F.col("source_size").cast("double"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "nth")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = limited.withColumn("level", level)
    common = F.min(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "nth", "level"))).over(everything)["level"]
    target = F.coalesce(F.least("limit", common * F.col("weight")), F.col("limit"))
    return levels.select("source", "source_size", target.alias("target"))


def mixing_plan(drawn: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row for each source: its target, whole repeats, and where its sample ends.

    ``drawn`` has source, doc_id and the columns of ``with_draws``. Sizes are summed by key
    range first, so only the documents of the range in which a sample ends are sorted.
    ``mix_extra`` is one more document, whose size comes nearest to what the sample leaves.
    """
    ranges = materialize(drawn.groupBy("source", "mix_range").agg(F.sum("mix_size").alias("words")), "mix-ranges")
    sources = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + ROUNDING)).otherwise(0)
    sources = sources.withColumn("mix_repeats", repeats.cast("int"))
    sources = sources.withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("mix_repeats") * F.col("source_size")))
    sources = materialize(sources.select(F.col("source").alias("mix_source"), "source_size", "target", "mix_repeats", "rest"), "mix-sources")

    def of_source(df: DataFrame, plan: DataFrame) -> DataFrame:
        return df.join(plan, F.col("source").eqNullSafe(F.col("mix_source")))

    running = Window.partitionBy("source").orderBy("mix_range").rowsBetween(Window.unboundedPreceding, 0)
    summed = of_source(ranges.withColumn("upto", F.sum("words").over(running)), sources)
    last = summed.where(F.col("upto") > F.col("rest") + ROUNDING).groupBy("mix_source").agg(F.min(F.struct("mix_range", (F.col("upto") - F.col("words")).alias("before"))).alias("last"))
    last = materialize(last.select("mix_source", F.col("last.mix_range").alias("end_range"), F.col("last.before").alias("before")), "mix-ends")
    plan = sources.join(last.withColumnRenamed("mix_source", "ending"), F.col("mix_source").eqNullSafe(F.col("ending")), "left").drop("ending")
    plan = materialize(plan, "mix-plan")

    by_key = Window.partitionBy("source").orderBy("mix_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    at_end = of_source(drawn, plan).where(F.col("mix_range") == F.col("end_range"))
    at_end = at_end.withColumn("upto", F.col("before") + F.sum("mix_size").over(by_key)).where(F.col("upto") <= F.col("rest") + ROUNDING)
    ends = at_end.groupBy("mix_source").agg(F.max(F.struct("mix_key", "doc_id")).alias("end"), F.max("upto").alias("filled"))
    plan = plan.join(ends.withColumnRenamed("mix_source", "ending"), F.col("mix_source").eqNullSafe(F.col("ending")), "left").drop("ending")
    plan = plan.select("*", F.col("end.mix_key").alias("end_key"), F.col("end.doc_id").alias("end_doc")).drop("end")
    plan = materialize(plan.withColumn("gap", F.col("rest") - F.coalesce("filled", "before", F.lit(0.0))), "mix-plan")

    off = F.abs(F.col("mix_size") - F.col("gap"))
    left_out = of_source(drawn, plan).where(~sampled() & (off < F.col("gap")))
    extra = left_out.groupBy("mix_source").agg(F.min(F.struct(off.alias("off"), "mix_key", "doc_id"))["doc_id"].alias("mix_extra"))
    plan = plan.join(extra.withColumnRenamed("mix_source", "ending"), F.col("mix_source").eqNullSafe(F.col("ending")), "left")
    return materialize(plan.select("mix_source", "source_size", "target", "mix_repeats", "end_range", "end_key", "end_doc", "mix_extra"), "mix-plan")


def sampled() -> Column:
    """Whether a drawn document lies before the end of its source's sample."""
    at_end = (F.col("mix_key") < F.col("end_key")) | ((F.col("mix_key") == F.col("end_key")) & (F.col("doc_id") <= F.col("end_doc")))
    inside = (F.col("mix_range") < F.col("end_range")) | ((F.col("mix_range") == F.col("end_range")) & at_end)
    return F.coalesce(inside, F.lit(False))


def times_taken() -> Column:
    """How often the mix holds a drawn document that is joined to the plan of its source."""
    return F.col("mix_repeats") + F.when(sampled() | F.coalesce(F.col("doc_id") == F.col("mix_extra"), F.lit(False)), 1).otherwise(0)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for each document.

    ``size`` counts words, ``taken`` the words that the mix holds of the document, repeats
    included. A null text has size 0; a null source is a source of its own. Repeated rows
    share their key and are taken together. Other columns of ``docs`` are ignored.
    """
    drawn = materialize(with_draws(docs.select("doc_id", "source", "text")).drop("text"), "mix-draws")
    plan = mixing_plan(drawn, weights, max_repeats)
    mixed = drawn.join(plan, F.col("source").eqNullSafe(F.col("mix_source")))
    return mixed.select("doc_id", F.col("mix_size").alias("size"), "source_size", "target", (F.col("mix_size") * times_taken()).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows of ``docs`` as often as the mix holds them, with their columns as they are.

    Null and empty texts have no words: they come along in whole repeats of their source, and
    a null source is a source of its own. An empty table gives an empty result.
    """
    drawn = materialize(with_draws(docs.select("doc_id", "source", "text")).drop("text"), "mix-draws")
    plan = mixing_plan(drawn, weights, max_repeats)
    # All columns travel as one, so that none can clash with those of the plan.
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("mix_row")
    counted = with_draws(docs.select(whole, "doc_id", "source", "text")).drop("text").join(plan, F.col("source").eqNullSafe(F.col("mix_source"))).withColumn("mix_times", times_taken())
    return counted.where("mix_times > 0").withColumn("mix_time", F.explode(F.sequence(F.lit(1), F.col("mix_times")))).select("mix_row.*")
