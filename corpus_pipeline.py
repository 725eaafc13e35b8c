"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

``STAGES`` names the steps in order. Each takes (spark, docs, sf_dir) and returns a DataFrame,
which is written as Parquet and read again as the next step's ``docs``. All steps but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.llm import byte_bpe, jobs, language, mixing, quality, simhash
from tabstack.sources.sinks import materialize
from tabstack.sources.tables import table_path

# A prediction below this is no better than a guess between two languages.
MIN_LANGUAGE_SCORE = 0.5
# Column that holds a stage's verdict until its rows are filtered; no table has one of this name.
VERDICT = "_stage_verdict"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules together hold for good."""
    return quality.judge_quality(docs, name=VERDICT).where(F.col(VERDICT)["kept"]).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language that the corpus has labels for."""
    found = language.identify_languages(docs, name=VERDICT, only_known=True)
    known = (F.col(VERDICT)["lang_pred"] != language.UNKNOWN) & (F.col(VERDICT)["score"] >= MIN_LANGUAGE_SCORE)
    return found.where(known).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources holds them."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids): the token ids of each document in the mix."""
    return byte_bpe.encode_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
