"""Corpus jobs over the tables of one folder; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.llm import bpe_transducer, byte_bpe, chat, language, main_text, mixing, neighbours, quality, simhash, token_counts, url_rules, vector_codes
from tabstack.sources.tables import table_path

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (4-word shingles, 4 bits)."""
    return simhash.simhash_components(spark.read.parquet(table_path(data_dir, "documents")), shingle_words=4, max_bits=4)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return byte_bpe.round_trip_digests(docs, tokenizer_file("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with a quarter of them held out of training."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    found = language.identify_languages(docs)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "language.lang_pred", "language.score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes of every document."""
    return mixing.mix_sources(spark.read.parquet(table_path(data_dir, "documents")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    judged = quality.judge_quality(docs, carry=["doc_id"])
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"]
    return judged.select("doc_id", *(f"quality.{c}" for c in columns))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_counts.count_tokens(text, tokenizer_file("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that no longer one begins with, as one text for training."""
    return chat.render_conversations(spark.read.parquet(table_path(data_dir, "conversations")))


def blocked_urls(spark: SparkSession, data_dir: str, rules: tuple[tuple[str, str], ...] = URL_RULES) -> DataFrame:
    """Whether each page's address is allowed, with blocks carried over to its aliases."""
    return url_rules.judge_urls(spark.read.parquet(table_path(data_dir, "pages")), rules)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    found = pages.select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one, searched among all of them."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return neighbours.nearest(vectors, F.col("vec_id") % 100 == 0)


def transducer_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids, and of the text decoded from them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    encoded = bpe_transducer.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), decode=True)
    n_tokens = (F.octet_length("ids") / bpe_transducer.ID.itemsize).cast("long")
    digests = [F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")]
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), *digests)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and a digest of the codebooks."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    coded, entries = vector_codes.compress_vectors(vectors, ["vec_id", "label"])
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    found = coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return found.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
