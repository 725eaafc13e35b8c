"""Small tables for the corpus tests."""

from __future__ import annotations

import os

import pytest

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the tokenizer files")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, rows):
    """Documents (doc_id, text, lang, source) with extra columns whose names operators use too."""
    full = [(*row, *[None] * (4 - len(row)), "kept", 7) for row in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, component_id string, size int")
