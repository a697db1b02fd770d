"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the input columns. Each result is materialized to the shared directory and read back, so
completed stages are never recomputed, even after executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.corpus import store
from ordermill.llm.exact_dedup import drop_exact_duplicates
from ordermill.llm.language import fit_language_model, filter_by_language_score
from ordermill.llm.near_dedup import drop_near_duplicates
from ordermill.llm.pieces import encode_documents
from ordermill.llm.queries import (
    MIX_BUDGET,
    PIECE_MODEL,
    read_table,
    plan_standard_mix,
    resolve_tokenizer_path,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on rows labeled with ``lang`` and drop documents that match no known language.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` are scored on their text like any
    other row. If no row is labeled, the model has no languages and the result is empty.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and treating null as empty. Keep one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its share of the word budget. Upsampled rows are repeated with the same id."""
    return plan_standard_mix(docs).take(docs, MIX_BUDGET)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, verified by a round-trip decode. Null texts have no tokens."""
    return encode_documents(docs, resolve_tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in the folder ``sf_dir``. An empty table gives an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
