"""Predefined corpus queries: functions of ``(spark, data_dir)`` that apply one operator to a whole table.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source), ``pages.parquet`` (page_id, url, html) and
``embeddings.parquet`` (vec_id, embedding). Where all or part of a result can be expressed in plain SQL, the
reference SQL follows the query.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ordermill.llm.exact_dedup import find_exact_duplicates
from ordermill.llm.host_trust import classify_urls
from ordermill.llm.language import fit_language_model, identify_languages
from ordermill.llm.mixing import MixPlan, plan_mix, cyclic_weights
from ordermill.llm.near_dedup import find_near_duplicates
from ordermill.llm.perplexity import score_documents
from ordermill.llm.pieces import encode_documents
from ordermill.llm.top_k import quantize, top_k
from ordermill.llm.urls import ALLOW, BLOCK, Rule
from ordermill.llm.wrappers import extract_main_text

# Word budget of the data mix, as a multiple of the corpus word count.
MIX_BUDGET = 1.5

PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` 25% of documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def score_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model, excluding the ``held_out`` 10% of documents from training."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(0, 10)
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with source weights cycling through 5, 2 and 1, sampling each document at most twice."""
    return plan_mix(docs, cyclic_weights(5, 2, 1), [MIX_BUDGET], max_repeats=2)


def allocate_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).allocation(
        MIX_BUDGET
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every twentieth vector, excluding self-matches."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, CAST(list_inner_product(q.vector, v.vector) AS BIGINT) AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def encode_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as token ids, with SentencePiece parity and round-trip checks."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the URL rules, falling back to its host's links."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from that group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
WINDOW equal AS (PARTITION BY content)
"""
