"""Shared Spark helpers for cleaning text, identifying rows and materializing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from ordermill.session import overridden, get_unset_defaults
from ordermill.sources.workspace import (
    materialize,
    materialize_in_buckets,
    distribute_library,
)

_STEP_SETTINGS = {
    # Spark would otherwise retain the shuffle files of a finished step until its next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split a skewed join key even when the next operation could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# A row can be several megabytes, so the writer checks its buffer size starting from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def store(df: DataFrame, step_name: str) -> DataFrame:
    """Materialize ``df`` in the shared workspace, release its shuffle files and return the stored copy."""
    spark = df.sparkSession
    distribute_library(spark)
    with overridden(spark, get_unset_defaults(spark, _STEP_SETTINGS)):
        return materialize(df, step_name, _PARQUET_OPTIONS)


def store_in_buckets(
    df: DataFrame, step_name: str, bucket_col: str, num_buckets: int
) -> DataFrame:
    """Like :func:`store`, but bucket the output for reuse by several downstream steps that group by ``bucket_col``."""
    spark = df.sparkSession
    distribute_library(spark)
    with overridden(spark, get_unset_defaults(spark, _STEP_SETTINGS)):
        return materialize_in_buckets(
            df, step_name, bucket_col, num_buckets, _PARQUET_OPTIONS
        )


def clean_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def text_fingerprint() -> Column:
    """Hash ``text``. Combined with ``doc_id``, this distinguishes rows even when ids are null or duplicated."""
    return xxhash64("text")


def filter_kept_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each (``doc_id``, ``mark``) pair flagged as ``kept`` in ``verdicts``."""
    keyed_docs = docs.select(
        struct(col("doc_id").cast("long"), text_fingerprint().alias("mark")).alias(
            "key"
        ),
        struct("*"),
    )
    kept_keys = verdicts.filter("kept").select(struct("doc_id", "mark").alias("key"))
    # Duplicates are dropped both before and after the shuffle, and the join reuses that shuffle.
    return (
        keyed_docs.toDF("key", "row")
        .dropDuplicates(["key"])
        .join(kept_keys, "key", "left_semi")
        .select("row.*")
    )
