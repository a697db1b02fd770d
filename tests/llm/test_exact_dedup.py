"""Tests for exact deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa

from ordermill.llm import exact_dedup
from ordermill.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_first_occurrences,
)
from ordermill.llm.queries import EXACT_COPY_GROUPS_SQL, exact_duplicate_groups
from ordermill.session import overridden
from tests.compare import assert_matches_sql, assert_rows_equal, collect_records
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def expected_duplicate_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, -(doc_id or 0)))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


def test_hash_table_compares_full_contents_when_all_hashes_collide():
    contents = pa.array(
        [b"a" * 999 + b"x", b"a" * 999 + b"y", b"", b"a" * 999 + b"y", b""]
    )
    assert find_first_occurrences(np.full(5, 15), contents).tolist() == [0, 1, 2, 1, 2]


def test_deduplicates_edge_cases_to_one_row_per_text(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (20, "é"), (21, "É"), (22, "a b"), (23, "a  b")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).repartition(3)
    expected = list(expected_duplicate_groups(rows))
    assert_rows_equal(find_exact_duplicates(docs_df), expected)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and all(
        row in collect_records(docs_df) for row in collect_records(deduped_df.limit(2))
    )
    assert_rows_equal(
        deduped_df.select("doc_id"), [row[:1] for row in expected if row[3]]
    )
    assert_rows_equal(find_exact_duplicates(create_documents_df(spark, [])), [])


def test_splits_buckets_to_fit_byte_limit_with_skewed_data(spark, monkeypatch):
    rows = [(n, generate_text(n % 700 if n % 3 else 0, 20)) for n in range(1500)]
    original_fn = exact_dedup._judge_bucket

    def check_size_and_delegate(bucket):
        assert sum(bucket["bytes"].to_pylist()) <= 4000
        return original_fn(bucket)

    monkeypatch.setattr(exact_dedup, "_judge_bucket", check_size_and_delegate)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        assert_rows_equal(
            find_exact_duplicates(
                create_documents_df(spark, rows).coalesce(3), bucket_bytes=4000
            ),
            expected_duplicate_groups(rows),
        )


def test_sample_duplicate_groups_match_reference_sql(spark, sample):
    assert_matches_sql(
        exact_duplicate_groups(spark, sample), EXACT_COPY_GROUPS_SQL, sample
    )
