"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from ordermill.llm.pieces import decode_documents
from ordermill.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from tests.builders import deliver
from tests.compare import assert_rows_equal, collect_records
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (100 + n, generate_text(100 + n, 80, lang), lang, "web")
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    duplicate_rows = [
        (50, clean_rows[0][1].upper(), "aa", "web"),
        (200, f"{clean_rows[1][1]} ak", "bb", "web"),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS[:-2],
        EDGE_CASE_DOCUMENTS[-1],
        *clean_rows,
        *duplicate_rows,
    ]
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    result = collect_records(
        decode_documents(
            corpus_pipeline.run(spark, str(tmp_path)),
            resolve_tokenizer_path(PIECE_MODEL),
        )
    )
    sampled_counts = Counter(
        (row["doc_id"], row["text"], row["lang"], row["source"]) for row in result
    )
    assert set(sampled_counts) == {
        *clean_rows,
        *EDGE_CASE_DOCUMENTS[7:11],
        EDGE_CASE_DOCUMENTS[-1],
    }
    # One very long book accounts for most of the budget, so the other sources are upsampled to the repetition limit.
    assert all(
        count == 2 or (count == 1 and row[3] == "books")
        for row, count in sampled_counts.items()
    )
    assert all(
        row["parity"]
        and row["round_trip"]
        and all(row[name] == name for name in CONFLICTING_COLUMNS)
        for row in result
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    deliver(tmp_path / "documents.parquet", DOCUMENTS, [])
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
