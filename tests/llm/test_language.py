"""Tests for language identification: the kernel against n-gram sets, the regression against NumPy, and accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import language
from ordermill.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from ordermill.llm.queries import predict_languages
from tests.compare import assert_rows_equal, collect_records
from tests.llm.corpora import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

TRAINING_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 30, lang), lang)
    for lang in SYLLABLES
    for doc_id in range(100, 108)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(create_documents_df(spark, TRAINING_DOCUMENTS))


def cosine_kernel(left, right):
    def extract_ngrams(text):
        padded = f" {text}    "
        return {
            padded[start : start + length]
            for start in range(len(text) + 2)
            for length in range(1, 5)
        }

    a, b = extract_ngrams(left), extract_ngrams(right)
    return len(a & b) / (len(a) * len(b)) ** 0.5


@pytest.mark.parametrize("matrix_bytes", [16, 1 << 17])
def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    model, monkeypatch, matrix_bytes
):
    monkeypatch.setattr(language, "_MATRIX_BYTES", matrix_bytes)
    train_texts = [text for _, text, _ in TRAINING_DOCUMENTS]
    one_hot_labels = np.array(
        [
            [lang == label for label in model.languages]
            for *_, lang in TRAINING_DOCUMENTS
        ]
    )
    coefficients = np.linalg.solve(
        [
            [cosine_kernel(a, b) + 0.1 * (a == b) for a in train_texts]
            for b in train_texts
        ],
        one_hot_labels,
    )
    texts = [
        generate_text(1, num_words, lang)
        for lang in SYLLABLES
        for num_words in (1, 7, 300)
    ]
    expected = (
        np.array(
            [
                [cosine_kernel(text, train_text) for train_text in train_texts]
                for text in texts
            ]
        )
        @ coefficients
    )
    assert model.outputs(pa.array(texts)) == pytest.approx(expected, abs=1e-5)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = "kalo " * 100_000 + generate_text(1, 200, "bb")
    assert_rows_equal(
        identify_languages(create_documents_df(spark, [(1, text, "aa")]), model).select(
            "lang_pred"
        ),
        [("bb",)],
    )


def test_scores_all_edge_cases_and_filters_out_unidentified_rows(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (99, "Это другой язык")])
    )
    predictions = collect_records(identify_languages(docs_df, model))
    assert [row["lang_pred"] for row in predictions[:12]] == ["und"] * 4 + [
        "aa"
    ] * 4 + ["bb", "bb", "aa", "bb"]
    assert all(
        0 <= row["score"] <= 1 and (row["score"] == 0) == (row["lang_pred"] == "und")
        for row in predictions
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert_rows_equal(
        filtered_df,
        [
            row
            for index, row in enumerate(collect_records(docs_df))
            if index in (*range(4, 12), 13)
        ],
    )


def test_training_ignores_unusable_rows(spark):
    assert fit_language_model(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    ).languages == ("aa", "bb")
    for rows in ([], [(1, "words", None), (2, "42", "aa")]):
        empty_model = fit_language_model(create_documents_df(spark, rows))
        predictions_df = identify_languages(
            create_documents_df(spark, rows), empty_model
        )
        assert_rows_equal(
            predictions_df.select("lang_pred", "score"), [("und", 0.0)] * len(rows)
        )


def test_accuracy_on_held_out_documents(spark, sample):
    labels = {
        doc_id: lang for doc_id, _, lang, _ in read_sample_rows(sample, DOCUMENTS)
    }
    predictions = collect_records(predict_languages(spark, sample))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.98
    )
