"""Test Pitman-Yor sampling against exact distributions, and scoring against a pure-Python reference."""

import math
import zlib
from collections import Counter
from functools import partial
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ordermill.llm import draws, pooling
from ordermill.llm.perplexity import SamplerConfig, score_documents
from ordermill.llm.queries import score_perplexity
from ordermill.llm.seating import PitmanYor, log_stirling
from tests.compare import assert_rows_equal, collect_records, get_shuffled_columns
from tests.llm.corpora import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    create_documents_df,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)

RANDOM_KEYS = draws.derive_keys(np.arange(40_000, dtype=np.uint64), "test")
SHORT_CHAIN_SAMPLER = SamplerConfig(burn_in=0, samples=2)
END_TOKEN = None


def expected_counts(rows, is_held_out):
    tokenized_docs = [
        (row[0], is_held_out(row[0]), [*split_words(ascii_lower(row[1])), END_TOKEN])
        for row in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total = counts.total()
    for doc_id, held_out, tokens in tokenized_docs:
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


def test_stirling_numbers_sum_seating_weights():
    # Three customers can share one table, split across two tables in three ways, or sit at three tables.
    assert np.exp(log_stirling(0.25)[3, 1:4]) == pytest.approx(
        [0.75 * 1.75, 3 * 0.75, 1]
    )


@pytest.mark.parametrize("discount", [0.3, 0.9])
@pytest.mark.parametrize(
    ("customers", "rate"), list(product([2, 128, 129, 900], [0.01, 3, 100, 5000]))
)
def test_sampled_table_counts_match_conditional_distribution(discount, customers, rate):
    support = np.arange(customers + 1)
    log_weights = log_stirling(discount, 900)[customers, support] + support * math.log(
        rate
    )
    probabilities = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probabilities @ support
    std_dev = math.sqrt(probabilities @ (support - mean) ** 2)
    table_counts = PitmanYor(discount, 1).draw_tables(
        RANDOM_KEYS,
        np.full(len(RANDOM_KEYS), customers),
        np.full(len(RANDOM_KEYS), rate),
    )
    assert table_counts.mean() == pytest.approx(
        mean, abs=std_dev * (0.02 if customers <= 128 else 0.15)
    )
    assert table_counts.std() == pytest.approx(std_dev, rel=0.15, abs=0.01)


def test_single_restaurant_chain_converges_to_exact_posterior():
    prior = PitmanYor(0.6, 1.5)
    customers = (3, 4)
    parent_probs = (0.2, 0.5)
    posterior_weights = {
        table_counts: math.prod(
            prior.strength + prior.discount * table_index
            for table_index in range(sum(table_counts))
        )
        * math.prod(
            math.exp(log_stirling(0.6)[c, t]) * p**t
            for c, t, p in zip(customers, table_counts, parent_probs)
        )
        for table_counts in product(range(1, 4), range(1, 5))
    }
    table_counts = np.ones((2, len(RANDOM_KEYS)), int)
    for sweep in range(15):
        rates = prior.draw_rates(
            draws.derive_keys(RANDOM_KEYS, sweep), table_counts.sum(axis=0)
        )
        for dish in range(2):
            customer_counts = np.full(len(RANDOM_KEYS), customers[dish])
            table_counts[dish] = prior.draw_tables(
                draws.derive_keys(RANDOM_KEYS, sweep, dish),
                customer_counts,
                rates * parent_probs[dish],
            )
    observed_counts = Counter(zip(*table_counts.tolist()))
    for seating, weight in posterior_weights.items():
        assert observed_counts[seating] / len(RANDOM_KEYS) == pytest.approx(
            weight / sum(posterior_weights.values()), abs=0.01
        )


def test_scores_match_closed_form_without_repeated_tokens(spark):
    sampler = SamplerConfig(PitmanYor(0.5, 1), PitmanYor(0.25, 2), burn_in=0, samples=1)
    scores_df = score_documents(
        create_documents_df(spark, [(1, "A b"), (2, "a x")]),
        col("doc_id") == 2,
        sampler,
    )
    # The parent has three customers at three tables and a vocabulary of four words. Each context has one customer.
    unknown_prob = (2 + 0.25 * 3) / 5 / 4
    known_prob = 0.75 / 5 + unknown_prob
    seen_bigram_prob = 0.5 / 2 + 1.5 / 2 * known_prob
    expected = [
        (1, math.log10(seen_bigram_prob**3)),
        (2, math.log10(seen_bigram_prob * (1.5 / 2 * unknown_prob) * known_prob)),
    ]
    assert_rows_equal(scores_df.select("doc_id", "score"), expected)


def test_probabilities_sum_to_one_regardless_of_partitioning(spark):
    training_rows = [(-1, text) for text in ["", "a", "b", "b a"] for _ in range(200)]
    # Enumerate all texts of up to eight words, with "?" as the unknown word. Longer texts have negligible probability.
    texts = (
        " ".join(words)
        for length in range(9)
        for words in product("ab?", repeat=length)
    )
    docs_df = create_documents_df(spark, [*training_rows, *enumerate(texts)])
    scores = collect_records(
        score_documents(docs_df, col("doc_id") >= 0, SHORT_CHAIN_SAMPLER)
    )
    assert 1 - 1e-5 < sum(10 ** row["score"] for row in scores if row["held_out"]) < 1
    assert_rows_equal(
        score_documents(
            docs_df.repartition(3),
            col("doc_id") >= 0,
            SHORT_CHAIN_SAMPLER,
            chunk_bytes=200_000,
        ),
        scores,
    )


def test_counts_and_scores_all_edge_case_documents(spark):
    scores_df = score_documents(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS)),
        col("doc_id") == 7,
        SHORT_CHAIN_SAMPLER,
    )
    assert_rows_equal(
        scores_df.drop("score", "perplexity"),
        expected_counts(EDGE_CASE_DOCUMENTS, lambda doc_id: doc_id == 7),
    )
    assert all(
        -math.inf < row["score"] < 0 and row["perplexity"] > 1
        for row in collect_records(scores_df)
    )


@pytest.mark.parametrize("chunk_bytes", [1, 1 << 20])
def test_null_and_duplicate_row_scores_are_independent_of_chunk_size(
    spark, chunk_bytes
):
    docs_df = create_documents_df(
        spark,
        [
            (1, "a b a b a"),
            (1, "a b a b a"),
            (None, "b a c"),
            (2, None),
            (2, ""),
            (3, "a b x"),
        ],
    )
    scores_df = score_documents(
        docs_df.coalesce(1), col("doc_id") == 3, SHORT_CHAIN_SAMPLER, chunk_bytes
    )
    expected = [
        *[(1, -3.394987539094), (2, -0.678039045210)] * 2,
        (None, -2.563118836306),
        (3, -2.768094371164),
    ]
    assert_rows_equal(scores_df.select("doc_id", "score"), expected)


def test_chunks_are_never_shuffled_and_lead_flags_are_shuffled_once(spark, monkeypatch):
    steps = []
    initial_tables = spark.catalog.listTables()

    def spy_store(store, df, purpose, *layout):
        steps.append((purpose, get_shuffled_columns(df)))
        return store(df, purpose, *layout)

    def get_steps_shuffling(column):
        return [
            purpose
            for purpose, shuffles in steps
            for columns in shuffles
            if column in columns
        ]

    for name in ("store", "store_in_buckets"):
        monkeypatch.setattr(pooling, name, partial(spy_store, getattr(pooling, name)))
    scores_df = score_documents(
        create_documents_df(spark, [(1, "a b a b"), (2, "b a")]),
        lit(False),
        SHORT_CHAIN_SAMPLER,
    )
    steps.append(("scores", get_shuffled_columns(scores_df)))
    assert get_steps_shuffling("packed") == []
    assert get_steps_shuffling("leads") == ["seating-shares"]
    assert spark.catalog.listTables() == initial_tables


@pytest.mark.parametrize("rows", [[], [(1, "never seen")]])
def test_all_tokens_are_unknown_without_training_rows(spark, rows):
    scores_df = score_documents(
        create_documents_df(spark, rows), lit(True), SamplerConfig(burn_in=0, samples=1)
    )
    assert_rows_equal(scores_df, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)] * len(rows))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    scores_df = score_perplexity(spark, sample)
    expected = expected_counts(
        read_sample_rows(sample, DOCUMENTS),
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0,
    )
    assert_rows_equal(scores_df.drop("score", "perplexity"), expected)
    held_out_rows = [row for row in collect_records(scores_df) if row["held_out"]]
    assert np.mean([row["score"] > row["base_score"] for row in held_out_rows]) > 0.9
