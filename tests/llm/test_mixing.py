"""Tests for source mixing against pure-Python references for budget redistribution and hash-ordered sampling."""

from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from ordermill.llm.mixing import named_weights, plan_mix, cyclic_weights
from ordermill.llm.queries import allocate_mix, plan_standard_mix
from tests.compare import assert_rows_equal, collect_records
from tests.llm.corpora import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)


def standard_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    capped_targets = {}
    while True:
        budget_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        if not (
            sources_over_cap := [
                source
                for source in weights
                if budget_per_weight * weights[source] > 2 * source_sizes[source]
            ]
        ):
            return capped_targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_standard_mix(allocation, input_rows):
    assert Counter((row["doc_id"], row["size"]) for row in allocation) == Counter(
        (r[0], len(split_words(r[1]))) for r in input_rows
    )
    rows_by_source = defaultdict(list)
    for row in allocation:
        rows_by_source[row["source"]].append(row)
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    source_sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in standard_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= (max(row["size"] for row in source_rows) + 1) / 2
        )


def test_sample_mix_meets_targets_without_python_udfs(spark, sample, capsys):
    allocation_df = allocate_mix(spark, sample)
    assert_standard_mix(
        collect_records(allocation_df), read_sample_rows(sample, DOCUMENTS)
    )
    allocation_df.explain()
    assert not any(
        operator in capsys.readouterr().out for operator in ("Python", "Arrow", "Sort")
    )


def test_mix_handles_edge_cases_and_preserves_all_columns(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    mix = plan_standard_mix(docs_df)
    allocation = collect_records(mix.allocation(1.5))
    assert_standard_mix(allocation, EDGE_CASE_DOCUMENTS)
    copies = {(row["doc_id"], row["source"]): row["copies"] for row in allocation}
    expected = [
        row
        for row in collect_records(docs_df)
        for _ in range(copies[row["doc_id"], row["source"]])
    ]
    assert_rows_equal(mix.take(docs_df.repartition(3), 1.5), expected)


def test_thresholds_match_full_sort_and_smaller_mixes_are_subsets_of_larger_ones(spark):
    rows = [
        (n, "w " * (1 + n % 17), None, "hot" if n % 10 else "rare") for n in range(8000)
    ]
    weights = named_weights({"hot": 3, "rare": 1})
    budgets = (0.1, 0.37, 1.2, 9)
    mix = plan_mix(
        create_documents_df(spark, [*rows, (-1, "w", None, "unlisted")]),
        weights,
        budgets,
        max_repeats=3,
    )
    hash_ordered_rows, latest_copies = (
        collect_records(mix.sized.orderBy("draw")),
        Counter(),
    )
    for budget in budgets:
        allocation = {
            row["doc_id"]: row for row in collect_records(mix.allocation(budget))
        }
        assert allocation[-1]["copies"] == 0 and all(
            row["copies"] >= latest_copies[doc_id] for doc_id, row in allocation.items()
        )
        latest_copies = {doc_id: row["copies"] for doc_id, row in allocation.items()}
        for source in ("hot", "rare"):
            candidates = [
                row for row in hash_ordered_rows if row["origin"]["source"] == source
            ] * 3
            target = round(allocation[candidates[0]["doc_id"]]["target"])
            cumulative_sizes = list(
                accumulate((row["size"] for row in candidates), initial=0)
            )
            cutoff = min(
                range(len(cumulative_sizes)),
                key=lambda count: (abs(cumulative_sizes[count] - target), -count),
            )
            expected_copies = Counter(row["doc_id"] for row in candidates[:cutoff])
            assert all(
                latest_copies[row["doc_id"]] == expected_copies[row["doc_id"]]
                for row in candidates
            )


@pytest.mark.parametrize("rows", [[], [(1, None, None, "silent")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = plan_mix(
        create_documents_df(spark, rows), cyclic_weights(1), [1], max_repeats=2
    )
    assert_rows_equal(
        mix.allocation(1).select("target", "taken"), [(0.0, 0)] * len(rows)
    )
    assert_rows_equal(mix.take(create_documents_df(spark, rows), 1), [])
