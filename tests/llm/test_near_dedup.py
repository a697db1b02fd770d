"""Test near-duplicate clustering against a brute-force reference, and the underlying similarity estimates."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import near_dedup
from ordermill.llm.components import find_connected_components
from ordermill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from ordermill.llm.probminhash import (
    probability_jaccard,
    extract_shingles,
    compute_signatures,
)
from ordermill.llm.queries import near_duplicate_clusters
from tests.compare import assert_rows_equal, collect_records
from tests.llm.corpora import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)


def shingle_weights(text):
    words = split_words(text.lower())
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(x, y):
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    shared = ((a, b, count) for (a, b), count in weight_pair_counts.items() if a and b)
    return sum(
        count / sum(n * max(p / a, q / b) for (p, q), n in weight_pair_counts.items())
        for a, b, count in shared
    )


def brute_force_clusters(texts):
    """Cluster texts by comparing every pair that shares a shingle. All other pairs have a similarity of 0."""
    bags = {doc_id: shingle_weights(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if b not in clusters[a] and similarity(bags[a], bags[b]) >= 0.8 - 1e-12:
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


TEXTS = [
    generate_text(1),
    apply_random_edits(generate_text(1), 0, 2),
    f"{generate_text(1)} {generate_text(1, 20)} " * 9,
    "two words",
    "",
    generate_text(1, 9),
    generate_text(2),
]


def test_exact_and_estimated_similarity_match_reference():
    bags = extract_shingles(pa.array(TEXTS), 5)
    signatures = compute_signatures(bags, 4096)
    for (a, left), (b, right) in combinations(enumerate(bags), 2):
        exact = similarity(shingle_weights(TEXTS[a]), shingle_weights(TEXTS[b]))
        assert probability_jaccard(left, right) == pytest.approx(exact)
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(exact, abs=0.03)


def test_signature_is_independent_of_other_texts_in_batch():
    unbatched = [
        compute_signatures(extract_shingles(pa.array([text]), 5), 125)[0]
        for text in TEXTS
    ]
    assert (
        compute_signatures(
            extract_shingles(pa.array([*TEXTS, generate_text(3, 50_000)]), 5), 125
        )[:-1]
        == unbatched
    ).all()


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 999)),
        (5000, 5000),
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "left long, right long")
    )
    assert_rows_equal(
        roots_df,
        [(node, 100 * (node >= 100)) for node in range(1000) if node not in (0, 100)],
    )


def test_clusters_match_brute_force_near_similarity_threshold(spark):
    texts = {
        n: apply_random_edits(generate_text(0, 150), n, 1 + n % 4) for n in range(150)
    }
    # One pair shares 32 of 40 shingles (exactly the threshold), the other 31 of 40 (just below it).
    texts |= {
        200: generate_text(7, 44),
        201: generate_text(7, 36),
        210: generate_text(8, 44),
        211: generate_text(8, 35),
    }
    expected = brute_force_clusters(texts)
    assert {(201, 200, 2, False), (211, 211, 1, True)} <= set(expected)
    assert_rows_equal(
        find_near_duplicates(create_documents_df(spark, texts.items())), expected
    )


def test_large_groups_need_one_comparison_per_member_and_bucket_pivot(
    spark, monkeypatch
):
    near_duplicates = {n: f"{generate_text(0, 100)} {n}" for n in range(400)}
    shared_prefix_texts = {
        n: f"{generate_text(1, 100)} {generate_text(n, 20, 'bb')}"
        for n in range(400, 800)
    }
    original_verified = near_dedup._verified
    comparison_counts = []

    def count_comparisons(pairs_df, *args):
        comparison_counts.append(pairs_df.select("node", "other").distinct().count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", count_comparisons)
    clusters_df = find_near_duplicates(
        create_documents_df(spark, (near_duplicates | shared_prefix_texts).items())
    )
    assert_rows_equal(
        clusters_df.select("doc_id", "class_id"),
        [(n, n if n in shared_prefix_texts else 0) for n in range(800)],
    )
    assert sum(comparison_counts) < 800 * 10


def test_edge_cases_keep_one_row_per_cluster_with_all_columns(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    rows = collect_records(docs_df)
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [rows[index] for index in (0, 3, 4, 8, 9, 10, 12, 13)],
    )
    assert_rows_equal(find_near_duplicates(create_documents_df(spark, [])), [])


def test_sample_clusters_match_brute_force(spark, sample):
    texts = {doc_id: text for doc_id, text, *_ in read_sample_rows(sample, DOCUMENTS)}
    assert_rows_equal(
        near_duplicate_clusters(spark, sample), brute_force_clusters(texts)
    )
