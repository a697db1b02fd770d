"""Test top-k search against a brute-force inner product ranking."""

import random
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from ordermill.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from ordermill.llm.top_k import BlockIndex, quantize, top_k
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import EMBEDDINGS, create_df, with_conflicting_columns


def clamp_to_long(value):
    return min(max(value, -(2**63)), 2**63 - 1)


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, [clamp_to_long(floor(64 * x)) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and isfinite(x) for x in vector)
    ]
    for query_id, query in dict(vectors).items():
        scores = [
            (clamp_to_long(sum(a * b for a, b in zip(query, vector))), vec_id)
            for vec_id, vector in vectors
        ]
        top_hits = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_hits, 1)
        )


rng = random.Random(1)
CASES = {
    "many ties": [
        (n, [rng.randint(-2, 2) / 64 for _ in range(3)]) for n in range(-40, 160)
    ],
    "a third are equal": [
        (n, [rng.randint(-99, 99) / 128 if n % 3 else 1.0 for _ in range(8)])
        for n in range(200)
    ],
    "odd": [
        (0, [0.5, -0.25]),
        (1, None),
        (2, [nan, 1.0]),
        (3, [-inf]),
        (4, [None]),
        (5, []),
        (None, [1.0]),
    ]
    + [(6, [1.0])] * 2
    + [(7, [0.0] * 5000 + [1.0])],
    "beyond single precision": [(n, [2.0**17 + n / 64, 1 / 64]) for n in range(20)],
    "beyond a long": [
        (0, [2.0**100, 1.0]),
        (1, [-(2.0**100), 1.0]),
        (2, [0.0, 2.0**45]),
        (3, [0.0, 1 / 64]),
    ],
    "alone": [(0, [1.0])],
    "empty": [],
}


@pytest.mark.parametrize("case", CASES)
def test_sharded_search_matches_brute_force(spark, case):
    vectors_df = quantize(
        with_conflicting_columns(create_df(spark, EMBEDDINGS, CASES[case]))
    )
    hits_df = top_k(
        vectors_df, vectors_df, k=5, block_size=4, shard_values=400, batch_values=700
    )
    assert_rows_equal(hits_df, brute_force_top_k(CASES[case], 5))


def test_prunes_blocks_that_cannot_reach_kth_score():
    ids = np.arange(4096)
    noise = np.random.default_rng(0).integers(-2, 3, (4096, 16))
    vectors = (noise + 40 * np.eye(16)[ids // 256]).astype(np.float32)
    index = BlockIndex(ids, vectors, block_size=64)
    _, hit_indices, _ = index.search(ids[::100], vectors[::100], k=10)
    scores = np.where(ids[::100, None] == ids, -inf, vectors[::100] @ vectors.T)
    assert (
        hit_indices.reshape(-1, 10)
        == np.argsort(-scores, axis=1, kind="stable")[:, :10]
    ).all()
    assert index.blocks_scored <= 4 * len(scores)


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(nearest_vectors(spark, sample), NEAREST_VECTORS_SQL, sample)
