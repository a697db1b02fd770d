"""Exact top-k search by inner product, with block-max pruning.

Vectors are partitioned into blocks by id range. A vector's terms are the positive and negative parts of each
component. Each block stores the maximum of each term, which gives an upper bound on its scores. A query visits the
blocks in descending order of that bound, scores each using its forward index, and stops when the bound falls below
the k-th best score. See Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning" (2024).

Each shard of blocks is cogrouped with each batch of queries in one task, so neither side has to fit on one machine.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
)

from ordermill.llm.arrays import flatten_lists
from ordermill.llm.corpus import store

_LONG = np.iinfo(np.int64)

# Number of queries searched together, and the maximum number of blocks each scores before its k-th score is updated.
_QUERIES_AT_ONCE, _MAX_STRIDE = 256, 32


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and each ``embedding`` as an integer ``vector``: ``floor(scale * x)``, clamped to int64.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
        "vector"
    )
    return embeddings.filter(is_finite & col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"), vector
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad vector columns to equal-width matrices, using the fastest dtype that keeps inner products exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(int(length.max()) for length in lengths))
    matrices, score_bound = [], width
    for column, length in zip(columns, lengths):
        matrix = np.zeros((len(column), width), np.int64)
        matrix[np.arange(width) < length[:, None]] = flatten_lists(column)
        score_bound *= max(int(matrix.max()), -int(matrix.min()), 1)
        matrices.append(matrix)
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _as_longs(products: np.ndarray) -> np.ndarray:
    return (
        products.clip(_LONG.min, _LONG.max) if products.dtype == object else products
    ).astype(np.int64)


class BlockIndex:
    """A forward index of vectors sorted by ascending id, with the term maxima of each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> None:
        self.ids = ids
        self.vectors = vectors
        self.block_size = block_size
        self.maxima = np.maximum.reduceat(
            np.hstack([vectors, -vectors]), np.arange(0, len(ids), block_size)
        )
        self.blocks_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` hits per query as a ``(3, n)`` array of query indices, vector indices and scores."""
        bounds = _as_longs(
            np.maximum(np.hstack([queries, -queries]), 0) @ self.maxima.T
        )
        block_order = np.argsort(~bounds, axis=1, kind="stable")
        hits = np.empty((3, 0), np.int64)
        kth_score = np.full(len(queries), _LONG.min)
        kth_idx = np.full(len(queries), len(self.ids))

        def beats_kth(
            query_idx: np.ndarray, vec_idx: np.ndarray, score: np.ndarray
        ) -> np.ndarray:
            return (score > kth_score[query_idx]) | (
                (score == kth_score[query_idx]) & (vec_idx < kth_idx[query_idx])
            )

        all_queries = np.arange(len(queries))[:, None]
        num_visited = 0
        while num_visited < block_order.shape[1]:
            next_blocks = block_order[
                :, num_visited : num_visited + min(num_visited + 1, _MAX_STRIDE)
            ]
            num_visited += next_blocks.shape[1]
            active_queries, step = np.nonzero(
                beats_kth(
                    all_queries,
                    next_blocks * self.block_size,
                    bounds[all_queries, next_blocks],
                )
            )
            if not len(active_queries):
                break
            self.blocks_scored += len(active_queries)

            # Group the queries by block so that each block is scored with one matrix multiplication.
            order = np.argsort(next_blocks[active_queries, step], kind="stable")
            active_queries, starts = (
                active_queries[order],
                next_blocks[active_queries, step][order] * self.block_size,
            )
            candidates = [hits]
            for first, last in pairwise(
                np.flatnonzero(np.diff(starts, prepend=-1, append=-1))
            ):
                query_idx = active_queries[first:last, None]
                vec_idx = np.arange(
                    starts[first], min(starts[first] + self.block_size, len(self.ids))
                )
                scores = _as_longs(queries[query_idx[:, 0]] @ self.vectors[vec_idx].T)
                row, column = np.nonzero(
                    beats_kth(query_idx, vec_idx, scores)
                    & (query_ids[query_idx] != self.ids[vec_idx])
                )
                candidates.append(
                    np.stack([query_idx[row, 0], vec_idx[column], scores[row, column]])
                )

            hits = np.hstack(candidates)
            hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
            rank = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
            queries_with_k_hits, vec_idx, score = hits[:, rank == k - 1]
            kth_score[queries_with_k_hits], kth_idx[queries_with_k_hits] = (
                score,
                vec_idx,
            )
            hits = hits[:, rank < k]
        return hits


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    block_size: int = 64,
    shard_values: int = 4 << 20,
    batch_values: int = 4 << 20,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``, as returned by :func:`quantize`; other columns are ignored.
    A task holds about ``shard_values`` vector components and ``batch_values`` query components at a time.

    A query never matches its own id. Ties are broken by ascending ``vec_id``, and a query with fewer than ``k``
    candidates returns them all. Shorter vectors are zero-padded, and scores are clamped to the int64 range. Duplicate
    vector rows are separate candidates, queries with the same id share one ranking, and the result is empty if either
    input is empty.
    """

    def search_shard(shard: pa.Table, batch: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if shard.num_rows and batch.num_rows:
            shard = shard.sort_by("vec_id")
            vector_matrix, query_matrix = _to_padded_matrices(
                shard["vector"], batch["vector"]
            )
            index = BlockIndex(shard["vec_id"].to_numpy(), vector_matrix, block_size)
            for start in range(0, len(query_matrix), _QUERIES_AT_ONCE):
                query_ids = batch["vec_id"].slice(start, _QUERIES_AT_ONCE).to_numpy()
                query_idx, vec_idx, score = index.search(
                    query_ids, query_matrix[start : start + len(query_ids)], k
                )
                results.append(
                    np.stack([query_ids[query_idx], index.ids[vec_idx], score])
                )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    def estimate_num_partitions(df: DataFrame, values_per_partition: int) -> int:
        return (
            df.agg(F.sum(size("vector") + 1)).first()[0] or 0
        ) // values_per_partition + 1

    vectors = store(vectors.select("vec_id", "vector"), "search-vectors")
    queries = store(queries.select("vec_id", "vector").distinct(), "search-queries")
    num_shards = estimate_num_partitions(vectors, shard_values)
    # Pruning works best on large shards, so use idle cores by adding query batches rather than shards.
    num_batches = max(
        estimate_num_partitions(queries, batch_values),
        -(-2 * vectors.sparkSession.sparkContext.defaultParallelism // num_shards),
    )

    id_range = expr(f"vec_id DIV {block_size}")
    sharded = vectors.withColumn("shard", pmod(F.hash(id_range), lit(num_shards)))
    sharded = sharded.withColumn(
        "batch", explode(sequence(lit(0), lit(num_batches - 1)))
    )
    batched = queries.withColumn("batch", pmod(F.hash("vec_id"), lit(num_batches)))
    batched = batched.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    cogrouped = sharded.groupBy("shard", "batch").cogroup(
        batched.groupBy("shard", "batch")
    )
    hits = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
