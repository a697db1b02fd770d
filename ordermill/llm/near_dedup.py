"""Near-duplicate clustering with ProbMinHash, LSH banding and exact verification.

Texts with identical shingles are collapsed into one node. Nodes whose signatures match in a band share an LSH bucket,
and each is verified only against its bucket's smallest member, which resolves a group of near duplicates in linear time.

If a bucket's other members still span several clusters, an edge between them may be missing. An exact prefix filter
finds it without an all-pairs comparison. With each text's shingles sorted by ascending document frequency, a shingle's
*slack* is the weight before it divided by the remaining weight, including its own. Two texts reach a similarity of
``t`` only if their slacks at the first shared shingle sum to at most ``1 / t - 1``. Texts that merely share a passage
are therefore never paired, however many there are, and bucket sizes need no cap. A second exact bound, based on a
bitmap of each text's shingles, prunes most of the remaining candidate pairs before verification.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    try_divide,
)
from xxhash import xxh3_128_digest

from ordermill.llm.arrays import (
    to_list_array,
    bounded_slices,
    lengths_to_offsets,
    lengths_to_run_ids,
    text_slices,
)
from ordermill.llm.components import find_connected_components, with_root
from ordermill.llm.corpus import (
    clean_text,
    filter_kept_documents,
    store,
    text_fingerprint,
)
from ordermill.llm.draws import mix64, derive_keys
from ordermill.llm.pooling import PACKED, Arrays, Chunks, TotalsLookup, pack, pool
from ordermill.llm.probminhash import (
    band_keys,
    probability_jaccard,
    extract_shingles,
    compute_signatures,
)

# Bytes of text sketched or compared at once, per-row overhead for registers, and bytes of text per prefix filter chunk.
_SLICE_BYTES = 1 << 20
_ROW_BYTES = 512
_CHUNK_BYTES = 8 << 20

# Bitmap length in 64-bit words. Each shingle toggles one bit.
_BITMAP_WORDS = 16

# Prevents rounding errors from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default bands miss a pair at the threshold once in 20,000."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_registers: int = 5

    @property
    def max_slack(self) -> float:
        return 1 / self.threshold - 1 + 1000 * _TOLERANCE


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], _SLICE_BYTES, _ROW_BYTES):
                bags = extract_shingles(
                    batch["text"][row_slice], likeness.shingle_words
                )
                bucket_keys = band_keys(
                    compute_signatures(bags, likeness.bands * likeness.band_registers),
                    likeness.bands,
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "mark": batch["mark"][row_slice],
                        "fingerprint": [
                            xxh3_128_digest(keys.tobytes() + weights.tobytes())
                            for keys, weights in bags
                        ],
                        "size": bags.sizes,
                        "buckets": to_list_array(
                            bucket_keys, np.full(len(bucket_keys), likeness.bands)
                        ),
                    }
                )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, mark long, fingerprint binary, size long, buckets array<long>",
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Filter ``pairs`` to those where the exact similarity of ``node`` and ``other`` meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_bytes = sum(
                pc.binary_length(batch[column]).to_numpy().astype(np.int64)
                for column in ("text", "other_text")
            )
            for row_slice in bounded_slices(pair_bytes + _ROW_BYTES, _SLICE_BYTES):
                bags = (
                    extract_shingles(batch[column][row_slice], likeness.shingle_words)
                    for column in ("text", "other_text")
                )
                is_similar = (
                    np.fromiter(map(probability_jaccard, *bags), float)
                    >= likeness.threshold - _TOLERANCE
                )
                yield batch[row_slice].select(["left", "right"]).filter(is_similar)

    pairs = store(
        pairs.select("node", "other", "left", "right").distinct(), "near-candidates"
    )
    if pairs.isEmpty():
        return pairs
    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("other", "other_text"), "other"
    )
    return text_pairs.mapInArrow(verify_batches, "left long, right long")


def _build_prefix_index(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Index each node's shingles that also occur in another node and are within the slack bound.

    Shingles that occur in exactly the same nodes, such as those of a shared passage, are grouped into one ``passage``,
    identified by two sums of those nodes' hashes.
    """

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], _CHUNK_BYTES):
                yield pack(
                    nodes=batch["node"][row_slice].to_numpy(),
                    **vars(extract_shingles(batch["text"][row_slice], shingle_words)),
                )

    def count_shingles(bags: Arrays) -> tuple[np.ndarray, np.ndarray]:
        unique_keys, inverse = np.unique(bags["keys"], return_inverse=True)
        node_hashes = (
            np.repeat(
                derive_keys(bags["nodes"].view(np.uint64), salt) >> 34, bags["sizes"]
            )
            for salt in range(2)
        )
        return unique_keys, np.column_stack(
            [np.bincount(inverse, weights) for weights in (None, *node_hashes)]
        )

    def extract_prefixes(bags: Arrays, lookup_counts: TotalsLookup) -> pa.Table:
        unique_keys, inverse = np.unique(bags["keys"], return_inverse=True)
        doc_freqs, *hash_sums = lookup_counts(unique_keys).sums.view(np.uint64).T
        bag_ids = lengths_to_run_ids(bags["sizes"])
        order = np.lexsort((doc_freqs[inverse], bag_ids))
        cum_weights = np.concatenate([[0], bags["weights"][order].cumsum()])
        bounds = cum_weights[lengths_to_offsets(bags["sizes"])]
        slack = (cum_weights[:-1] - bounds[bag_ids]) / (
            bounds[bag_ids + 1] - cum_weights[:-1]
        )
        passage_ids = mix64(mix64(hash_sums[0]) + hash_sums[1]).view(np.int64)[
            inverse[order]
        ]
        prefix_idx = np.flatnonzero(
            (slack <= max_slack) & (doc_freqs[inverse[order]] > 1)
        )
        prefix_idx = prefix_idx[
            np.unique(
                [bag_ids[prefix_idx], passage_ids[prefix_idx]],
                axis=1,
                return_index=True,
            )[1]
        ]

        bitmaps = np.zeros((len(bags["sizes"]), _BITMAP_WORDS), np.uint64)
        row_idx = bag_ids[prefix_idx]
        np.bitwise_xor.at(
            bitmaps,
            (bag_ids, bags["keys"] // 64 % _BITMAP_WORDS),
            1 << bags["keys"] % 64,
        )
        bitmap = to_list_array(
            bitmaps[row_idx].view(np.int64), np.full(len(row_idx), _BITMAP_WORDS)
        )
        summary = pa.StructArray.from_arrays(
            [bags["sizes"][row_idx], np.diff(bounds)[row_idx], bitmap],
            ["size", "weight", "bits"],
        )
        return pa.table(
            {
                "passage": passage_ids[prefix_idx],
                "slack": slack[prefix_idx],
                "node": bags["nodes"][row_idx],
                "outline": summary,
            }
        )

    shingle_words = likeness.shingle_words
    max_slack = likeness.max_slack
    chunks = Chunks.of(texts.mapInArrow(pack_shingles, PACKED), "near-bags")
    schema = "passage long, slack double, node long, outline struct<size: long, weight: double, bits: array<long>>"
    return chunks.apply(
        extract_prefixes, schema, [pool(chunks.offer(count_shingles), 3, "near-counts")]
    )


def _find_candidate_pairs(
    left_entries: DataFrame, right_entries: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return cross-cluster pairs that share a passage in their prefixes and pass the slack and bitmap bounds."""
    right_entries = right_entries.selectExpr(
        "passage",
        "node AS other",
        "slack AS other_slack",
        "root AS right",
        "outline AS theirs",
    )
    # Each differing bit implies a shingle of weight 1 or more that occurs in only one of the texts.
    hamming_sql = " + ".join(
        f"bit_count(outline.bits[{word}] ^ theirs.bits[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    unshared_ratio = lit(0)
    for side, other_side in (("outline", "theirs"), ("theirs", "outline")):
        size_diff = expr(f"{side}.size - {other_side}.size")
        min_unshared = greatest((expr(hamming_sql) + size_diff) / 2, size_diff, lit(0))
        unshared_ratio += try_divide(min_unshared, col(f"{side}.weight") - min_unshared)
    within_bounds = (col("slack") + col("other_slack") <= likeness.max_slack) & (
        unshared_ratio <= likeness.max_slack
    )
    return left_entries.join(right_entries, "passage").filter(
        (col("root") != col("right")) & within_bounds
    )


def _link_unresolved(
    unresolved_texts: DataFrame, roots: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Merge the clusters of every near-duplicate pair in ``unresolved_texts``."""
    entries = store(
        with_root(
            _build_prefix_index(unresolved_texts, likeness), roots, "node", "root"
        ),
        "near-prefixes",
    )
    min_slack_entry = F.min(struct("slack", "node", "root", "outline"))
    spans_clusters = F.min("root") != F.max("root")
    centres = (
        entries.groupBy("passage")
        .agg(min_slack_entry.alias("centre"), spans_clusters.alias("open"))
        .filter("open")
    )
    centres = store(centres.select("passage", "centre.*"), "near-centres")

    def merge_clusters(left_entries: DataFrame, right_entries: DataFrame) -> DataFrame:
        pairs = _find_candidate_pairs(
            left_entries, right_entries, likeness
        ).withColumnRenamed("root", "left")
        return find_connected_components(
            _verified(pairs, unresolved_texts, likeness), roots
        )

    def with_current_root(members: DataFrame) -> DataFrame:
        return with_root(members, roots, "node", "root")

    # Compare against each passage's centre (its node with the lowest slack) first, as it is the most likely match. Any
    # edge still missing has an endpoint outside the centre's cluster that also meets the slack bound with the centre.
    roots = merge_clusters(entries, centres)
    with_centres = with_current_root(entries).join(
        with_current_root(centres).selectExpr(
            "passage", "slack AS least", "root AS main"
        ),
        "passage",
    )
    unmatched = with_centres.filter(
        (col("root") != col("main"))
        & (col("slack") + col("least") <= likeness.max_slack)
    )
    unmatched = store(unmatched.select(entries.columns), "near-outside")
    return (
        roots
        if unmatched.isEmpty()
        else merge_clusters(unmatched, with_current_root(entries))
    )


def _find_cluster_roots(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    node_buckets = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = store(
        node_buckets.groupBy("bucket").count().filter("count > 1").select("bucket"),
        "near-buckets",
    )
    members = store(node_buckets.join(shared_buckets, "bucket"), "near-members")
    pivots = members.groupBy("bucket").agg(
        min_by("node", struct("size", "node")).alias("other")
    )
    pivot_pairs = members.join(store(pivots, "near-pivots"), "bucket").filter(
        "node != other"
    )

    # Use a shuffle hash join to stream the corpus; a sort-merge join would sort all of it.
    candidate_keys = (
        nodes.join(members.select("node").distinct(), "node")
        .select("node", "row")
        .hint("shuffle_hash")
    )
    keyed_texts = texts.select(struct("doc_id", "mark").alias("row"), "text")
    candidate_texts = store(
        keyed_texts.join(candidate_keys, "row")
        .select("node", "text")
        .dropDuplicates(["node"]),
        "near-texts",
    )
    roots = find_connected_components(
        _verified(
            pivot_pairs.selectExpr("*", "node AS left", "other AS right"),
            candidate_texts,
            likeness,
        )
    )

    clustered = with_root(pivot_pairs, roots, "node", "root")
    mixed_buckets = (
        clustered.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    mixed_buckets = store(mixed_buckets, "near-mixed")
    if mixed_buckets.isEmpty():
        return roots
    unresolved_texts = candidate_texts.join(
        members.join(mixed_buckets, "bucket").select("node").distinct(), "node"
    )
    return _link_unresolved(store(unresolved_texts, "near-unsettled"), roots, likeness)


def _flag_near_duplicates(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long"),
        text_fingerprint().alias("mark"),
        clean_text().alias("text"),
    )
    sketches = store(
        _compute_sketches(texts, likeness).withColumn(
            "node", monotonically_increasing_id()
        ),
        "near-sketches",
    )

    # Collapse rows with identical shingles into one node, represented by the row that would be kept.
    rank = struct(
        isnull("doc_id").alias("no_id"), struct("doc_id", "mark").alias("row"), "node"
    )
    representative = min_by(struct(rank.alias("rank"), "size", "buckets"), rank).alias(
        "first"
    )
    nodes = sketches.groupBy("fingerprint").agg(
        representative, count("*").alias("copies")
    )
    nodes = store(
        nodes.select(
            "fingerprint", "copies", "first.*", "first.rank.row", "first.rank.node"
        ),
        "near-nodes",
    )

    clustered = with_root(
        nodes.drop("buckets"),
        _find_cluster_roots(nodes, texts, likeness),
        "node",
        "root",
    )
    clusters = clustered.groupBy("root").agg(
        F.min("rank").alias("stays"), F.sum("copies").alias("class_size")
    )
    assignments = clustered.join(store(clusters, "near-classes"), "root").select(
        "fingerprint", "stays", "class_size"
    )
    return sketches.join(store(assignments, "near-verdicts"), "fingerprint").selectExpr(
        "doc_id",
        "mark",
        "stays.row.doc_id AS class_id",
        "class_size",
        "node = stays.node AS kept",
    )


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row.

    A cluster is a connected component of similar texts. Its ``class_id`` is its smallest ``doc_id``, and exactly one
    row with that id is kept, even if the row is duplicated. Null ids sort last. Matching ignores case and the type of
    whitespace. Texts shorter than one shingle match only if they have the same words, so null and empty texts form
    one cluster. Other columns are ignored, and empty input gives an empty result.
    """
    return _flag_near_duplicates(docs, likeness).drop("mark")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` flags as ``kept``, with all their columns."""
    return filter_kept_documents(docs, _flag_near_duplicates(docs, likeness))
