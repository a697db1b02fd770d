"""Mix sources to target weights using built-in Spark functions, without sorting documents.

Each source is repeated in full as many times as fits its target. The remainder is sampled by selecting documents
whose hash is below a threshold. A histogram of word counts by source and hash bucket locates the bucket where the
budget runs out; only that bucket is refined into smaller buckets, until it holds one document. All budgets use the
same hash, so their thresholds are nested: a smaller mix is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ordermill.functions.columns import union_all
from ordermill.llm.corpus import store

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each histogram pass resolves the next 10 bits of the 60-bit hash.
_HASH_BITS, _BUCKET_BITS = 60, 10


def cyclic_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to sources sorted by name (code point order, nulls last)."""
    return array(*(lit(float(weight)) for weight in weights))[
        col("position") % len(weights)
    ]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    weight = lit(float(default))
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), float(value)).otherwise(weight)
    return weight


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to form a null-safe join key."""
    return struct("source").alias("origin")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _HASH_BITS
    ).alias("draw")


def _allocate_budgets(
    doc_sizes: DataFrame, weight: Column, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Allocate each budget by weight, redistributing any source's shortfall to the others by weight (water-filling)."""
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.select(
        "*", "origin.source", explode(lit(list(budgets))).alias("budget")
    )
    # Each window partition holds only one row per source.
    budget_window = Window.partitionBy("budget")
    sources = sources.withColumn(
        "position",
        row_number().over(budget_window.orderBy(asc_nulls_last("source"))) - 1,
    )
    sources = sources.withColumns(
        {"weight": weight, "most": col("source_size") * float(max_repeats)}
    )

    # Sources saturate in this order. Assuming the first k are saturated never overestimates the words per unit of
    # weight and is exact for the correct k, so the maximum estimate is the true value.
    saturation_window = budget_window.orderBy(
        try_divide("most", "weight").asc_nulls_last(), "position"
    )
    saturated_words = F.sum("most").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("most")
    reverse_window = budget_window.orderBy(
        try_divide("most", "weight").desc_nulls_first(), desc("position")
    )
    remaining_weight = F.sum("weight").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    budget_words = F.sum("source_size").over(budget_window) * col("budget")
    sources = sources.withColumn(
        "estimate", try_divide(budget_words - saturated_words, remaining_weight)
    )
    words_per_weight = coalesce(F.max("estimate").over(budget_window), lit(0.0))
    sources = sources.withColumn(
        "target", least("most", words_per_weight * col("weight"))
    )
    return sources.selectExpr(
        "budget",
        "origin",
        "weight",
        "source_size",
        "target",
        "CAST(round(target) AS long) DIV greatest(source_size, 1) AS passes",
        "CAST(round(target) AS long) % greatest(source_size, 1) AS wanted",
    )


def _compute_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find, per budget and source, the hash threshold that brings the sampled word count closest to ``wanted``."""
    boundaries = targets.filter("wanted > 0").select(
        "budget", "origin", "wanted", lit(0).cast("long").alias("bucket")
    )
    cumulative_window = Window.partitionBy("budget", "origin").orderBy("bucket")
    resolved = []
    for remaining_bits in range(_HASH_BITS, 0, -_BUCKET_BITS):
        bucketed_docs = doc_sizes.filter("size > 0").withColumn(
            "bucket", shiftright("draw", remaining_bits)
        )
        histogram = (
            bucketed_docs.join(boundaries, ["origin", "bucket"])
            .groupBy(
                "budget",
                "origin",
                "wanted",
                shiftright("draw", remaining_bits - _BUCKET_BITS).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn(
                "wanted",
                col("wanted") - F.sum("words").over(cumulative_window) + col("words"),
            )
        )
        boundary_buckets = store(
            histogram.filter("wanted >= 0 AND wanted < words"), "mix-boundaries"
        )
        resolved.append(boundary_buckets.filter("lowest = highest"))
        boundaries = boundary_buckets.filter("lowest < highest").select(
            "budget", "origin", "wanted", "bucket"
        )
        if boundaries.isEmpty():
            break
    return union_all(resolved).selectExpr(
        "budget", "origin", "lowest + IF(2 * wanted >= words, 1, 0) AS threshold"
    )


@dataclass(frozen=True)
class MixPlan:
    """Result of :func:`plan_mix`. ``sources`` has one row per budget and source; ``sized`` has one per document."""

    sources: DataFrame
    sized: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(f"the mix was planned for the budgets {self.budgets}")
        has_extra_copy = coalesce(col("draw") < col("threshold"), lit(False))
        planned_docs = df.join(self.sources.filter(col("budget") == budget), "origin")
        return planned_docs.withColumn(
            "copies", (col("passes") + has_extra_copy.cast("long")).cast("int")
        )

    def allocation(self, budget: float) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, along with its source's ``source_size`` and ``target``."""
        sampled_words = (col("size") * col("copies")).alias("taken")
        planned_docs = self._with_copies(self.sized, budget)
        return planned_docs.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "origin.source",
            "weight",
        )

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Build the mix from the ``docs`` used for planning, emitting each full row once per allocated copy."""
        planned_docs = self._with_copies(
            docs.select(
                _source_join_key(), _sampling_hash(self.seed), struct("*").alias("row")
            ),
            budget,
        )
        return planned_docs.select(
            "row", explode(array_repeat(lit(0), "copies"))
        ).select("row.*")


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float],
    max_repeats: int,
    seed: int = 0,
) -> MixPlan:
    """Plan one mix for each of ``budgets``, given as multiples of the total word count of ``docs``.

    ``weight`` comes from :func:`cyclic_weights` or :func:`named_weights`. No document is truncated or sampled more than
    ``max_repeats`` times, and each source is within half a document of its target. If all weighted sources reach the
    repeat limit, the mix stays below its budget.

    Null text counts as zero words, and a null source is treated as a regular source. Sources with no words are skipped.
    Rows with the same ``doc_id`` and ``text`` are sampled equally often, so they count as one document for the bound
    above. Other columns are ignored, and empty input gives an empty mix.
    """
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    word_count = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = store(
        docs.select("doc_id", _source_join_key(), word_count, _sampling_hash(seed)),
        "mix-sizes",
    )
    targets = store(
        _allocate_budgets(doc_sizes, weight, budgets, max_repeats), "mix-targets"
    )
    sources = targets.join(
        _compute_thresholds(doc_sizes, targets), ["budget", "origin"], "left"
    )
    return MixPlan(store(sources, "mix-sources"), doc_sizes, budgets, seed)
