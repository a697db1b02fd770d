"""K-means clustering of countries into markets by their distribution of ordered item types.

Orders are scanned once into a sparse matrix of row counts per country and item type. The centroids are also a
DataFrame, with one row per item type and one count column per market, so neither has to fit in one process.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    desc,
    expr,
    lit,
    transform,
)

from ordermill.sources.workspace import materialize

# Centroid distances within this tolerance are treated as ties.
TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _Centroid:
    """A market's column name in the centroid table, with that column's sum and sum of squares."""

    column: str
    rows: float
    squares: float

    def distance(self) -> Column:
        """Return the squared distance from a country's distribution p to this centroid c, minus |p|^2.

        The |p|^2 term is the same for all centroids. The remainder, |c|^2 - 2 dot(p, c), needs only the item
        types that the country has ordered.
        """
        country_window = Window.partitionBy("country")
        dot_product = F.sum(col("rows") * col(self.column)).over(
            country_window
        ) / F.sum("rows").over(country_window)
        return self.squares / self.rows**2 - 2 * dot_product / self.rows


def _assign_clusters(
    item_counts: DataFrame, centroid_df: DataFrame, centroids: list[_Centroid]
) -> DataFrame:
    """Add the ``cluster_no`` of each country's nearest centroid, breaking ties by the lowest cluster number."""
    with_distances = item_counts.join(centroid_df, "item_type").withColumn(
        "distances", array(*(c.distance() for c in centroids))
    )
    is_nearest = transform(
        "distances", lambda distance: distance <= array_min("distances") + TIE_TOLERANCE
    )
    return with_distances.withColumn(
        "cluster_no", array_position(is_nearest, True).cast("int")
    )


def _update_centroids(
    assignments: DataFrame, old_centroids: list[_Centroid]
) -> tuple[DataFrame, list[_Centroid], bool]:
    """Return the updated centroid table, the centroids, and whether any moved. Empty clusters keep their centroid."""
    sum_exprs = [
        expr(f"sum(IF(cluster_no = {n}, rows, 0D)) AS new_{c.column}")
        for n, c in enumerate(old_centroids, 1)
    ]
    metric_exprs = [
        expr(
            f"struct(sum(new_{c}) rows, sum(pow(new_{c}, 2)) squares, bool_or(new_{c} != {c}) moved) AS {c}"
        )
        for c in (centroid.column for centroid in old_centroids)
    ]
    observation = Observation()
    old_and_new = assignments.groupBy(
        "item_type", *(centroid.column for centroid in old_centroids)
    ).agg(*sum_exprs)
    centroid_df = materialize(
        old_and_new.observe(observation, *metric_exprs), "market-centres"
    )
    non_empty = {
        column: metrics for column, metrics in observation.get.items() if metrics.rows
    }
    columns = (
        f"new_{c.column} AS {c.column}" if c.column in non_empty else c.column
        for c in old_centroids
    )
    centroids = [
        _Centroid(c.column, *non_empty[c.column][:2]) if c.column in non_empty else c
        for c in old_centroids
    ]
    return (
        centroid_df.selectExpr("item_type", *columns),
        centroids,
        any(metrics.moved for metrics in non_empty.values()),
    )


def cluster_countries(
    orders: DataFrame, num_clusters: int = 4, max_iterations: int = 20
) -> DataFrame:
    """Assign each country to a market. Centroids are seeded from the largest countries and weighted by row count."""
    counts = (
        orders.dropna(subset=["country", "item_type"])
        .groupBy("country", "item_type")
        .count()
    )
    item_counts = materialize(
        counts.withColumnRenamed("count", "rows"), "country-mixes"
    )
    country_counts = item_counts.groupBy("country").agg(F.sum("rows").alias("rows"))
    seeds = [
        row.country
        for row in country_counts.orderBy(desc("rows"), "country").take(num_clusters)
    ]

    centroids = [
        _Centroid(f"market_{number}", 0, 0) for number in range(1, len(seeds) + 1)
    ]
    seed_no = array_position(lit(seeds).cast("array<string>"), col("country")).cast(
        "int"
    )
    assignments = item_counts.withColumns(
        {"cluster_no": seed_no, **{centroid.column: lit(0.0) for centroid in centroids}}
    )
    for _ in range(max_iterations if seeds else 0):
        centroid_df, centroids, moved = _update_centroids(assignments, centroids)
        if not moved:
            break
        assignments = _assign_clusters(item_counts, centroid_df, centroids)

    countries = assignments.groupBy("country", "cluster_no").agg(
        F.sum("rows").alias("row_count")
    )
    cluster_rows = F.sum("row_count").over(Window.partitionBy("cluster_no"))
    return countries.select(
        "country", "row_count", "cluster_no", cluster_rows.alias("cluster_rows")
    )
