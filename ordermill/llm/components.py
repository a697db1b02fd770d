"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from ordermill.llm.corpus import store


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the root of ``node_col`` to ``df`` as ``output_col``. A node missing from ``roots`` is its own root.

    ``df`` may be skewed on ``node_col``, so it is on the side of the join that adaptive query execution can split.
    """
    joined = df.join(
        roots.select(col("node").alias(node_col), col("root").alias("found")),
        node_col,
        "left",
    )
    return joined.withColumn(output_col, coalesce("found", node_col)).drop("found")


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest at its root using pointer jumping. Each iteration halves the depth."""
    while True:
        grandparents = with_root(parents, parents, "root", "above")
        parents = store(
            grandparents.selectExpr("node", "above AS root", "above != root AS moved"),
            "component-jump",
        )
        if parents.filter("moved").isEmpty():
            return parents.drop("moved")


def find_connected_components(
    edges: DataFrame, roots: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` has the columns ``left`` and ``right``. If ``roots`` from a previous run is given, ``edges`` must link
    only root nodes, and the result covers both inputs. Each iteration attaches every node to its smallest neighbour
    and contracts the resulting trees, so the number of iterations is logarithmic in the component size.
    """
    edges = store(
        edges.select("left", "right").filter("left != right"), "component-edges"
    )
    if roots is None:
        roots = edges.toDF("node", "root").limit(0)
    while not edges.isEmpty():
        directed_edges = edges.select(
            greatest("left", "right").alias("node"),
            least("left", "right").alias("neighbour"),
        )
        parents = directed_edges.groupBy("node").agg(F.min("neighbour").alias("root"))
        trees = _compress_paths(store(parents, "component-trees"))
        roots = store(
            with_root(roots, trees, "root", "root").unionByName(trees),
            "component-roots",
        )
        contracted = with_root(
            with_root(edges, trees, "left", "left"), trees, "right", "right"
        )
        edges = store(contracted.filter("left != right").distinct(), "component-edges")
    return roots.select("node", "root")
