"""Classify URLs by rules and the host link graph, using built-in Spark functions.

Trust is personalised PageRank from trusted seeds, since good hosts seldom link to bad ones. Distrust is personalised
PageRank from blocked seeds on the reversed graph, since a host that links to bad ones is suspect. See Gyöngyi,
Garcia-Molina and Pedersen, "Combating web spam with TrustRank" (2004), and Krishnan and Raj, "Web spam detection
with Anti-Trust Rank" (2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    split,
    when,
)

from ordermill.functions.columns import union_all
from ordermill.llm.corpus import store
from ordermill.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    longest_matching_rule,
    linked_hosts,
    url_host,
    url_path,
)

# Hostname keywords that indicate gambling, pornography, drug sales, spam or tracking.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings. Each seed starts with a score of 1, so the threshold is independent of graph size."""

    damping: float = 0.85
    # The limit is optional because the residual score decays by the damping factor on every hop.
    max_rounds: int | None = None
    # Propagation converges once total residual trust and total residual distrust are both at most this value.
    tolerance: float = 1e-3
    block_from: float = 0.1

    def __post_init__(self) -> None:
        if self.max_rounds is None and not (self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "without max_rounds, damping must be below 1 and tolerance above 0"
            )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``host``, ``linked``) edges of the host link graph, excluding self-links."""
    links = pages.select(
        url_host(col("url")).alias("host"),
        explode(linked_hosts(col("html"))).alias("linked"),
    )
    return links.filter("host NOT IN ('', linked)").distinct()


def compute_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each host reachable from ``seeds`` (columns ``host`` and ``trusted``).

    Both scores propagate through the same joins. Each round propagates only the previous round's deltas, split equally
    across a host's links; dangling hosts propagate nothing. High-degree hosts skew the side of the join that adaptive
    query execution can split, and contributions to popular hosts are partially aggregated before the shuffle.
    """
    bidirectional_expr = (
        "stack(2, true, host, linked, false, linked, host) AS (trusted, host, receiver)"
    )
    edges = store(links.selectExpr(bidirectional_expr), "host-edges")
    degrees = store(
        edges.groupBy("trusted", "host").agg(count("*").alias("degree")), "host-degrees"
    )

    def store_with_degrees(delta: DataFrame) -> DataFrame:
        return store(delta.join(degrees, ["trusted", "host"], "left"), "host-arrivals")

    deltas = [
        store_with_degrees(
            seeds.select("trusted", "host").distinct().withColumn("amount", lit(1.0))
        )
    ]
    while settings.max_rounds is None or len(deltas) <= settings.max_rounds:
        senders = deltas[-1].filter("degree > 0")
        residuals = senders.groupBy("trusted").agg(F.sum("amount").alias("amount"))
        if residuals.filter(col("amount") > settings.tolerance).isEmpty():
            break
        contributions = edges.join(senders, ["trusted", "host"]).groupBy(
            "trusted", col("receiver").alias("host")
        )
        deltas.append(
            store_with_degrees(
                contributions.agg(
                    F.sum(settings.damping * col("amount") / col("degree")).alias(
                        "amount"
                    )
                )
            )
        )
    score_exprs = (
        "sum(IF(trusted, amount, 0)) AS trust",
        "sum(IF(trusted, 0, amount)) AS distrust",
    )
    return store(
        union_all(deltas).groupBy("host").agg(*map(expr, score_exprs)), "host-scores"
    )


def seeds_from_rules(rule_matches: DataFrame, abuse_words: Sequence[str]) -> DataFrame:
    """Derive seeds from the majority rule verdict of each host's pages. Hostnames with an abuse word are always blocked."""
    verdict_shares = (
        avg(col("rule.verdict").eqNullSafe(verdict).cast("int")).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    )
    hosts = rule_matches.filter("host != ''").groupBy("host").agg(*verdict_shares)
    has_abuse_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(abuse_words)).cast("array<string>")
    )
    is_blocked = has_abuse_word | (col(BLOCK) > 0.5)
    return hosts.filter(is_blocked | (col(ALLOW) > 0.5)).select(
        "host", (~is_blocked).alias("trusted")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    abuse_words: Sequence[str] = ABUSE_WORDS,
    settings: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust`` per row.

    The longest matching rule takes precedence. If none matches, a page is blocked when its host's distrust reaches the
    threshold and exceeds its trust; ties are allowed. ``seeds`` defaults to :func:`seeds_from_rules`.

    A URL that is null or has no ``://`` gets an empty host and path, is excluded from the graph and is allowed. A null
    ``html`` has no links. Duplicate rows are preserved, ids may be null, other columns are ignored, and empty input
    gives empty output.
    """
    url_parts = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    rule_matches = url_parts.withColumn(
        "rule", longest_matching_rule(col("host"), col("path"), rules)
    )
    scores = compute_host_scores(
        extract_host_links(pages),
        seeds_from_rules(rule_matches, abuse_words) if seeds is None else seeds,
        settings,
    )
    # Round so that floating-point summation order cannot break a tie.
    trust, distrust = (
        F.round(coalesce(name, lit(0.0)), 9) for name in ("trust", "distrust")
    )
    link_verdict = when(
        (distrust >= settings.block_from) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    return rule_matches.join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", link_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
