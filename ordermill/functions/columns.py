"""Small helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    conv,
    explode,
    expr,
    md5,
    regexp_replace,
    substring,
    when,
)


def once(expression: Column) -> Column:
    """Evaluate ``expression`` once per row, regardless of how often it is referenced downstream.

    During predicate pushdown, Catalyst inlines projected expressions into the filter, which repeats any
    decoding or parsing. A generator acts as a barrier to this. Use the result as a top-level column in
    ``select`` or ``withColumn``.
    """
    return explode(array(expression))


def first_match(rules: Iterable[tuple[str, Column]]) -> Column:
    """Return the label of the first matching ``(label, condition)`` rule, or null if none matches."""
    (label, condition), *remaining_rules = rules
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr


def any_null(names: Iterable[str]) -> Column:
    """Return whether any of the named columns or struct fields is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in names))


def stable_hash(text: Column | str) -> Column:
    """Return the first four MD5 bytes as an unsigned integer, a pseudorandom value reproducible across engines."""
    return conv(substring(md5(text), 1, 8), 16, 10).cast("bigint")


def deterministic_uuid(*parts: Column) -> Column:
    """Derive a UUID in v4 format from ``parts``, so task retries produce the same value."""
    digest = md5(concat_ws("/", *parts))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
