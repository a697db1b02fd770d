"""Table-level data quality checks: key constraints and diffs between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when, zeroifnull

from ordermill.functions.columns import any_null, first_match, union_all
from ordermill.model.tables import TableSpec

# Doubles are rounded to this many decimals for comparison, since floating-point sums depend on addition order.
DOUBLE_DECIMALS = 6


def run_key_tests(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return one result row per key test: ``not_null:<column>`` for each key column, and ``unique``.

    All tests run in a single pass. ``null_key_rows`` counts the rows with a null in any key column.
    """
    failure_exprs = {
        f"not_null:{name}": f"IF({name} IS NULL, count, 0)" for name in table.key
    }
    failure_exprs["unique"] = "IF(count > 1, 1, 0)"
    map_entries = ", ".join(
        f"'{test}', zeroifnull(sum({expr}))" for test, expr in failure_exprs.items()
    )
    return (
        df.groupBy(*table.key)
        .count()
        .agg(
            lit(table.name).alias("mart"),
            zeroifnull(F.sum("count")).alias("mart_rows"),
            zeroifnull(F.sum(when(any_null(table.key), col("count")))).alias(
                "null_key_rows"
            ),
            F.expr(f"map({map_entries})").alias("results"),
        )
        .selectExpr(
            "mart",
            "mart_rows",
            "null_key_rows",
            "explode_outer(results) AS (test_name, failures)",
        )
        .withColumn("success", col("failures") == 0)
    )


def compare_versions(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return one row with each version's row count and the size of the multiset difference in each direction."""
    compare_cols = [
        F.round(name, DOUBLE_DECIMALS) if dtype == "double" else col(name)
        for name, dtype in first.dtypes
    ]
    tagged = [
        first.withColumn("_in_first", lit(True)),
        second.withColumn("_in_first", lit(False)),
    ]
    counts = (
        union_all(tagged)
        .groupBy(*compare_cols)
        .agg(F.expr("count_if(_in_first) a"), F.expr("count_if(!_in_first) b"))
    )
    return counts.selectExpr(
        "zeroifnull(sum(a)) AS first_rows",
        "zeroifnull(sum(b)) AS second_rows",
        "zeroifnull(sum(greatest(a - b, 0))) AS only_first",
        "zeroifnull(sum(greatest(b - a, 0))) AS only_second",
    ).withColumn("identical", F.expr("only_first + only_second = 0"))


def diff_by_key(old: DataFrame, new: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``changed``, with each measure's old and new value."""
    measures = [name for name in old.columns if name not in key_cols]
    sides = {
        side: df.select(struct(*key_cols).alias("key"), struct(*measures).alias(side))
        for side, df in (("old", old), ("new", new))
    }
    change_kind = first_match(
        [("added", isnull("old")), ("removed", isnull("new"))]
    ).otherwise("changed")
    value_cols = (
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in measures
        for side in sides
    )
    # Joining on a struct makes the comparison of key columns null-safe.
    joined = sides["old"].join(sides["new"], "key", "full")
    return joined.filter("NOT old <=> new").select(
        "key.*", change_kind.alias("change_kind"), *value_cols
    )
