"""Partition-level data quality expectations for bronze. All rules in a suite are evaluated in a single pass."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    ifnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from ordermill.functions.columns import union_all
from ordermill.functions.times import (
    HOUR,
    SECOND,
    hourly_range,
    timestamp_literal,
    to_micros,
    micros_between,
    floor_div_interval,
)
from ordermill.model.events import (
    ORDER_PRIORITIES,
    QUANTITY_FIELDS,
    REGIONS,
    REQUIRED_FIELDS,
    SALES_CHANNELS,
)

# If the latest order is older than this, the streaming job has probably stalled.
MAX_AGE = timedelta(hours=6)

# Maps each rule name to an aggregate expression that counts its failing rows.
Suite = Mapping[str, Column]

KNOWN_LABELS = {
    "region": REGIONS,
    "sales_channel": SALES_CHANNELS,
    "order_priority": ORDER_PRIORITIES,
}


class ChecksFailed(RuntimeError):
    """Raised when at least one data quality rule fails."""


@dataclass(frozen=True)
class ValidationResult:
    """A report with one row per check, and the names of the checks that failed."""

    report: DataFrame
    failed: tuple[str, ...]

    @classmethod
    def of(cls, report: DataFrame, check_name: Column) -> ValidationResult:
        """Build a result from a materialized report with a ``success`` column and a fixed set of check names."""
        failed_checks = (
            report.filter("NOT success").select(check_name).distinct().collect()
        )
        return cls(report, tuple(sorted(row[0] for row in failed_checks)))

    @property
    def success(self) -> bool:
        return not self.failed

    def raise_if_failed(self) -> None:
        if self.failed:
            raise ChecksFailed(", ".join(self.failed))


def row_rules(
    allowed_values: Mapping[str, tuple[str, ...]] = KNOWN_LABELS,
) -> dict[str, Column]:
    """Return each row rule's failure condition. NaN counts as missing; a missing value fails only ``not_null``."""
    rules = {}
    for name in REQUIRED_FIELDS:
        nan_clause = f" OR isnan({name})" if name in QUANTITY_FIELDS else ""
        rules[f"not_null:{name}"] = f"{name} IS NULL{nan_clause}"
    for name in QUANTITY_FIELDS:
        rules[f"non_negative:{name}"] = f"{name} < 0"
    rules["date_order"] = (
        "ship_date < order_date OR isnull(ship_date) != isnull(order_date)"
    )
    in_set_rules = {
        f"in_set:{name}": ~col(name).isin(*values)
        for name, values in allowed_values.items()
    }
    return {name: expr(condition) for name, condition in rules.items()} | in_set_rules


def bronze_suite(allowed_values: Mapping[str, tuple[str, ...]] = KNOWN_LABELS) -> Suite:
    """Build the suite for bronze orders: the row rules plus a non-empty check."""
    failure_counts = {
        name: count_if(condition)
        for name, condition in row_rules(allowed_values).items()
    }
    return {"row_count": expr("IF(count(*) = 0, 1L, 0L)")} | failure_counts


def freshness_rule(as_of: datetime, max_age: timedelta = MAX_AGE) -> Suite:
    """Build a rule that fails if there are no orders or the latest is more than ``max_age`` before ``as_of``."""
    is_fresh = F.max("event_ts") >= timestamp_literal(as_of - max_age)
    return {"freshness": when(is_fresh, 0).otherwise(1).cast("bigint")}


def _unpivot_rule_counts(rule_counts: DataFrame, suite: Suite) -> DataFrame:
    report = rule_counts.unpivot(
        ["event_date", "checked_rows"], list(suite), "rule_name", "failed_rows"
    )
    return report.select(
        "event_date",
        "rule_name",
        "checked_rows",
        "failed_rows",
        expr("failed_rows = 0 success"),
    )


def _rule_count_columns(suite: Suite) -> list[Column]:
    return [
        count("*").alias("checked_rows"),
        *(failure_count.alias(name) for name, failure_count in suite.items()),
    ]


def check_partition(df: DataFrame, suite: Suite) -> DataFrame:
    """Validate a single date partition, returning one row per rule; ``event_date`` is null if the input is empty."""
    return _unpivot_rule_counts(
        df.agg(F.max("event_date").alias("event_date"), *_rule_count_columns(suite)),
        suite,
    )


def check_every_partition(bronze: DataFrame, suite: Suite) -> DataFrame:
    """Return one row per date partition and rule; ``partition_success`` is true if the partition passed every rule."""
    report = _unpivot_rule_counts(
        bronze.groupBy("event_date").agg(*_rule_count_columns(suite)), suite
    )
    return report.withColumn(
        "partition_success", bool_and("success").over(Window.partitionBy("event_date"))
    )


def check_hourly_freshness(
    bronze: DataFrame,
    first_check: datetime,
    last_check: datetime,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Report the latest order timestamp and its freshness at each hourly check, per known region and for ``all``.

    Orders are bucketed by the first check at or after their timestamp, so the running maximum is computed over
    checks rather than individual orders.
    """
    check_index = -floor_div_interval(
        micros_between("event_ts", timestamp_literal(first_check)), HOUR
    )
    check_ts = unix_micros(timestamp_literal(first_check)) + greatest(
        check_index, lit(0)
    ) * to_micros(HOUR)
    max_event_ts = F.max("newest_event_ts").alias("newest_event_ts")
    latest_per_check = (
        bronze.filter(col("event_ts") <= timestamp_literal(last_check))
        .groupBy(
            timestamp_micros(check_ts).alias("check_ts"),
            when(col("region").isin(*REGIONS), col("region")).alias("region"),
        )
        .agg(F.max("event_ts").alias("newest_event_ts"))
        .filter(col("check_ts") <= timestamp_literal(last_check))
        .withColumn("region", explode(array_compact(array("region", lit("all")))))
    )
    checks = hourly_range(bronze.sparkSession, first_check, last_check, "check_ts")
    check_grid = checks.withColumn("region", explode(lit([*REGIONS, "all"])))
    age_micros = micros_between("newest_event_ts", "check_ts")
    return (
        union_all([check_grid, latest_per_check])
        .groupBy("check_ts", "region")
        .agg(max_event_ts)
        .withColumn(
            "newest_event_ts",
            F.max("newest_event_ts").over(
                Window.partitionBy("region").orderBy("check_ts")
            ),
        )
        .withColumns(
            {
                "age_seconds": floor_div_interval(age_micros, SECOND),
                "fresh": ifnull(age_micros <= to_micros(max_age), lit(False)),
            }
        )
    )
