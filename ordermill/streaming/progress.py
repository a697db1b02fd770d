"""Convert Spark's streaming progress reports to rows, so job health can be queried like any other table."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from ordermill.functions.times import to_micros
from ordermill.sources.stores import Table
from ordermill.streaming.event_time import EVENT_TIME_SHIFT
from ordermill.streaming.runtime import Progress

_REPORT_SCHEMA = (
    "runId string, batchId long, name string, timestamp timestamp, numInputRows long, "
    "durationMs struct<triggerExecution: long, addBatch: long>, eventTime struct<watermark: timestamp>, "
    "stateOperators array<struct<operatorName: string, numRowsTotal: long, numRowsDroppedByWatermark: long>>"
)


def build_progress_df(
    spark: SparkSession, reports: Sequence[Progress], site: str
) -> DataFrame:
    """Convert reports to the ``batch_progress`` schema. The watermark is null until Spark sets one."""
    parsed = from_json(lit(json.dumps(reports)), f"array<struct<{_REPORT_SCHEMA}>>")
    return (
        spark.range(1, numPartitions=1)
        .select(inline(parsed), lit(site).alias("site"))
        .selectExpr(
            "runId AS run_id",
            "batchId AS batch_id",
            "site",
            "name AS query_name",
            "timestamp AS started_at",
            "numInputRows AS input_rows",
            "struct(durationMs.triggerExecution AS total_ms, durationMs.addBatch AS write_ms) AS durations",
            f"timestamp_micros(nullif(unix_micros(eventTime.watermark), 0) - {to_micros(EVENT_TIME_SHIFT)}) AS watermark_ts",
            "transform(stateOperators, s -> struct(s.operatorName AS store_name, s.numRowsTotal AS rows_held, "
            "s.numRowsDroppedByWatermark AS rows_dropped)) AS state_stores",
        )
    )


def get_observed_values(
    reports: Sequence[Progress], observation: str, metric: str
) -> list[int]:
    """Return the non-null values of an ``observe`` metric across the reported batches."""
    values = (
        report.get("observedMetrics", {}).get(observation, {}).get(metric)
        for report in reports
    )
    return [value for value in values if value is not None]


class HealthRecorder:
    """Upserts query progress reports into a table with the ``batch_progress`` schema."""

    def __init__(self, table: Table, site: str) -> None:
        self.table, self.site = table, site
        table.ensure()

    def record(self, spark: SparkSession, reports: Sequence[Progress]) -> None:
        if reports:
            self.table.upsert(build_progress_df(spark, reports, self.site))
