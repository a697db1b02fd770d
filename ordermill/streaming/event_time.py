"""Watermarks that support any parseable event time, including times before the Unix epoch.

Spark's initial watermark is 1970-01-01, so stateful operators drop older rows as late, even from a backlog. Event
times are therefore shifted forward before watermarking and restored on output. The shift is a whole number of days,
which preserves window boundaries.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from ordermill.functions.times import DAY, format_duration, shift_timestamp

# Large enough to shift 0001-01-01 past the Unix epoch.
EVENT_TIME_SHIFT = 720_000 * DAY


def with_shifted_watermark(df: DataFrame, column: str, delay: timedelta) -> DataFrame:
    """Shift ``column`` forward by ``EVENT_TIME_SHIFT`` and set a watermark on it with the given ``delay``."""
    return df.withColumn(
        column, shift_timestamp(column, EVENT_TIME_SHIFT)
    ).withWatermark(column, format_duration(delay))


def restore_event_times(df: DataFrame, *columns: str) -> DataFrame:
    """Undo the event-time shift in ``columns`` derived from a :func:`with_shifted_watermark` column."""
    return df.withColumns(
        {column: shift_timestamp(column, -EVENT_TIME_SHIFT) for column in columns}
    )
