"""Strict timestamp parsing and UTC calendar arithmetic.

All calculations use epoch microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    make_dt_interval,
    pmod,
    replace,
    timestamp_micros,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset, or return null for any other input."""
    return when(text.rlike(rf"\A{_DATE}T{_TIME}{_ZONE}\z"), text.try_cast("timestamp"))


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, or return null for any other input."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` as a UTC timestamp, or return null for any other input."""
    return when(
        text.rlike(rf"\A{_DATE} {_TIME}\z"),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def format_utc(ts: Column | str) -> Column:
    """Format ``ts`` as a UTC string. Inverse of :func:`parse_utc`."""
    seconds = unix_micros(ts).cast("decimal(19,0)") / to_micros(SECOND)
    ts_ntz = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + make_dt_interval(
        secs=seconds
    )
    return ts_ntz.cast("string")


def format_iso(ts: Column | str) -> Column:
    """Format ``ts`` as an ISO 8601 UTC string. Inverse of :func:`parse_iso_timestamp`."""
    return concat(replace(format_utc(ts), lit(" "), lit("T")), lit("Z"))


def to_micros(interval: timedelta) -> int:
    return interval // MICROSECOND


def format_duration(interval: timedelta) -> str:
    """Format ``interval`` as a duration string for Spark windows and watermarks."""
    return f"{to_micros(interval)} microseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. ``dt`` must be timezone-aware."""
    return timestamp_micros(lit(to_micros(dt - EPOCH)))


def date_literal(day: date | None) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years before 1000 and dates in the Gregorian cutover gap."""
    return lit(day.isoformat() if day else None).cast("date")


def shift_timestamp(ts: Column | str, interval: timedelta) -> Column:
    """Shift ``ts`` by exactly ``interval``, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(ts) + to_micros(interval))


def floor_div_interval(microseconds: Column, interval: timedelta) -> Column:
    """Divide ``microseconds`` by ``interval``, rounding toward negative infinity."""
    interval_micros = lit(to_micros(interval))
    return call_function(
        "div", microseconds - pmod(microseconds, interval_micros), interval_micros
    )


def period_number(ts: Column | str, interval: timedelta) -> Column:
    """Return the index of the ``interval``-sized period containing ``ts``, counted from the epoch."""
    return floor_div_interval(unix_micros(ts), interval)


def period_start(ts: Column | str, interval: timedelta) -> Column:
    """Floor ``ts`` to a multiple of ``interval``, such as the start of its UTC minute, hour or day."""
    return timestamp_micros(period_number(ts, interval) * to_micros(interval))


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def hourly_range(
    spark: SparkSession, start: datetime, end: datetime, output_col: str
) -> DataFrame:
    """Return one row per hour from ``start`` to ``end`` inclusive, in the column ``output_col``."""
    micros_df = spark.range(
        to_micros(start - EPOCH),
        to_micros(end - EPOCH) + 1,
        to_micros(HOUR),
        numPartitions=1,
    )
    return micros_df.select(timestamp_micros("id").alias(output_col))
