"""SparkSession configuration and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings improve performance and file portability; they do not affect results.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this encoding has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even when the next operator could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "ordermill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Values from ``spark-submit`` or ``settings`` override ``SESSION_DEFAULTS``.

    Jobs run unattended, so the Spark UI is disabled unless ``settings`` enables it.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, SESSION_DEFAULTS)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply the settings returned by :func:`get_unset_defaults` to the session."""
    for key, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(key, value)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` inside the ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to a few items concurrently, one thread each, so their small Spark jobs share the cluster.

    All actions finish before the first failure is raised. Threads inherit the caller's job group and tags.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda step: step(), steps)
