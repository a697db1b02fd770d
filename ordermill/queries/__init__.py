"""Predefined queries: functions that take ``(spark, data_dir)`` and run one job on a directory of input tables.

Queries write their output to a new subdirectory of ``spark.checkpoint.dir``. If a query has a plain SQL
equivalent, it is defined below the query as a constant named ``<QUERY_NAME>_SQL``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ordermill.queries import (
    fulfillment,
    ingest,
    insights,
    lake,
    marts,
    monitoring,
    quality,
    replays,
    serving,
    streams,
)

_MODULES = (
    ingest,
    streams,
    replays,
    lake,
    quality,
    marts,
    fulfillment,
    serving,
    monitoring,
    insights,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
