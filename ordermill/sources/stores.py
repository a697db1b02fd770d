"""Table and store interfaces shared by the file and database backends."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.functions.times import timestamp_literal
from ordermill.model.tables import TableSpec


@dataclass(frozen=True)
class StagedWrite:
    """Table data that is written and can be validated, but is not visible to readers until published."""

    rows: DataFrame
    publish: Callable[[], None]


class Table(ABC):
    """A table with atomic writes. Supports one writer at a time."""

    spec: TableSpec

    @abstractmethod
    def ensure(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the published rows."""

    @abstractmethod
    def stage(self, rows: DataFrame) -> StagedWrite:
        """Stage a full overwrite of the table without publishing it."""

    @abstractmethod
    def upsert(self, rows: DataFrame) -> None:
        """Update rows with matching keys and insert the rest. This operation is idempotent."""

    def replace(self, rows: DataFrame) -> None:
        self.stage(rows).publish()

    def read_since(self, start_time: datetime) -> DataFrame:
        """Read the published rows whose ``daily_by`` value is at or after ``start_time``."""
        return self.read().filter(
            col(self.spec.daily_by) >= timestamp_literal(start_time)
        )


class Store(Protocol):
    """A set of named tables."""

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table described by ``spec``, which may not exist yet."""
