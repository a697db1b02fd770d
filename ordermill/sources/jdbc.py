"""Serving tables in a SQL database.

Executors write new rows to a staging table in parallel. A single database transaction then moves them
into the target table, so no rows pass through the driver and no statement sees a partial update.
Reads are range-partitioned on a key column, with one statement per partition. All statements are standard SQL.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ordermill.model.tables import TableSpec
from ordermill.sources.stores import StagedWrite, Table

# Spark-to-SQL type mapping, for the types whose names differ.
COLUMN_TYPES = {
    "string": "VARCHAR(32000)",
    "double": "DOUBLE PRECISION",
    "long": "BIGINT",
}

# Column types that Spark can use to range-partition a JDBC read.
_RANGE_PARTITION_TYPES = ("date", "timestamp", "int", "bigint")


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


@dataclass(frozen=True)
class JdbcStore:
    """A JDBC database. ``properties`` holds credentials and other settings; ``types`` overrides ``COLUMN_TYPES``."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    types: Mapping[str, str] = field(default_factory=dict)
    max_connections: int = 8

    def table(self, spec: TableSpec) -> JdbcTable:
        return JdbcTable(self, spec)

    def has_table(self, table_name: str) -> bool:
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), table_name, None
            )
            # getTables treats the name as a pattern in which an underscore matches any character.
            return any(
                result_set.getString("TABLE_NAME") == table_name
                for _ in iter(result_set.next, False)
            )

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


class JdbcTable(Table):
    """A table in a :class:`JdbcStore`, with ``spec.key`` as its primary key."""

    def __init__(self, store: JdbcStore, spec: TableSpec) -> None:
        if not spec.key:
            raise ValueError(f"{spec.name} needs a key to be served from a database")
        self.store, self.spec = store, spec

    def ensure(self) -> None:
        if not self.store.has_table(self.spec.name):
            self._create(self.spec.name, self.spec.key)

    def read(self) -> DataFrame:
        return self._read(self.spec.name)

    def stage(self, rows: DataFrame) -> StagedWrite:
        """Rows that are never published stay in their staging table, for a look at what was wrong."""
        staging_table = self._load(rows)
        return StagedWrite(
            self._read(staging_table),
            lambda: self._take_over(staging_table, replacing="1 = 1"),
        )

    def upsert(self, rows: DataFrame) -> None:
        staging_table = self._load(rows)
        join_condition = " AND ".join(
            f'"{self.spec.name}"."{name}" = s."{name}"' for name in self.spec.key
        )
        self._take_over(
            staging_table,
            replacing=f'EXISTS (SELECT 1 FROM "{staging_table}" s WHERE {join_condition})',
        )

    def _take_over(self, staging_table: str, replacing: str) -> None:
        columns = _quote_identifiers(self.spec.columns)
        self.store.execute(
            f'DELETE FROM "{self.spec.name}" WHERE {replacing}',
            # Deduplicate, because a task that is retried after committing writes its rows twice.
            f'INSERT INTO "{self.spec.name}" ({columns}) SELECT DISTINCT {columns} FROM "{staging_table}"',
            f'DROP TABLE "{staging_table}"',
        )

    def _create(self, table_name: str, primary_key: tuple[str, ...] = ()) -> None:
        sql_types = {**COLUMN_TYPES, **self.store.types}
        definitions = [
            f'"{column}" {sql_types.get(data_type, data_type.upper())}{" NOT NULL" if column in primary_key else ""}'
            for column, data_type in self.spec.columns.items()
        ]
        if primary_key:
            definitions.append(f"PRIMARY KEY ({_quote_identifiers(primary_key)})")
        self.store.execute(f'CREATE TABLE "{table_name}" ({", ".join(definitions)})')

    def _load(self, rows: DataFrame) -> str:
        self.ensure()
        staging_table = f"{self.spec.name}_staged_{uuid.uuid4().hex[:8]}"
        self._create(staging_table)
        writer = self.spec.conform(rows).repartition(self.store.max_connections).write
        writer.jdbc(
            self.store.url, f'"{staging_table}"', "append", dict(self.store.properties)
        )
        return staging_table

    def _read(self, table_name: str) -> DataFrame:
        reader = self.store.spark.read.options(**self._ranges(table_name))
        return self.spec.conform(
            reader.jdbc(
                self.store.url,
                f'"{table_name}"',
                properties=dict(self.store.properties),
            )
        )

    def _ranges(self, table_name: str) -> dict[str, str | int]:
        """Return options to partition a read by key range. The outer ranges are unbounded, so no rows are missed."""
        column = next(
            (
                column
                for column in self.spec.key
                if self.spec.columns[column] in _RANGE_PARTITION_TYPES
            ),
            None,
        )
        if column is None:
            return {}
        bounds_query = f'(SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM "{table_name}") extremes'
        bounds_df = self.store.spark.read.jdbc(
            self.store.url, bounds_query, properties=dict(self.store.properties)
        )
        low, high = bounds_df.selectExpr("string(low)", "string(high)").first()
        if low is None:
            return {}
        num_partitions = self.store.max_connections
        return {
            "partitionColumn": column,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": num_partitions,
        }
