"""Spark catalog tables, for a warehouse that is queried by table name.

Each is an external Parquet table. New data is staged in a new directory and published with a single update
of the table's location.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill.model.tables import TableSpec
from ordermill.sources.filesystem import Folder
from ordermill.sources.stores import StagedWrite, Table


@dataclass(frozen=True)
class CatalogStore:
    """A store backed by an existing catalog database. Table files are stored under the database location."""

    spark: SparkSession
    database: str

    def table(self, spec: TableSpec) -> CatalogTable:
        return CatalogTable(self.spark, self.database, spec)


class CatalogTable(Table):
    """An external Parquet table in a :class:`CatalogStore`."""

    def __init__(self, spark: SparkSession, database: str, spec: TableSpec) -> None:
        self.spark, self.spec = spark, spec
        self.name = f"`{database}`.`{spec.name}`"
        self.path = f"{spark.catalog.getDatabase(database).locationUri}/{spec.name}"

    def ensure(self) -> None:
        if not self.spark.catalog.tableExists(self.name):
            Folder(self.spark, self.path).create("empty")
            self.spark.sql(
                f"CREATE TABLE {self.name} ({self.spec.ddl}) USING parquet LOCATION '{self.path}/empty'"
            )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def stage(self, df: DataFrame) -> StagedWrite:
        location = f"{self.path}/{uuid.uuid4().hex}"
        self.spec.conform(df).write.parquet(location)
        return StagedWrite(
            self.spark.read.schema(self.spec.ddl).parquet(location),
            lambda: self._point_at(location),
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` by rewriting the whole table. For frequent upserts, use a file-based or database table."""
        self.ensure()
        current_df = self.read().alias("current")
        updates_df = self.spec.conform(df).alias("changed")
        join_condition = [
            current_df[name].eqNullSafe(updates_df[name]) for name in self.spec.key
        ]
        self.replace(
            current_df.join(updates_df, join_condition, "left_anti").unionByName(
                updates_df
            )
        )

    def _point_at(self, location: str) -> None:
        self.ensure()
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{location}'")
