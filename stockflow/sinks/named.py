"""Sink for tables registered in the Spark catalog.

As with :class:`StoredTable`, each run first writes to a new directory. An overwrite then updates the table
location in one catalog operation, so a job can read the table it overwrites and a failed job changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from stockflow.sinks.tables import PARTITION_COLUMN, ROWS, Load, StoredTable
from stockflow.storage import parse_catalog_name


class _UnpartitionedLoad(Load):
    def write_output(self, name: str, df: DataFrame) -> DataFrame:
        return super().write_output(name, df.drop(PARTITION_COLUMN))


class CatalogTable:
    """An unpartitioned Parquet table. The latest run's side outputs are exposed as ``<name>_<output>`` views."""

    def __init__(self, spark: SparkSession, name: str):
        if not all(part.isidentifier() for part in name.split(".")):
            raise ValueError(f"{name!r} is not a plain table name.")
        self.spark, self.name = spark, name

    def exists(self) -> bool:
        return self.has_output(ROWS)

    def has_parts(self) -> bool:
        return False

    def has_output(self, output: str) -> bool:
        return self.spark.catalog.tableExists(self._name_of(output))

    def read(self, output: str = ROWS) -> DataFrame:
        return self.spark.table(self._name_of(output))

    @contextmanager
    def replace(self) -> Iterator[Load]:
        with self._new_load() as load:
            yield load
            self._point_at(load / ROWS)

    @contextmanager
    def append(self) -> Iterator[Load]:
        """Append the load's rows without deduplicating against existing rows."""
        with self._new_load() as load:
            yield load
            self.spark.read.parquet(load / ROWS).write.saveAsTable(
                self.name, "parquet", "append"
            )

    def _name_of(self, output: str) -> str:
        return self.name if output == ROWS else f"{self.name}_{output}"

    def _point_at(self, location: str) -> None:
        if not self.exists():
            self.spark.catalog.createTable(self.name, location, "parquet")
            return
        is_partitioned = any(
            column.isPartition for column in self.spark.catalog.listColumns(self.name)
        )
        if is_partitioned or set(self.read().dtypes) != set(
            self.spark.read.parquet(location).dtypes
        ):
            raise ValueError(
                f"{self.name} is partitioned or has other columns than the rows that should replace it."
            )
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location!r}")
        self.spark.catalog.refreshTable(self.name)

    @contextmanager
    def _new_load(self) -> Iterator[Load]:
        database, _, table = self.name.rpartition(".")
        db_location = unquote(
            self.spark.catalog.getDatabase(
                database or self.spark.catalog.currentDatabase()
            ).locationUri
        )
        load = _UnpartitionedLoad(self.spark, f"{db_location}/{table}-loads", "load")
        try:
            yield load
        except BaseException:
            load.remove()
            raise
        for output in set(load.names()) - {ROWS}:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._name_of(output)} AS SELECT * FROM parquet.`{load / output}`"
            )


def open_table(spark: SparkSession, target: str) -> StoredTable | CatalogTable:
    """Return a catalog table for a ``catalog:<name>`` target, otherwise the table stored at that path."""
    table_name = parse_catalog_name(target)
    return CatalogTable(spark, table_name) if table_name else StoredTable(spark, target)
