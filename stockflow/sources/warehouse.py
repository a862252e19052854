"""Read landing tables from a directory or the Spark catalog using explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stockflow.functions.dates import Period, serial_to_date, is_serial_in_period
from stockflow.schemas import ENCODED_TABLES, ORDER_SERIAL_COLUMNS, TABLE_SCHEMAS
from stockflow.sizes import estimate_size_in_bytes
from stockflow.sources.folders import UNLIMITED_FILE_AGE
from stockflow.sources.responses import parse_order_pages
from stockflow.storage import (
    Folder,
    parse_catalog_name,
    literal,
    stage,
    get_stored_columns,
)

_MIN_BYTES_PER_TASK = 96 << 10
_SPARK_SPLIT_THRESHOLD_BYTES = 4 << 20


class MissingColumnError(ValueError):
    """Raised when a source table is missing a required column."""


@dataclass(frozen=True)
class Warehouse:
    """Reader for tables in the catalog or at ``<folder>/<name>.parquet`` (a file or a directory of files).

    ``source`` is a directory, ``catalog:<database>``, or a mapping from table names to catalog names.
    A table that is missing a declared column is rejected, since Spark would read that column as nulls.

    Line tables get a date column for each serial date column; Spark prunes the ones a job does not use.
    Period filters are applied to the stored serial column, so that they are pushed down to the Parquet scan.
    """

    spark: SparkSession
    source: str | Mapping[str, str]

    def table(self, name: str) -> DataFrame:
        df = self._stored(name)
        return repartition_small_scan(df) if name in ENCODED_TABLES else df

    def listing_pages(self) -> DataFrame:
        """Parse the order listing pages once and stage the result."""
        return stage(parse_order_pages(self.table("order_pages")))

    def order_lines(self, shipped: Period | None = None) -> DataFrame:
        return _convert_serial_dates(
            self._within("order_lines", "ship_serial", shipped), **ORDER_SERIAL_COLUMNS
        )

    def inbound_lines(self, period: Period | None = None) -> DataFrame:
        return _convert_serial_dates(
            self._within("inbound_lines", "inbound_serial", period),
            inbound_date="inbound_serial",
            best_before="best_before_serial",
        )

    def return_lines(self, period: Period | None = None) -> DataFrame:
        lines_df = self._within("return_lines", "return_serial", period)
        return _convert_serial_dates(lines_df, return_date="return_serial")

    def line_tables(
        self, period: Period | None = None
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the inbound, order and return lines, in that order."""
        return (
            self.inbound_lines(period),
            self.order_lines(period),
            self.return_lines(period),
        )

    def snapshots(self) -> DataFrame:
        return self.table("stock_snapshots")

    def products(self) -> DataFrame:
        return self.table("products")

    def routes(self) -> DataFrame:
        return self.table("report_routes")

    def _within(
        self, name: str, serial_column: str, period: Period | None
    ) -> DataFrame:
        df = self.table(name)
        return (
            df.where(is_serial_in_period(col(serial_column), period)) if period else df
        )

    def _catalog_name(self, name: str) -> str | None:
        if isinstance(self.source, Mapping):
            return self.source[name]
        database = parse_catalog_name(self.source)
        return database and f"{database}.{name}"

    def _stored(self, name: str) -> DataFrame:
        if catalog_name := self._catalog_name(name):
            catalog_df = self.spark.table(catalog_name)
            df, actual_columns = (
                catalog_df.to(StructType.fromDDL(TABLE_SCHEMAS[name])),
                catalog_df.columns,
            )
        else:
            df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                literal(f"{self.source}/{name}.parquet")
            )
            actual_columns = get_stored_columns(df)
        if missing_columns := [
            column
            for column in df.columns
            if column not in map(str.lower, actual_columns)
        ]:
            raise MissingColumnError(
                f"Table {catalog_name or name} lacks the column {', '.join(missing_columns)}."
            )
        return df


@dataclass(frozen=True)
class WarehouseStreams(Warehouse):
    """Streaming variant of :class:`Warehouse` that reads each table as a file stream."""

    files_per_batch: int = 10_000

    def table(self, name: str) -> DataFrame:
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
        catalog_name = self._catalog_name(name)
        if (
            not catalog_name
            and not Folder(self.spark, f"{self.source}/{name}.parquet").exists()
        ):
            raise FileNotFoundError(f"There is no table {name} in {self.source}")
        schema = self._stored(name).schema
        if catalog_name:
            return reader.table(catalog_name).to(schema)
        # A file stream requires a directory or a glob. Braces make the path a glob that also matches a single file.
        return reader.schema(schema).parquet(
            f"{literal(self.source)}/{{{name}.parquet}}"
        )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that is expensive to decode but too small for Spark to split across cores.

    Inputs larger than a few megabytes per core are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_in_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _SPARK_SPLIT_THRESHOLD_BYTES
        else df
    )


def _convert_serial_dates(df: DataFrame, **serial_columns: str) -> DataFrame:
    return df.withColumns(
        {
            name: serial_to_date(col(serial_column))
            for name, serial_column in serial_columns.items()
        }
    )
