"""Parquet tables with atomic overwrites and appends.

Overwriting a Parquet directory deletes it first, so a failed job loses the table and a job cannot
read the table it overwrites. Instead, each run writes a new directory (a load) and commits it by
creating an empty marker file::

    <table>/00000002-replace-<id>/rows/       the table's rows
    <table>/00000002-replace-<id>/rejected/   side outputs of the same run
    <table>/_published/00000002-replace-<id>

Rows can be partitioned, for example by month. A patch is a load that overwrites only the partitions it contains.

Concurrent writers are not supported. Superseded loads are left in place for in-flight readers;
:meth:`StoredTable.superseded` lists them for the storage retention job.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stockflow.storage import Folder, NewFolder, literal, store

ROWS = "rows"

# Outputs that have this column are partitioned by it. The column is omitted on read.
PARTITION_COLUMN = "part"


class Load(NewFolder):
    """The output directory of a single run."""

    def write(self, df: DataFrame, **side_outputs: DataFrame) -> DataFrame:
        """Write the main output and return it read back from storage. Side outputs are written concurrently."""
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self.write_output),
                    name,
                    output_df,
                )
                for name, output_df in side_outputs.items()
            ]
            written_df = self.write_output(ROWS, df)
        for future in futures:
            future.result()
        return written_df

    def write_output(self, name: str, df: DataFrame) -> DataFrame:
        """Write a single output and return it read back from storage."""
        if PARTITION_COLUMN not in df.columns:
            return store(df, self / name)
        df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(self / name)
        data_df = df.drop(PARTITION_COLUMN)
        if partition_paths := _list_partitions(self.spark, self / name).values():
            return self.spark.read.schema(data_df.schema).parquet(
                *map(literal, partition_paths)
            )
        return store(data_df.limit(0), f"{self / name}/{PARTITION_COLUMN}=empty")


class LoadStore:
    """A directory of loads in which only committed loads are visible."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._markers = Folder(spark, f"{self.path}/_published")

    def published(self) -> list[str]:
        return self._markers.names()

    def exists(self) -> bool:
        return bool(self.published())

    @contextmanager
    def new_load(self, label: str) -> Iterator[Load]:
        """Yield a new load, committing it on success and deleting it if the block raises."""
        load = Load(self.spark, self.path, label)
        try:
            yield load
        except BaseException:
            load.remove()
            raise
        self._marker_folder(load.name).touch(load.name)

    def _marker_folder(self, load_name: str) -> Folder:
        return self._markers

    def read_loads(self, load_names: list[str], output: str) -> DataFrame:
        return self._read_folders(
            [f"{self.path}/{name}/{output}" for name in load_names]
        )

    def _read_folders(self, paths: list[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return self.spark.read.parquet(*map(literal, paths))


class StoredTable(LoadStore):
    """A table consisting of its latest full overwrite and all subsequent append and patch loads."""

    def replace(self) -> AbstractContextManager[Load]:
        return self._next_load("replace")

    def append(self) -> AbstractContextManager[Load]:
        """Append a load without deduplicating against existing rows."""
        return self._next_load("append")

    def patch(self) -> AbstractContextManager[Load]:
        """Overwrite only the partitions present in the load. Unpartitioned outputs are overwritten in full."""
        return self._next_load("patch")

    def has_parts(self) -> bool:
        paths = self._folders(ROWS)
        return bool(paths) and all(
            key.startswith(f"{PARTITION_COLUMN}=") for key in paths
        )

    def has_output(self, output: str) -> bool:
        return bool(self._folders(output))

    def read(self, output: str = ROWS) -> DataFrame:
        return self._read_folders(self.locations(output))

    def read_parts(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions without scanning the others."""
        paths_by_key = self._folders(ROWS)
        paths = [
            paths_by_key[key]
            for partition in partitions
            if (key := f"{PARTITION_COLUMN}={partition}") in paths_by_key
        ]
        return self._read_folders(paths) if paths else self.read().limit(0)

    def locations(self, output: str = ROWS) -> list[str]:
        """Return an output's current directories, for tools that read the files directly."""
        return list(self._folders(output).values())

    def superseded(self) -> list[str]:
        """Return the paths of loads and main-output partitions that are no longer part of the table."""
        superseded_loads, active_loads = self._split()
        partition_paths = (
            path
            for name in active_loads
            for path in _list_partitions(
                self.spark, f"{self.path}/{name}/{ROWS}"
            ).values()
        )
        return [
            *(f"{self.path}/{name}" for name in superseded_loads),
            *sorted(set(partition_paths) - set(self.locations())),
        ]

    def _folders(self, output: str) -> dict[str, str]:
        """Return an output's current directories by key. A later directory supersedes one with the same key."""
        paths = {}
        for load_name in self._split()[1]:
            if Folder(
                self.spark, output_path := f"{self.path}/{load_name}/{output}"
            ).exists():
                load_paths = _list_partitions(self.spark, output_path) or {
                    "whole": output_path
                }
                paths |= (
                    {path: path for path in load_paths.values()}
                    if "-append-" in load_name
                    else load_paths
                )
        return paths

    def _split(self) -> tuple[list[str], list[str]]:
        load_names = self.published()
        last_replace_index = max(
            (index for index, name in enumerate(load_names) if "-replace-" in name),
            default=0,
        )
        return load_names[:last_replace_index], load_names[last_replace_index:]

    @contextmanager
    def _next_load(self, mode: str) -> Iterator[Load]:
        previous_loads = self.published()
        version = int(previous_loads[-1].partition("-")[0]) + 1 if previous_loads else 1
        with self.new_load(f"{version:08d}-{mode}") as load:
            yield load
            if self.published()[-1:] != previous_loads[-1:]:
                raise RuntimeError(
                    f"Another run changed {self.path} meanwhile; nothing was published."
                )


def _list_partitions(spark: SparkSession, path: str) -> dict[str, str]:
    return {
        name: f"{path}/{name}"
        for name in Folder(spark, path).names()
        if name.startswith(f"{PARTITION_COLUMN}=")
    }
