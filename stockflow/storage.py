"""Utilities for managing folders and staging intermediate results on the cluster's shared storage."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Materializes a DataFrame and returns a DataFrame that reads the stored copy.
MaterializeFn = Callable[[DataFrame], DataFrame]


class Folder:
    """A folder on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        )

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._fs.create(self._hadoop_path(self / name), False).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        target = self._hadoop_path(self / new_name)
        if self._fs.exists(target) or not self._fs.rename(
            self._hadoop_path(self / name), target
        ):
            raise OSError(f"Could not rename {self / name} to {new_name}.")


class NewFolder(Folder):
    """A folder with a generated unique name. The library only ever deletes folders of this type."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._location)


def parse_catalog_name(location: str) -> str | None:
    """Extract the name from ``catalog:<name>``. Return None for any other location, which is a folder path."""
    scheme, _, name = str(location).partition(":")
    return name if scheme == "catalog" else None


def literal(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[*?\[\]{}]", r"\\\g<0>", str(path))


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a path that must not exist yet, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(path))


def get_stored_columns(scan_df: DataFrame) -> list[str]:
    """Return the footer and partition columns of a Parquet scan's first file, or the scan's columns if it has no files.

    Unlike schema inference, this does not trigger a Spark job.
    """
    spark = scan_df.sparkSession
    files = scan_df._jdf.inputFiles()
    if not files:
        return scan_df.columns
    parquet = spark._jvm.org.apache.parquet.hadoop
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(files[0]))
    schema = (
        parquet.ParquetFileReader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getFileMetaData()
        .getSchema()
    )
    return [
        *map(schema.getFieldName, range(schema.getFieldCount())),
        *re.findall(r"/(\w+)=", files[0]),
    ]


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockflow-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output`` if given, otherwise a unique path on shared storage for this run."""
    if not output:
        output = NewFolder(spark, get_shared_root(spark), job).path
        logging.getLogger(__name__).info(
            "No output folder was given; writing to %s", output
        )
    return output


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` on shared storage until the application exits.

    The staged copy survives executor loss, truncates lineage and gives the planner accurate size statistics.
    """
    folder = NewFolder(rows.sparkSession, get_shared_root(rows.sparkSession), "stage")
    try:
        return store(rows, folder.path)
    finally:
        folder.remove_on_exit()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the staged copy when the context exits, even on error."""
    folder = NewFolder(rows.sparkSession, get_shared_root(rows.sparkSession), "stage")
    try:
        yield store(rows, folder.path)
    finally:
        folder.remove()


@contextmanager
def scratch() -> Iterator[MaterializeFn]:
    """Yield a function like :func:`stage` whose staged copies are all deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))
