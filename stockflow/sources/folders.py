"""Batch and streaming reads of files in landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockflow.storage import literal

# By default, a file stream ignores files over a week older than the newest one, such as late-arriving copies.
UNLIMITED_FILE_AGE = "36500d"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_files(
    spark: SparkSession, path: str, pattern: str, stream: bool = False
) -> DataFrame:
    """Recursively read the files matching ``pattern``, returning ``path``, ``modified_at`` and ``content``."""
    reader = (
        (spark.readStream if stream else spark.read)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
    )
    files_df = reader.load(
        literal(path),
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return files_df.select(
        "path",
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )
