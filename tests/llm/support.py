"""Helpers for building small test corpora. All text, addresses and personal data in these tests are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key",
    "ROW_KEY_",
    "spans",
    "spans_candidates",
    "size",
    "group",
    "label",
    "seed",
    "host",
    "path",
    "vector",
    "lists",
    "payload",
    "digest",
    "words",
    "kept",
    "thread",
    "number",
    "levels",
    "vote",
    "id",
    "odd.name",
)


def make_df(spark, rows, schema, add_conflicts=True):
    """Build a DataFrame with up to three partitions, by default adding columns that collide with internal names."""
    schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    df = spark.createDataFrame(table, schema).coalesce(3)
    return df.withColumns(
        {
            name: lit("mine")
            for name in CONFLICTING_COLUMNS
            if add_conflicts and name not in schema.names
        }
    )


def documents(spark, rows):
    return make_df(spark, rows, "doc_id long, text string")


def words(count, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}é" for _ in range(count)]


def replace_words(original, *positions):
    """Return a copy of the word list with the words at ``positions`` replaced by different ones."""
    return [
        f"{word}x{'x'.join(map(str, positions))}" if i in positions else word
        for i, word in enumerate(original)
    ]


def run_duckdb_query(folder, query):
    """Run a DuckDB query against the corpus tables in a data folder and return its rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{Path(folder) / name}.parquet'")
        return conn.execute(query).fetchall()
