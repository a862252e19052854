"""Helpers for writing, reading and comparing small test tables."""

import math
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stockflow.schemas import TABLE_SCHEMAS
from stockflow.statements import prepend_views

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

DEFAULT_TIMESTAMP = datetime(2024, 6, 1, 12)


def serial(day):
    return float((date.fromisoformat(str(day)) - date(1899, 12, 30)).days)


def write_tables(data_dir, **tables):
    """Append dict rows to each given table as a Parquet file. Missing fields are null; other tables start empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (field, _ARROW_TYPES[dtype])
            for field, dtype in map(str.split, ddl.split(","))
        )
        path = Path(data_dir) / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            part_file = path / f"part-{len(list(path.iterdir())):03d}.parquet"
            pq.write_table(
                pa.Table.from_pylist(list(tables.get(name, [])), schema), part_file
            )
    return str(data_dir)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, query, add_views=True):
    """Run a DuckDB query against a data directory and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.execute(prepend_views(query) if add_views else query)
        return [column[0] for column in result.description], result.fetchall()


def to_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset, rounding floats to ten significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.10g}")
        return value

    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(normalize, row)) for row in rows)
