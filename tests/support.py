"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdtape import schemas

INPUT_TABLES = (
    schemas.RAW_SUBMISSIONS,
    schemas.RAW_COMMENTS,
    schemas.PRICE_FILES,
    schemas.POSTS,
    schemas.COMMENTS,
    schemas.STOCKS,
    schemas.POST_LINKS,
    schemas.PRICES,
    schemas.COHORTS,
    schemas.LEXICON,
    schemas.MODEL_WEIGHTS,
    schemas.CLASS_NAMES,
    schemas.CHAT_MESSAGES,
    schemas.LEXICON_PHRASES,
    schemas.TRANSFORMER_FILES,
)
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(table: schemas.Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_table_df(
    spark: SparkSession, table: schemas.Table, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return make_table_df(
        spark,
        schemas.Table("test", schema),
        (dict(zip(schema.names, row)) for row in rows),
    )


def write_lines(path: Path, *lines: dict | str) -> str:
    """Write lines to a text file, serialising dictionaries as JSON, and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            (line if isinstance(line, str) else json.dumps(line)) + "\n"
            for line in lines
        )
    )
    return str(path.parent)


@contextmanager
def unreadable(*stored_rows: DataFrame) -> Iterator[None]:
    """Temporarily corrupt the files containing these rows, so that any job that reads them fails."""
    file_uris = [
        uri for df in stored_rows for (uri,) in df.select(F.input_file_name()).collect()
    ]
    original_contents = {
        path: path.read_bytes()
        for path in (Path(unquote(urlparse(uri).path)) for uri in file_uris)
    }
    assert len(original_contents) >= len(stored_rows)
    for path in original_contents:
        path.write_bytes(b"garbled by the test")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def run_duckdb_query(data_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query against the tables in `data_dir` and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).df(date_as_object=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. This is the final plan once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same rows, ignoring order. Floats may differ by `tolerance`."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(map(tuple, actual), key=_sort_key)
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert rows_match, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB result of `query`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(actual, expected.fetchall())


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by strings and dates before numbers, so that floating-point noise doesn't reorder rows."""
    text_keys = [repr(value) if isinstance(value, str | date) else "" for value in row]
    numeric_keys = [
        round(value, 6) if isinstance(value, int | float) else -math.inf
        for value in row
    ]
    return text_keys, numeric_keys
