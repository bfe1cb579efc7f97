"""Shared test helpers, including DuckDB reference queries and approximate row comparison."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyglass.operators.staging import SMALL_TABLE_BYTES
from tallyglass.plans.sql_statements import load_sql
from tallyglass.sources.schemas import SCHEMAS

# Disable small-table optimizations so that tiny test inputs exercise the large-table code paths.
LARGE_TABLE_CONF = {
    SMALL_TABLE_BYTES: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
}


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def run_named_sql_as_pandas(data_dir: str, query_name: str) -> pd.DataFrame:
    """Run a named SQL query in DuckDB and return the result as a pandas DataFrame."""
    columns, rows = run_sql(data_dir, load_sql(query_name))
    return pd.DataFrame(rows, columns=columns)


def compute_exact_kde(values: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Compute a Gaussian KDE with Scott's bandwidth, evaluating every kernel at each grid point."""
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    return kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    columns, rows = run_sql(data_dir, load_sql(query_name))
    assert result_df.columns == columns
    assert_rows_equal(result_df, rows)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert is_equal, f"found {actual_row!r:.400}, wanted {expected_row!r:.400}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def load_result_types() -> dict[str, list[str]]:
    """The column types that users of each query rely on, from ``result_types.txt``."""
    lines = Path(__file__).with_name("result_types.txt").read_text().splitlines()
    return {name: types for name, *types in map(str.split, lines)}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def with_read_count(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def write_sources(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables to ``data_dir`` and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the source table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    """Order by non-float values, then rounded floats, using full precision only to break ties."""
    exact = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded = [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]
    return exact, rounded, [value for value in row if isinstance(value, float)]


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
