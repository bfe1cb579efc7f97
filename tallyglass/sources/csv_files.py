"""Read and write CSV files with a header row, where quoted fields may contain any character.

Multiline CSV files are not splittable, so each is parsed by a single task. Deliver such tables
as many files, as ``write_csv`` does. If no field contains a line break, pass ``multi_line=False``
so that Spark can split each file across tasks by size.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from tallyglass.concurrency import run_concurrently
from tallyglass.functions.columns import as_column
from tallyglass.functions.numbers import is_decimal_number, parse_integer, sum_or_zero
from tallyglass.functions.text import NULL_SENTINELS
from tallyglass.operators.cleaning import (
    nullify_sentinels,
    coerce_columns,
    snake_case,
    snake_case_columns,
)
from tallyglass.operators.ranking import with_row_number
from tallyglass.operators.reshape import aggregate_to_rows
from tallyglass.operators.staging import checkpoint, is_estimated_small, materialize
from tallyglass.sources.schemas import CSV_HEADERS, SCHEMAS
from tallyglass.sources.scratch import new_scratch_path
from tallyglass.sources.tables import read_table

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads unquoted empty fields, and any field equal to nullValue, as null. Using Unicode
# noncharacters as the marker distinguishes a quoted empty string from a missing value.
_NULL_MARKER = chr(0xFFFF) + chr(0xFDD0)

# Inferred column kinds and their Spark SQL types, ordered from narrowest to widest.
INFERRED_TYPES = {"integer": "bigint", "float": "double", "text": "string"}


def csv_path(base_dir: str, name: str) -> str:
    """Return the path of the named CSV file, or directory of CSV files, under ``base_dir``."""
    return posixpath.join(base_dir, f"{name}.csv")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new CSV directory that ``read_csv`` can read back losslessly."""
    df.write.csv(path, lineSep="\n", **_CSV_OPTIONS)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files, treating every column as a string if no schema is given.

    A header that does not match the schema is an error. Values that fail to parse become null.
    """
    return spark.read.csv(
        path,
        schema,
        enforceSchema=False,
        multiLine=multi_line,
        nullValue=_NULL_MARKER,
        **_CSV_OPTIONS,
    )


def read_source_csv(
    spark: SparkSession, base_dir: str, name: str, *, multi_line: bool = True
) -> DataFrame:
    """Read a source table from CSV with its declared types and snake_case column names.

    Columns may be in any order, and integers may be formatted like ``80.0``, as is common in
    exports of nullable columns. If a declared ``row_id`` is missing, it is generated from row order.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    path = csv_path(base_dir, name)
    headers = read_csv(spark, path, multi_line=multi_line).columns
    missing = set(schema.names) - set(map(snake_case, headers))
    if missing - {"row_id"}:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")

    types = {
        field.name: field.dataType for field in schema if field.name not in missing
    }
    int_types = {
        c: t.simpleString() for c, t in types.items() if isinstance(t, IntegralType)
    }
    read_schema = StructType()
    for header, column in zip(headers, map(snake_case, headers)):
        read_schema.add(
            header,
            StringType() if column in int_types else types.get(column, StringType()),
        )
    df = snake_case_columns(read_csv(spark, path, read_schema, multi_line=multi_line))
    df = (
        _with_line_numbers(df) if missing else _repartition_unsplittable(df, multi_line)
    )
    return coerce_columns(df, int_types).select(*schema.names)


def load_source_csvs(
    spark: SparkSession, base_dir: str, names: Sequence[str], *, multi_line: bool = True
) -> list[DataFrame]:
    """Read and materialize source CSVs so that repeated scans do not parse them again."""

    def load(name: str) -> DataFrame:
        return materialize(
            read_source_csv(spark, base_dir, name, multi_line=multi_line)
        )

    return list(run_concurrently(spark, load, names).values())


def export_sources(spark: SparkSession, source_dir: str, names: Sequence[str]) -> str:
    """Export source tables to CSV with their original headers and return the output directory."""
    output_dir = new_scratch_path(spark, "csv")

    def export(name: str) -> None:
        df = read_table(spark, source_dir, name)
        write_csv(df.toDF(*_get_headers(name, df.columns)), csv_path(output_dir, name))

    run_concurrently(spark, export, names)
    return output_dir


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer each string column's ``kind`` from all of its values: 'integer', 'float' or 'text'.

    The result also includes ``row_count``, the non-null count (``present``) and, for text columns,
    the total character count (``chars``).
    """
    column_stats = [
        {
            "column_name": F.lit(name),
            "widest": F.max(_inferred_type_index(as_column(name))),
            "row_count": F.count("*"),
            "present": F.count(as_column(name)),
            "chars": sum_or_zero(F.length(as_column(name))),
        }
        for name in df.columns
    ]
    kind = F.coalesce(
        F.get(F.lit(list(INFERRED_TYPES)), F.col("widest")), F.lit("text")
    )
    return aggregate_to_rows(df, column_stats).select(
        "column_name",
        kind.alias("kind"),
        "row_count",
        "present",
        F.when(kind == "text", F.col("chars")).alias("chars"),
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    missing_words: Sequence[str] = NULL_SENTINELS,
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files, inferring each column's type from all of its values.

    Unlike Spark's schema inference, this supports multiple null sentinels and does not parse
    ``81d`` as a number.
    """
    raw_df = read_csv(spark, path, multi_line=multi_line)
    repartitioned_df = _repartition_unsplittable(raw_df, multi_line)
    df = nullify_sentinels(repartitioned_df, missing_words)
    if repartitioned_df is not raw_df:
        # Checkpoint so that the cast does not repeat the low-parallelism parse and the shuffle.
        df = checkpoint(df)
    kinds = infer_column_types(df).select("column_name", "kind").collect()
    return df.withColumns(
        {name: as_column(name).cast(INFERRED_TYPES[kind]) for name, kind in kinds}
    )


def _repartition_unsplittable(df: DataFrame, multi_line: bool) -> DataFrame:
    """Repartition a scan of a few large unsplittable files to parallelize type conversion."""
    if not multi_line or is_estimated_small(df):
        return df
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions)
        if 2 * len(df.inputFiles()) < num_partitions
        else df
    )


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``row_id`` ordered by file name and line. This also repartitions the rows."""
    sort_keys = {
        "_file": F.input_file_name(),
        "_split": F.input_file_block_start(),
        "_line": F.monotonically_increasing_id(),
    }
    return with_row_number(
        df.withColumns(sort_keys), list(sort_keys), position="row_id"
    ).drop(*sort_keys)


def _inferred_type_index(value: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of a value's narrowest type, or null for a null value."""
    is_integer = parse_integer(value).isNotNull()
    is_number = is_decimal_number(value)
    return F.when(is_integer, 0).when(is_number, 1).when(value.isNotNull(), 2)


def _get_headers(name: str, columns: Sequence[str]) -> Sequence[str]:
    return CSV_HEADERS[name].split(",") if name in CSV_HEADERS else columns
