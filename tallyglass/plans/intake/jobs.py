"""Profiling jobs for CSV files with unknown schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.functions.labels import map_labels
from tallyglass.functions.numbers import percent
from tallyglass.operators import profiling
from tallyglass.operators.cleaning import snake_case_columns
from tallyglass.operators.duplicates import count_duplicates
from tallyglass.operators.histograms import histogram_all_columns
from tallyglass.operators.reshape import union_with_labels
from tallyglass.operators.staging import materialize
from tallyglass.operators.summaries import describe_numeric
from tallyglass.plans.reporting import log_check
from tallyglass.sources.csv_files import INFERRED_TYPES, read_csv_inferred
from tallyglass.sources.tables import write_table, write_tables

_COLUMN_KEYS = ["table_name", "column_name"]


def run_profile(
    spark: SparkSession, csv_path: str, output_dir: str, *, multi_line: bool = True
) -> DataFrame:
    """Infer a CSV file's schema and write its data with null, duplicate and distribution profiles.

    Returns the saved schema profile.
    """
    typed_df = snake_case_columns(
        read_csv_inferred(spark, csv_path, multi_line=multi_line)
    )
    df = write_table(typed_df, output_dir, "typed_rows")
    text_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    numeric_columns = [name for name in df.columns if name not in text_columns]
    profiles = {
        "columns": lambda: profiling.profile_schema(df),
        "missing_values": lambda: profiling.profile_missing(df),
        "repeated_rows": lambda: count_duplicates(df, df.columns),
    }
    if text_columns:
        profiles["text_summary"] = lambda: profiling.describe_text(df, text_columns)
        profiles["spellings"] = lambda: profiling.profile_spellings(df, text_columns)
    if numeric_columns:
        profiles["numeric_summary"] = lambda: profiling.describe_numbers(
            df, numeric_columns
        )
        profiles["histograms"] = lambda: histogram_all_columns(df)
    return write_tables(spark, output_dir, profiles)["columns"]


def run_profiles(
    spark: SparkSession,
    csv_paths: Mapping[str, str],
    output_dir: str,
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Infer schemas for several CSV inputs and write their data with a combined column profile.

    Also writes the count and percentage of each text value, and duplicate row counts per input.
    Overwrites previous output and returns the saved profile.
    """
    readers = {
        f"typed_{name}": partial(read_csv_inferred, spark, path, multi_line=multi_line)
        for name, path in csv_paths.items()
    }
    typed_tables = dict(
        zip(csv_paths, write_tables(spark, output_dir, readers).values())
    )
    counts_by_table = {
        name: profiling.count_column_values(df) for name, df in typed_tables.items()
    }
    kind = map_labels(
        "data_type", {data_type: kind for kind, data_type in INFERRED_TYPES.items()}
    )
    counts = materialize(
        union_with_labels(counts_by_table, "table_name").withColumn("kind", kind)
    )
    profile = write_table(_profile_columns(counts), output_dir, "column_profile")
    details = {
        "text_values": lambda: _profile_text_values(counts, profile),
        "repeated_rows": lambda: _profile_duplicates(typed_tables, profile),
    }
    log_check(
        "repeated_rows", write_tables(spark, output_dir, details)["repeated_rows"]
    )
    return profile


def _profile_columns(counts: DataFrame) -> DataFrame:
    is_not_null = F.isnotnull("value")
    is_text = F.col("kind") == "text"
    n = F.col("n")
    most_frequent = F.min(F.when(is_not_null & is_text, F.struct(-n, "value")))
    column_stats = counts.groupBy(*_COLUMN_KEYS, "kind").agg(
        F.sum(n).alias("row_count"),
        F.sum(F.when(~is_not_null, n)).alias("missing"),
        F.count("value").alias("distinct_values"),
        most_frequent["value"].alias("top_value"),
        F.zeroifnull(F.max(F.when(is_not_null, n))).alias("top_count"),
    )
    numeric_value = F.col("value").try_cast("double")
    numeric_stats = describe_numeric(
        counts.filter(~is_text), numeric_value, _COLUMN_KEYS, weight="n"
    )
    stat_names = ["mean", "std", "min_value", "q1", "median", "q3", "max_value"]
    return column_stats.join(
        numeric_stats.select(*_COLUMN_KEYS, *stat_names), _COLUMN_KEYS, "left"
    )


def _profile_duplicates(
    tables: Mapping[str, DataFrame], profile: DataFrame
) -> DataFrame:
    # A table with a unique column (treating null as a value) has no duplicate rows, so skip its scan.
    unique_columns = profile.filter("top_count <= 1 and missing <= 1").select(
        "table_name"
    )
    tables_with_unique_key = {row.table_name for row in unique_columns.collect()}
    duplicate_counts = {
        name: count_duplicates(
            df.limit(0) if name in tables_with_unique_key else df, df.columns
        )
        for name, df in tables.items()
    }
    return union_with_labels(duplicate_counts, "table_name")


def _profile_text_values(counts: DataFrame, profile: DataFrame) -> DataFrame:
    # The profile has only one row per column, so it is small enough to broadcast.
    row_counts = F.broadcast(profile.select(*_COLUMN_KEYS, "row_count"))
    text_counts = counts.filter("kind = 'text' and n > 0").join(
        row_counts, _COLUMN_KEYS
    )
    return text_counts.select(
        *_COLUMN_KEYS, "value", "n", percent("n", "row_count").alias("percent")
    )
