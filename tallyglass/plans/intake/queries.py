"""Profiling queries. Each takes a SparkSession and a directory of source tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyglass.concurrency import run_concurrently
from tallyglass.operators import joins, profiling
from tallyglass.operators.cleaning import nullify_sentinels
from tallyglass.operators.duplicates import count_row_and_key_duplicates
from tallyglass.operators.reshape import union_with_labels
from tallyglass.plans.intake import jobs
from tallyglass.sources.csv_files import (
    csv_path,
    infer_column_types,
    read_csv,
    write_csv,
)
from tallyglass.sources.scratch import new_scratch_path
from tallyglass.sources.tables import read_table, read_tables

# Expected unique key of each file-based source table.
FILE_KEYS = {
    "new_games": ["name", "platform", "year_of_release"],
    "rest_info": ["id"],
    "rest_price": ["id"],
    "bank_information": ["userid"],
    "clients_information": ["userid"],
}


def csv_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile CSV exports of the file sources in a scratch directory; return one row per column."""
    return jobs.run_profiles(
        spark, _export_as_csv(spark, data_dir), new_scratch_path(spark, "csv-profile")
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the file sources to CSV and infer each column's type from its values."""
    paths = _export_as_csv(spark, data_dir)

    def infer_types(name: str) -> DataFrame:
        return infer_column_types(nullify_sentinels(read_csv(spark, paths[name])))

    return union_with_labels(
        run_concurrently(spark, infer_types, FILE_KEYS), "table_name"
    )


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, columns, types and non-null counts of each file source."""
    return _profile_tables(
        spark, data_dir, FILE_KEYS, lambda df, _: profiling.profile_schema(df)
    )


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with missing values in each file source, by descending missing count."""
    return _profile_tables(
        spark, data_dir, FILE_KEYS, lambda df, _: profiling.profile_missing(df)
    )


def count_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and duplicate keys in each file source, ignoring ``row_id``."""

    def count_table_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return count_row_and_key_duplicates(df.drop("row_id"), keys)

    return _profile_tables(spark, data_dir, FILE_KEYS, count_table_duplicates)


def profile_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile value frequencies in candidate key columns to detect duplicates and hot keys."""
    columns = {
        "new_games": ["name"],
        "rest_info": ["name", "address"],
        "shop_orders": ["buyer_id"],
    }
    return _profile_tables(spark, data_dir, columns, profiling.profile_frequency)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for high-cardinality columns, where exact counts are expensive."""
    columns = {
        "shop_users": ["user_id"],
        "shop_orders": ["order_id", "buyer_id"],
        "new_games": ["name"],
        "rest_info": ["name", "address"],
    }
    return _profile_tables(spark, data_dir, columns, profiling.approx_cardinality)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join key coverage between the two venue tables and between the two bank tables."""
    pairs = {
        "venues": ("rest_info", "rest_price"),
        "bank": ("bank_information", "clients_information"),
    }
    coverage = {
        name: joins.profile_join_coverage(
            *read_tables(spark, data_dir, left, right), FILE_KEYS[left]
        )
        for name, (left, right) in pairs.items()
    }
    return union_with_labels(coverage, "join_name")


def _export_as_csv(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Write each file source to CSV with its column names as headers and return the paths."""
    csv_dir = new_scratch_path(spark, "csv")

    def export_table(name: str) -> str:
        write_csv(read_table(spark, data_dir, name), csv_path(csv_dir, name))
        return csv_path(csv_dir, name)

    return run_concurrently(spark, export_table, FILE_KEYS)


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    columns: Mapping[str, Sequence[str]],
    profile: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    profiles = {
        name: profile(read_table(spark, data_dir, name), columns[name])
        for name in columns
    }
    return union_with_labels(profiles, "table_name")
