"""A persistent grade book table, loaded incrementally in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyglass.operators.keyed_lists import concatenate_lists
from tallyglass.sources.keyed_table import KeyedTable


def open_grade_book(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table at ``path``, which holds each student's first row ID and all their grades."""
    return KeyedTable(
        spark, path, "name string, first_row_id bigint, grades array<int>", ["name"]
    )


def append_grades(table: KeyedTable, batch: DataFrame, batch_number: int) -> None:
    """Upsert students, appending their grades in ``row_id`` order.

    Batch numbers must follow row order. Batches that were already merged are skipped, so an
    interrupted load is safe to retry.
    """
    incoming = batch.withColumnRenamed("row_id", "first_row_id")
    existing = table.read_keys(batch.select("name").distinct())
    updates = concatenate_lists(
        existing.unionByName(incoming), "name", "grades", "first_row_id"
    )
    table.merge(updates, batch_number)
