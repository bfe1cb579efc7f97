"""Grade and form input queries. Each takes a SparkSession and a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.operators import keyed_lists, tokens
from tallyglass.operators.histograms import equal_width_cells
from tallyglass.operators.reshape import inline_table
from tallyglass.plans.lists.grade_book import append_grades, open_grade_book
from tallyglass.sources.scratch import new_scratch_path
from tallyglass.sources.tables import read_table

# Placeholder that matches no student (Russian for "not in the grade book").
MISSING_STUDENT_NAME = "нет в журнале"


def append_keyed_values(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Load grades into a new grade book table in consecutive batches and return its contents."""
    grades = read_table(spark, data_dir, "grade_book")
    batch_expr = equal_width_cells(grades, ["row_id"], batches)["row_id"]
    table = open_grade_book(spark, new_scratch_path(spark, "grade-book"))
    for batch_number in range(batches):
        append_grades(table, grades.filter(batch_expr == batch_number), batch_number)
    return table.read()


def sum_and_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and product of each student's grades."""
    return keyed_lists.sum_and_product(
        read_table(spark, data_dir, "grade_book"), "name", "grades"
    )


def keyed_average(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return mean grades for ``names``, by default all students plus ``MISSING_STUDENT_NAME``."""
    grades = read_table(spark, data_dir, "grade_book")
    lookup_names = [MISSING_STUDENT_NAME] if names is None else names
    requested = inline_table(spark, [(name,) for name in lookup_names], "name string")
    if names is None:
        requested = requested.union(grades.select("name").dropna())
    averages = keyed_lists.keyed_average(grades, "name", "grades", requested)
    return averages.withColumnRenamed("average", "avg_grade")


def best_key_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student with the highest mean grade."""
    grades = read_table(spark, data_dir, "grade_book")
    top_student = keyed_lists.best_key_by_average(grades, "name", "grades", "row_id")
    return top_student.withColumnRenamed("average", "avg_grade")


def split_words_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each form entry and separate the integers from the other tokens."""
    entries = read_table(spark, data_dir, "typed_entries")
    return tokens.split_words_numbers(entries, "entry").select(
        "row_id", "words", "numbers"
    )


def distinct_until_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct integers entered in each session before the first negative integer."""
    entries = read_table(spark, data_dir, "typed_entries").filter(
        F.isnotnull("session_id")
    )
    return tokens.distinct_until_sentinel(entries, "entry", "row_id", ["session_id"])
