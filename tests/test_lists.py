"""Tests for keyed lists and text entry parsing, with hand-computed expected results."""

from __future__ import annotations

import pytest

from tallyglass.operators import keyed_lists, tokens
from tallyglass.plans.lists import queries
from tallyglass.plans.lists.grade_book import append_grades, open_grade_book
from tallyglass.sources.schemas import SCHEMAS
from tests.support import assert_matches_sql, assert_rows_equal, write_sources


def test_append_is_independent_of_batch_boundaries(spark, awkward_dir):
    result_df = queries.append_keyed_values(spark, awkward_dir, batches=4)
    assert_matches_sql(result_df, awkward_dir, "append_keyed_values")


def test_batch_replay_is_idempotent(spark, table, tmp_path):
    grade_book = open_grade_book(spark, str(tmp_path))
    first_df = table(
        SCHEMAS["grade_book"], [(2, "a", [3, None]), (1, "a", [5]), (3, "b", None)]
    )
    second_df = table(SCHEMAS["grade_book"], [(4, "a", [5]), (5, None, [2])])
    for batch_id, batch_df in [(0, first_df), (1, second_df), (1, second_df)]:
        append_grades(grade_book, batch_df, batch_id)
    assert_rows_equal(grade_book.read(), [("a", 1, [5, 3, None, 5]), ("b", 3, [])])


def test_concatenate_lists_preserves_order_for_hot_key(table, either_size):
    rows = [(step * 100_000, "hot", [step, None]) for step in range(-20, 20)]
    grades_df = table(SCHEMAS["grade_book"], reversed(rows)).repartition(3)
    result_df = keyed_lists.concatenate_lists(grades_df, "name", "grades", "row_id")
    assert_rows_equal(
        result_df, [("hot", -2_000_000, [grade for row in rows for grade in row[2]])]
    )


def test_keyed_average_deduplicates_requested_keys(spark, tmp_path):
    data_dir = write_sources(
        tmp_path, grade_book=[(1, "a", [2]), (2, "a", [5, 5]), (3, "b", [])]
    )
    result_df = queries.keyed_average(spark, data_dir, ["a", "a", "b", "A"])
    assert_rows_equal(
        result_df, [("a", True, 4.0), ("b", True, 0.0), ("A", False, 0.0)]
    )


def test_product_with_zero_factor_is_zero_despite_overflow(table):
    fives = [5] * 500
    rows = [
        (1, "huge", fives),
        (2, "zeroed", fives),
        (3, "zeroed", [0]),
        (4, "none", [None]),
    ]
    result_df = keyed_lists.sum_and_product(
        table(SCHEMAS["grade_book"], rows), "name", "grades"
    )
    assert_rows_equal(
        result_df,
        [("huge", 500, 2500, None), ("zeroed", 501, 2500, 0.0), ("none", 0, 0, 0.0)],
    )


def test_best_key_compares_averages_beyond_double_precision(table):
    max_int = 2**31 - 1
    rows = [
        (1, "close", [max_int] * 5000 + [max_int - 1]),
        (2, "best", [max_int] * 5001 + [max_int - 1]),
    ]
    assert len({sum(grades) / len(grades) for _, _, grades in rows}) == 1
    df = table(SCHEMAS["grade_book"], rows)
    assert (
        keyed_lists.best_key_by_average(df, "name", "grades", "row_id").first().name
        == "best"
    )


def test_distinct_until_sentinel_stops_at_first_negative_integer(table, either_size):
    sessions = {
        1: ["3", " +07 ", "-2.5", "3", "-0", "-1", "9"],
        2: ["-5", "4"],
        3: ["words", None],
    }
    rows = [
        (i, key, entry)
        for key, lines in sessions.items()
        for i, entry in enumerate(lines)
    ]
    entries_df = table(SCHEMAS["typed_entries"], reversed(rows))
    result_df = tokens.distinct_until_sentinel(
        entries_df, "entry", "row_id", ["session_id"]
    )
    assert_rows_equal(result_df, [(1, [0, 7, 3, 0]), (2, [0]), (3, [0])])


def test_concatenate_lists_rejects_non_integer_order_column(table, either_size):
    df = table("at timestamp, name string, grades array<int>", [(None, "a", [1])])
    with pytest.raises(TypeError, match="integer"):
        keyed_lists.concatenate_lists(df, "name", "grades", "at")
