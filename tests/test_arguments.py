"""Tests that edge-case column names and arguments either work or fail fast at any table size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyglass.operators.duplicates import deduplicate_by_order
from tallyglass.operators.histograms import histogram_shared_bins
from tallyglass.operators.joins import attach
from tallyglass.operators.quantiles import FrequencyTable, exact_quantiles
from tallyglass.operators.ranking import with_row_number
from tallyglass.operators.summaries import describe_numeric
from tests.support import assert_rows_equal


def test_supports_group_columns_named_value_or_frequency(table, either_size):
    df = table(
        "value string, frequency int, x int", [("a", 1, 1), ("a", 1, 4), ("b", 1, 7)]
    )
    group_cols = ["value", "frequency"]
    expected = [("a", 1, 2.5), ("b", 1, 7.0)]
    assert_rows_equal(exact_quantiles(df, "x", {"median": 0.5}, group_cols), expected)
    assert_rows_equal(
        describe_numeric(df, "x", group_cols).select(*group_cols, "mean"), expected
    )


def test_supports_dots_in_key_column_names(table, either_size):
    df = table("`a.b` int, `c.d` int", [(1, 5), (1, 3), (2, 4)])
    assert_rows_equal(deduplicate_by_order(df, ["a.b"], ["c.d"]), [(1, 3), (2, 4)])
    assert_rows_equal(
        with_row_number(df, ["c.d"], ["a.b"]), [(1, 1, 3), (2, 1, 5), (1, 2, 4)]
    )


def test_lookup_join_preserves_columns_that_collide_with_internal_names(
    table, either_size
):
    df = table("key int, _salt int, _lookup_0 int", [(1, 2, 3)])
    joined_df = attach(df, table("key int, name string", [(1, "a")]), ["key"])
    assert_rows_equal(joined_df, [(1, 2, 3, "a")])


def test_rejects_fractional_weight(table, either_size):
    with pytest.raises(TypeError, match="integer"):
        FrequencyTable.of(
            table("x int, weight double", [(1, 0.5)]), "x", weight="weight"
        )


def test_rejects_fractional_bin_width(table):
    df = table("x double, class int", [(1.0, 0), (1.6, 0), (3.0, 1)])
    for width in (0.5, F.lit(1) / 2):
        with pytest.raises(TypeError, match="integer"):
            histogram_shared_bins(df, "x", width, "class")
