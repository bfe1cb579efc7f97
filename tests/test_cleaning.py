"""Tests for renaming, downcasting, deduplication, imputation and lookups on hand-computed cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyglass.operators import cleaning, duplicates, imputation, joins
from tallyglass.operators.staging import stage
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("CreditCard", "credit_card"),
        ("YearOfFirstOrder", "year_of_first_order"),
        ("Year of  Release ", "year_of_release"),
        ("NA sales", "na_sales"),
        ("HTTPStatus", "http_status"),
        ("estimated_salary", "estimated_salary"),
    ],
)
def test_snake_case(name, expected):
    assert cleaning.snake_case(name) == expected


def test_snake_case_rejects_name_collisions(table):
    with pytest.raises(ValueError, match="last_name"):
        cleaning.snake_case_columns(table("LastName string, last_name string", []))


def test_normalize_columns_can_preserve_case(table):
    df = table("a string, b string", [(" Two\tWords ", " Two\tWords ")])
    normalized_df = cleaning.normalize_columns(df, ["a"], lower=False)
    assert_rows_equal(normalized_df, [("Two Words", " Two\tWords ")])


def test_coerce_columns_returns_null_for_invalid_values(table):
    df = table(
        "small string, day string", [("127.0", "2024-02-29"), ("128", "2023-02-29")]
    )
    typed_df = cleaning.coerce_columns(df, {"small": "tinyint", "day": "date"})
    assert typed_df.dtypes == [("small", "tinyint"), ("day", "date")]
    assert_rows_equal(
        typed_df.select("small", F.year("day")), [(127, 2024), (None, None)]
    )


def test_downcast_selects_narrowest_type_and_preserves_values(table):
    rows = [
        (-128, -129, 0, 0, None),
        (127, 0, 32768, 2**31, None),
        (None, None, None, None, None),
    ]
    df = table("a long, b long, c long, d long, e long", rows)
    downcast_df = cleaning.downcast_integers(df, df.columns)
    dtypes = [dtype for _, dtype in downcast_df.dtypes]
    assert dtypes == ["tinyint", "smallint", "int", "bigint", "tinyint"]
    assert_rows_equal(downcast_df, rows)


@pytest.fixture(scope="module")
def lines(table):
    rows = [
        (4, "a", 7),
        (2, "a", 7),
        (1, "a", None),
        (3, None, 1),
        (5, None, 2),
        (6, "b", None),
    ]
    return table("row_id long, key string, score int", rows).repartition(3)


def test_deduplication_treats_null_keys_as_equal(lines):
    def collect_row_ids(df):
        return sorted(row.row_id for row in df.collect())

    assert collect_row_ids(duplicates.keep_first(lines, ["key"])) == [1, 3, 6]
    assert collect_row_ids(duplicates.keep_last(lines, ["key"])) == [4, 5, 6]
    assert collect_row_ids(
        duplicates.deduplicate_by_order(lines, ["key"], [F.desc("score"), "row_id"])
    ) == [2, 5, 6]
    assert_rows_equal(duplicates.count_duplicates(lines, ["key"]), [(3, 2, False)])


def test_duplicate_audit_identifies_retained_row(lines, either_size):
    audit_df = duplicates.audit_duplicates(lines, ["key"], "score").drop("key", "score")
    assert_rows_equal(
        audit_df,
        [
            (1, 3, 2, False),
            (2, 3, 2, True),
            (4, 3, 2, False),
            (3, 2, 5, False),
            (5, 2, 5, True),
        ],
    )


def test_imputation_uses_fallback_instead_of_group_statistic_for_null_keys(
    table, either_size
):
    df = table(
        "g string, x double",
        [
            ("a", 1.0),
            ("a", 2.0),
            ("a", 9.0),
            ("a", None),
            ("b", None),
            (None, 5.0),
            (None, None),
        ],
    )
    observed_rows = [("a", 1.0), ("a", 2.0), ("a", 9.0), (None, 5.0)]
    mean_imputed_df = imputation.impute_group_mean(df, ["x"], ["g"], fallback=0)
    assert_rows_equal(
        mean_imputed_df, [*observed_rows, ("a", 4.0), ("b", 0.0), (None, 0.0)]
    )
    median_imputed_df = imputation.impute_group_median(df, "x", ["g"])
    assert_rows_equal(
        median_imputed_df, [*observed_rows, ("a", 2.0), ("b", None), (None, None)]
    )


def test_median_imputation_rounds_half_to_even_for_integer_columns(table):
    df = table("g int, x int", [(1, 2), (1, 3), (1, None), (2, 3), (2, 4), (2, None)])
    imputed_df = imputation.impute_group_median(df, "x", ["g"])
    assert imputed_df.dtypes == df.dtypes
    assert_rows_equal(imputed_df, [(1, 2), (1, 3), (1, 2), (2, 3), (2, 4), (2, 4)])


def test_classification_by_group_quantile(table):
    expected_classes = {4: 0, 5: 1, 10: 1, 20: 1, 100: 2, None: None}
    df = table("g int, x int", [*((1, x) for x in expected_classes), (None, 5)])
    classified_df = imputation.classify_by_group_quantile(
        df, "x", ["g"], "size", 5, 0.75
    )
    assert_rows_equal(
        classified_df,
        [*((1, *pair) for pair in expected_classes.items()), (None, 5, 2)],
    )


def test_imputes_missing_category_from_nearest_median(table):
    labeled_rows = [("low", 300), ("high", 2000), ("unpriced", None)]
    df = table(
        "level string, bill int",
        [*labeled_rows, (None, 1900), (None, 1150), (None, None)],
    )
    imputed_df = imputation.impute_nearest_category(df, "level", "bill")
    assert_rows_equal(
        imputed_df, [*labeled_rows, ("high", 1900), ("high", 1150), (None, None)]
    )


def test_nearest_label_matches_brute_force_search(table, either_size):
    rng = random.Random(5)
    anchors = [(f"label {i}", rng.randrange(0, 200, 2) / 1) for i in range(60)]
    values = range(-5, 210)
    result_df = imputation.nearest_label(
        table("x int", zip([*values, *values, None])),
        "x",
        table("name string, spot double", [*anchors, ("nowhere", None)]),
        "spot",
        "name",
    )
    assert_rows_equal(
        result_df,
        [
            (x, min((abs(position - x), name) for name, position in anchors)[1])
            for x in values
        ],
    )


@pytest.mark.parametrize(("nulls_match", "for_null"), [(True, "none"), (False, None)])
def test_lookup_join_is_optionally_null_safe(table, either_size, nulls_match, for_null):
    df = table("k int", zip([0, 0, 1, None]))
    lookup_df = table("k int, name string", [(0, "zero"), (None, "none")])
    joined_df = joins.attach(df, lookup_df, ["k"], nulls_match=nulls_match)
    assert_rows_equal(
        joined_df, [(0, "zero"), (0, "zero"), (1, None), (None, for_null)]
    )


def test_few_large_rows_exceed_broadcast_threshold(spark):
    assert stage(spark.range(3).select(F.repeat(F.lit("я"), 1000))).is_small
    long_text = F.repeat(F.lit("я"), F.col("id").cast("int") * 3_000_000)
    assert not stage(spark.range(3).select(long_text.alias("text"))).is_small
    assert not stage(spark.range(3).select(F.array(long_text).alias("texts"))).is_small
