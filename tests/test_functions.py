"""Example-based and property-based tests comparing column expressions with plain Python."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyglass.functions import labels, numbers, text
from tallyglass.functions.columns import as_column

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def evaluate(table):
    """Return a function that evaluates an expression on column ``x``, preserving input order."""

    def evaluate_expression(expression, values, dtype="string"):
        return [
            row[0]
            for row in table(f"x {dtype}", zip(values)).select(expression).collect()
        ]

    return evaluate_expression


def assert_expression_results(evaluate, expression, cases, dtype="string"):
    assert dict(zip(cases, evaluate(expression, list(cases), dtype))) == cases


def test_parse_number_accepts_only_finite_decimal_numbers(evaluate):
    valid_cases = {
        "1": 1.0,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1E3": 1000.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "81d",
        "1f",
        "1,25",
        "nan",
        "Infinity",
        "1e999",
        "0x1p3",
        "5\n",
        "\t5",
        "",
        ".",
        "٣",
    ]
    assert_expression_results(
        evaluate,
        numbers.parse_number("x"),
        valid_cases | dict.fromkeys([*invalid_inputs, None]),
    )


def test_parse_whole_number_has_no_precision_loss(evaluate):
    cases = {
        "2006.0": 2006,
        "1.5e3": 1500,
        "1200e-2": 12,
        "-0.0": 0,
        "0e99": 0,
        "9007199254740993": 9007199254740993,
        "-9223372036854775808.000": -(2**63),
        "9223372036854775808": None,
        "72.5": None,
        "0.1": None,
        "1e-400": None,
        "2006.0000000000000000000000001": None,
        "0.9999999999999999999999999999": None,
        "1e999999999999": None,
        "81d": None,
    }
    assert_expression_results(evaluate, numbers.parse_whole_number("x"), cases)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("00159.e+- ", max_size=5), min_size=200, max_size=200))
def test_number_parsers_match_exact_fractions(evaluate, texts):
    def parse_fraction(raw_value):
        is_number = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", raw_value)
        return Fraction(Decimal(raw_value)) if is_number else None

    values = list(map(parse_fraction, texts))
    expected_doubles = [
        float(v) if v is not None and abs(v) < 1e308 else None for v in values
    ]
    expected_integers = [
        v if v is not None and v % 1 == 0 and abs(v) < 2**63 else None for v in values
    ]
    assert evaluate(numbers.parse_number("x"), texts) == expected_doubles
    assert evaluate(numbers.parse_whole_number("x"), texts) == expected_integers


def test_range_midpoint(evaluate):
    cases = {
        "1000–1500 ₽": 1250,
        "от 300": 300,
        "100–101": 100,
        "101–102": 102,
        "150–250 на 2 гостей": 200,
        "0–4000000000": 2_000_000_000,
        "2147483648": None,
        "9" * 500: None,
        "по запросу": None,
        None: None,
    }
    assert_expression_results(evaluate, numbers.range_midpoint("x"), cases)


def test_finite_or_null_replaces_nan_and_infinities(evaluate):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(numbers.finite_or_null("x"), values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(numbers.finite_or_null("x"), [-(2**63)], "bigint") == [-(2**63)]


@pytest.mark.parametrize("mode", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_rounded_ratio_avoids_double_rounding(table, mode):
    pairs = [
        (Decimal(cents) / 100, count)
        for cents in range(-30, 31)
        for count in (1, 2, 3, 4, 8)
    ]
    just_below_half = (Decimal("49999999.99"), 10**10)
    pairs.append(just_below_half)
    ratio = numbers.rounded_ratio("total", "n", 2, half_even=mode == ROUND_HALF_EVEN)
    actual_rows = table("total decimal(38,2), n bigint", pairs).select(ratio).collect()
    with localcontext(prec=60):
        expected = [(total / n).quantize(Decimal("0.01"), mode) for total, n in pairs]
    assert [row[0] for row in actual_rows] == expected


def test_percent_calculation_and_formatting(table):
    df = table(
        "part long, whole long", [(1, 8), (1, 800), (3, 800), (0, 5), (1, 0), (None, 2)]
    )
    result_df = df.select(
        numbers.percent("part", "whole"), labels.format_percent("part", "whole")
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (12.5, "12.50%"),
        (0.12, "0.13%"),
        (0.38, "0.38%"),
        (0.0, "0.00%"),
        (None, None),
        (None, None),
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text("aZЁİ  \t\n\r\x0b\x85\xa0\N{EM SPACE}-", max_size=9), min_size=100)
)
def test_text_functions_match_python(evaluate, texts):
    assert evaluate(text.normalize_text("x"), texts) == [
        " ".join(t.split()).lower() for t in texts
    ]
    assert evaluate(text.split_words("x"), texts) == [t.split() for t in texts]


def test_null_sentinels_require_full_case_sensitive_match(evaluate):
    cases = {
        " NA": None,
        "NA ": "NA ",
        "na": "na",
        "  ": None,
        " a b ": "a b ",
        "\tNA": "\tNA",
    }
    assert_expression_results(evaluate, text.sentinels_to_null("x"), cases)


def test_classify_by_substring_uses_first_match(evaluate):
    expression = text.classify_by_substring("x", {"centre": 0, "north-": 2}, 1)
    assert_expression_results(
        evaluate,
        expression,
        {"north-centre": 0, "north-east": 2, "north": 1, "": 1, None: None},
    )


def test_bands_are_left_closed_right_open(evaluate):
    bands = labels.Bands((0, 3, 8, 11), ("low", "medium", "high"))
    cases = {
        -1: None,
        0: "low",
        3: "medium",
        8: "high",
        10: "high",
        11: None,
        None: None,
    }
    assert_expression_results(evaluate, bands.label("x"), cases, "int")


@pytest.mark.parametrize("edges", [(0, 1), (0, 2, 1), (0, 0, 1)])
def test_bands_reject_invalid_edges(edges):
    with pytest.raises(ValueError):
        labels.Bands(edges, ("a", "b"))


def test_label_mapping_and_formatting(evaluate):
    assert_expression_results(
        evaluate, labels.map_labels("x", {0: "in", 1: "out"}), {0: "in", 2: None}, "int"
    )
    durations = {2: "0 days 2 hours", 25: "1 days 1 hours"}
    assert_expression_results(
        evaluate, labels.format_days_and_hours("x"), durations, "int"
    )
    assert_expression_results(
        evaluate, labels.format_money("x"), {1250.0: "1250.00 ₽", None: "—"}, "double"
    )
    assert_expression_results(
        evaluate, labels.format_count_and_share("x", F.lit(16)), {1: "1 (6.2%)"}, "int"
    )


def test_as_column_escapes_dots_and_backticks(spark):
    df = spark.range(1).toDF("a.b `c`")
    assert df.select(as_column("a.b `c`")).first()[0] == 0
