"""Test ranking and statistical operators against NumPy and pandas on both execution paths."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyglass.operators import (
    correlation,
    frequencies,
    histograms,
    ranking,
    summaries,
)
from tallyglass.operators.density import density_curves
from tallyglass.operators.quantiles import (
    FrequencyTable,
    approx_percentiles,
    exact_quantiles,
)
from tallyglass.operators.staging import stage
from tests.support import assert_rows_equal, settings, compute_exact_kde

_random = np.random.default_rng(3)

# Normal, heavy-tailed, tightly clustered, duplicate-heavy, constant and single-value samples.
GROUPS = {
    "normal": _random.normal(50, 10, 400),
    "tailed": np.append(_random.lognormal(0, 2, 300), [-1e4, 1e6]),
    "clustered": 1.7e9 + _random.integers(0, 1000, 200).astype(float),
    None: np.append(np.full(150, 4.3), _random.integers(10, 51, 100) / 10),
    "constant": np.full(7, 0.1),
    "single": np.array([5.0]),
}


@pytest.fixture(scope="module")
def samples(table):
    """Return each sample group with null, NaN and -inf added, plus a group of only those values."""
    rows = [(group, float(x)) for group, values in GROUPS.items() for x in values]
    rows += [
        (group, x) for group in [*GROUPS, "void"] for x in (None, math.nan, -math.inf)
    ]
    return table("g string, x double", rows).repartition(4)


def test_quantiles_are_exact(samples, either_size):
    quantiles = {
        "lowest": 0.0,
        "p01": 0.01,
        "third": 1 / 3,
        "median": 0.5,
        "highest": 1.0,
    }
    expected = [
        (g, *np.quantile(x, list(quantiles.values())).tolist())
        for g, x in GROUPS.items()
    ]
    assert_rows_equal(
        exact_quantiles(samples, "x", quantiles, ["g"]),
        [*expected, ("void", *[None] * 5)],
    )


def test_order_statistics_are_exact_across_signs_and_magnitudes(table, either_size):
    magnitudes = [5e-324, 1e-300, 0.999, 1.0, math.nextafter(1, 2), 1.002, 2.0, 1e300]
    values = [*(-x for x in reversed(magnitudes)), 0.0, *magnitudes]
    quantiles = {f"rank_{rank}": rank / 16 for rank in range(17)}
    assert (
        list(exact_quantiles(table("x double", zip(values)), "x", quantiles).first())
        == values
    )


def test_ungrouped_quantiles_return_one_row_even_for_empty_input(samples, either_size):
    median = float(np.median(np.concatenate(list(GROUPS.values()))))
    assert_rows_equal(exact_quantiles(samples, "x", {"median": 0.5}), [(median,)])
    assert_rows_equal(
        exact_quantiles(samples.limit(0), "x", {"median": 0.5}), [(None,)]
    )


def test_mode_breaks_ties_by_smallest_value_and_ignores_nulls(table):
    df = table("x int", zip([4, 4, 2, 2, 1, None, None, None]))
    assert_rows_equal(
        FrequencyTable.of(df, "x").summarize(
            {"median": 0.5}, mode=FrequencyTable.mode()
        ),
        [(2, 2.0)],
    )
    assert_rows_equal(frequencies.group_mode(df, "x"), [(2,)])


def test_approximate_percentiles_stay_within_rank_error(spark):
    df = spark.range(0, 200_000, numPartitions=5).select(F.col("id").alias("x"))
    for row in approx_percentiles(df, "x", [25, 50, 99], rank_error=1e-3).collect():
        assert row.n == 200_000
        assert abs(row.estimate / row.n - row.percentile / 100) <= 1e-3


def test_describe_numeric(samples, either_size):
    actual = {
        row.g: row for row in summaries.describe_numeric(samples, "x", ["g"]).collect()
    }
    assert (actual["void"].n, actual["void"].mean, actual["void"].outliers) == (
        0,
        None,
        0,
    )
    assert (actual["constant"].mean, actual["constant"].std, actual["single"].std) == (
        0.1,
        0.0,
        None,
    )
    for group in ("normal", "tailed", "clustered", None):
        x, row = GROUPS[group], actual[group]
        q1, q3 = np.quantile(x, [0.25, 0.75])
        inliers = x[
            (x >= q1 - 1.5 * (q3 - q1) - 1e-9) & (x <= q3 + 1.5 * (q3 - q1) + 1e-9)
        ]
        assert (row.mean, row.std, row.iqr) == pytest.approx(
            (x.mean(), x.std(ddof=1), q3 - q1)
        )
        assert (row.lower_whisker, row.upper_whisker) == (inliers.min(), inliers.max())
        assert row.outliers == len(x) - len(inliers)


def test_iqr_fences_whiskers_and_outliers_are_distinct(table, either_size):
    df = table("x int", zip([1, 2, 2, 4, 4, 19, None]))
    summary = summaries.describe_numeric(df, "x").first()
    assert (
        summary.lower_fence,
        summary.upper_fence,
        summary.lower_whisker,
        summary.upper_whisker,
    ) == (-1, 7, 1, 4)
    clamped = summaries.iqr_fences(df, "x", clamp=True).first()
    assert (clamped.lower_fence, clamped.upper_fence) == (1, 7)
    assert_rows_equal(summaries.outlier_rows(df, "x"), [(19, -1.0, 7.0, "high")])


def test_skew_and_kurtosis_match_pandas(samples):
    actual = {
        row.g: row[1:] for row in summaries.skew_kurtosis(samples, "x", ["g"]).collect()
    }
    assert actual["constant"] == (7, 0.0, 0.0)
    assert actual["single"] == (1, None, None)
    for group in ("normal", "tailed", "clustered", None):
        x = pd.Series(GROUPS[group] - GROUPS[group].min())
        assert actual[group] == pytest.approx((len(x), x.skew(), x.kurt()))


def test_histograms_match_numpy(samples, either_size):
    expected = []
    for group, x in GROUPS.items():
        counts, edges = np.histogram(x, 40)
        densities = counts / (len(x) * (edges[-1] - edges[0]) / 40)
        bin_rows = zip(
            range(40), *(a.tolist() for a in (edges, edges[1:], counts, densities))
        )
        expected += [(group, *bin_row) for bin_row in bin_rows]
    assert_rows_equal(histograms.histogram(samples, "x", 40, ["g"]), expected)


def test_boundary_values_are_binned_by_edge_comparison_not_division(table):
    tenths = np.arange(10, 51) / 10
    counts, _ = np.histogram(tenths, 40)
    division_counts = np.bincount(np.minimum((tenths - 1) / 0.1, 39).astype(int))
    assert list(division_counts) != list(counts)
    histogram_df = histograms.histogram(table("x double", zip(tenths)), "x", 40)
    assert_rows_equal(histogram_df.select("bin", "n"), enumerate(counts.tolist()))


def test_ungrouped_histogram(table):
    df = table("x int", zip([0, 1, 4, None]))
    histogram_df = histograms.histogram(df, "x", 2)
    assert_rows_equal(histogram_df, [(0, 0.0, 2.0, 2, 1 / 3), (1, 2.0, 4.0, 1, 1 / 6)])
    assert histograms.histogram(df.where("x is null"), "x", 2).isEmpty()


def test_shared_bins_exclude_values_above_last_edge(table, either_size):
    df = table("x double, c int", [(0, 1), (2, 1), (4, 1), (5, 1), (3, None)])
    assert_rows_equal(
        histograms.histogram_shared_bins(df, "x", 2, "c"),
        [(1, 0, 2, 1, 1 / 6), (1, 2, 4, 2, 1 / 3)],
    )
    assert_rows_equal(
        histograms.histogram_shared_bins(df, "x", 2, "c", cover_max=True),
        [(1, 0, 2, 1, 1 / 8), (1, 2, 4, 1, 1 / 8), (1, 4, 6, 2, 1 / 4)],
    )


@pytest.mark.parametrize(("binned", "allowed_error"), [(False, 1e-7), (True, 2e-3)])
def test_density_curves_match_exact_kde(samples, either_size, binned, allowed_error):
    curves = density_curves(
        samples, "x", 60, ["g"], margin=0.5, binned=binned
    ).collect()
    assert {row.g for row in curves} == {"normal", "tailed", "clustered", None}
    for group in ("normal", "tailed", "clustered", None):
        x = GROUPS[group]
        curve = sorted(
            (row for row in curves if row.g == group), key=lambda row: row.point
        )
        grid = np.linspace(x.min() - np.ptp(x) / 2, x.max() + np.ptp(x) / 2, 60)
        expected = compute_exact_kde(x, grid)
        assert [row.x for row in curve] == pytest.approx(grid)
        error = np.abs([row.density for row in curve] - expected)
        assert error.max() <= allowed_error * expected.max()


def test_binned_density_stays_accurate_when_outlier_widens_grid(table):
    x = np.append(_random.normal(0, 150, 50_000), 1e6)
    curve = density_curves(
        table("x double", zip(x)), "x", 200, margin=0.5, binned=True
    ).toPandas()
    expected = compute_exact_kde(x, curve.x.to_numpy())
    assert np.abs(curve.density - expected).max() <= 2e-3 * expected.max()


def test_pearson_matrix_uses_pairwise_complete_rows(spark):
    pdf = pd.DataFrame(_random.normal(size=(80, 3)), columns=["a", "b", "c"]).assign(
        flat=0.1
    )
    pdf["b"] += pdf.a
    pdf = pdf.mask(_random.random(pdf.shape) < 0.2)
    expected = pdf.drop(columns="flat").corr()
    not_null = pdf.notna()
    actual = correlation.pearson_matrix(spark.createDataFrame(pdf), list(pdf)).collect()
    assert len(actual) == 16
    for a, b, n, value in actual:
        assert n == (not_null[a] & not_null[b]).sum()
        assert value == (None if "flat" in (a, b) else pytest.approx(expected[a][b]))


def test_linear_trend_matches_polyfit(table):
    x, y = _random.normal(size=(2, 50))
    rows = [("fit", *point) for point in zip(x, y)] + [
        ("fit", 99.0, None),
        ("one x", 1.0, 2.0),
    ] * 2
    trend_df = correlation.linear_trend(
        table("g string, u double, v double", rows), "u", "v", 5, ["g"]
    )
    grid = np.linspace(x.min(), x.max(), 5)
    fitted = np.polyval(np.polyfit(x, y, 1), grid)
    expected = zip(["fit"] * 5, range(5), grid.tolist(), fitted.tolist())
    assert_rows_equal(trend_df.select("g", "point", "x", "fitted"), expected)


@pytest.fixture(scope="module")
def scores(table):
    rows = [(key % 3 or None, key * 37 % 11 or None, key) for key in range(200)]
    return table("g int, score int, key int", rows).repartition(5)


def sort_group_by_score(scores, group):
    rows = [row for row in scores.collect() if row.g == group]
    return sorted(rows, key=lambda row: (-(row.score or math.inf), row.key))


def test_row_numbers_are_contiguous_across_partitions(scores, either_size):
    order_by = [F.desc_nulls_first("score"), "key"]
    expected = [
        (position, *row)
        for group in (None, 1, 2)
        for position, row in enumerate(sort_group_by_score(scores, group), start=1)
    ]
    assert_rows_equal(ranking.with_row_number(scores, order_by, ["g"]), expected)
    assert_rows_equal(ranking.rank_report(scores, order_by, ["g"]), expected)


@pytest.mark.parametrize("threshold", [1000, 1])
def test_top_rows_per_group_with_and_without_window_group_limit(
    spark, scores, threshold
):
    expected = [
        row for group in (None, 1, 2) for row in sort_group_by_score(scores, group)[:3]
    ]
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_df = ranking.top_rows_per_group(
            scores, ["g"], [F.desc_nulls_first("score"), "key"], 3
        )
        assert_rows_equal(top_df.drop("position"), expected)


def test_running_weight(scores, either_size):
    cumulative_df = ranking.with_running_weight(stage(scores), ["key"], "key")
    expected = [(key, key * (key + 1) // 2, 19_900) for key in range(200)]
    assert_rows_equal(
        cumulative_df.select("key", "running_weight", "total_weight"), expected
    )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(10_000)
    sampled_ids = [
        row.id for row in ranking.sample_rows(df, "id", 1000, seed=1).collect()
    ]
    assert len(set(sampled_ids)) == 1000
    assert np.abs(np.histogram(sampled_ids, 10, (0, 10_000))[0] - 100).max() < 35
    assert_rows_equal(
        ranking.sample_rows(df.repartition(3), "id", 1000, seed=1), zip(sampled_ids)
    )
    assert ranking.sample_rows(df, "id", 1, seed=2).first().id != sampled_ids[0]


def test_value_shares_are_computed_per_group(table, either_size):
    pairs = [("a", "x"), ("a", "x"), ("a", "y"), ("a", None), (None, "x")]
    df = table("g string, v string", pairs)
    assert_rows_equal(
        frequencies.value_shares(df, "v", ["g"]),
        [("a", "x", 2, 3, 2 / 3), ("a", "y", 1, 3, 1 / 3), (None, "x", 1, 1, 1.0)],
    )
    assert_rows_equal(
        frequencies.value_shares(df, "v"), [("x", 3, 4, 0.75), ("y", 1, 4, 0.25)]
    )
