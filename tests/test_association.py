"""Tests for chi-square and phi-K against closed forms and an independent brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tallyglass.functions.phik import solve_phik
from tallyglass.operators.association import all_pairs, phik_pairs
from tallyglass.plans.churn import queries as churn
from tallyglass.plans.churn.prepare import NUMERIC_FEATURES
from tallyglass.plans.venues import queries as venues
from tests.support import run_named_sql_as_pandas

normal_cdf = np.vectorize(lambda z: math.erfc(-z / math.sqrt(2)) / 2)


def compute_bivariate_normal_chi2(rho: float, num_rows: int, num_cols: int) -> float:
    """Compute chi-square for a binned bivariate normal by integrating the conditional CDF of y."""
    x_edges = np.linspace(-5, 5, num_rows + 1)
    y_edges = np.linspace(-5, 5, num_cols + 1)
    independent_probs = np.outer(
        np.diff(normal_cdf(x_edges)), np.diff(normal_cdf(y_edges))
    )
    nodes, weights = np.polynomial.legendre.leggauss(max(8, 200 // num_rows))
    cell_probs = []
    for low, high in zip(x_edges, x_edges[1:]):
        if rho == 1:
            cell_probs.append(np.diff(normal_cdf(np.clip(y_edges, low, high))))
            continue
        x = low + (nodes + 1) * (high - low) / 2
        mass = weights * (high - low) / 2 * np.exp(-x * x / 2) / math.sqrt(2 * math.pi)
        conditional_cdf = normal_cdf(
            (y_edges - rho * x[:, None]) / math.sqrt(1 - rho * rho)
        )
        cell_probs.append(mass @ np.diff(conditional_cdf, axis=1))
    return float(
        ((np.array(cell_probs) - independent_probs) ** 2 / independent_probs).sum()
    )


def assert_phik_close(actual: float | None, a: pd.Series, b: pd.Series) -> None:
    """Assert that the true phi-K of two categorical columns is within 0.01% of ``actual``."""
    observed = pd.crosstab(a, b).to_numpy()
    if min(observed.shape) < 2:
        assert actual is None
        return
    n, (num_rows, num_cols) = observed.sum(), observed.shape
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / n
    noise_pedestal = (num_rows - 1) * (num_cols - 1)
    max_chi2 = n * (min(num_rows, num_cols) - 1)
    excess_chi2 = ((observed - expected) ** 2 / expected).sum() - noise_pedestal
    if excess_chi2 <= 0 or excess_chi2 >= max_chi2 - noise_pedestal - 1e-9:
        assert actual == pytest.approx(float(excess_chi2 > 0))
        return
    target_chi2 = (
        excess_chi2
        / (max_chi2 - noise_pedestal)
        * compute_bivariate_normal_chi2(1, num_rows, num_cols)
    )
    assert (
        compute_bivariate_normal_chi2(actual * 0.9999, num_rows, num_cols) < target_chi2
    )
    assert (
        compute_bivariate_normal_chi2(min(actual * 1.0001, 1), num_rows, num_cols)
        > target_chi2
    )


def bin_interval_columns(pdf: pd.DataFrame, interval_cols: list[str]) -> pd.DataFrame:
    numeric_pdf = pdf[interval_cols].astype(float)
    ranges = (numeric_pdf.max() - numeric_pdf.min()).replace(0, 1)
    return pdf.assign(
        **np.floor(10 * (numeric_pdf - numeric_pdf.min()) / ranges).clip(upper=9)
    )


def assert_valid_ranking(
    ranking_df, binned_pdf: pd.DataFrame, target_col: str, num_features: int
) -> None:
    rows = sorted(ranking_df.collect())
    assert [row.position for row in rows] == list(range(1, num_features + 1))
    assert rows == sorted(
        rows, key=lambda row: (row.phik is None, -(row.phik or 0), row.feature)
    )
    for row in rows:
        assert row.n == len(binned_pdf[[row.feature, target_col]].dropna())
        assert_phik_close(row.phik, binned_pdf[row.feature], binned_pdf[target_col])


@pytest.mark.parametrize("chi_square", [1.0001, 2, 260.3666, 5000, 9900])
def test_phik_matches_closed_form_for_2x2_tables(chi_square):
    expected = math.sin(math.pi / 2 * math.sqrt((chi_square - 1) / 9999))
    assert solve_phik(chi_square, 10_000, 2, 2) == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize(("rows", "columns"), [(2, 10), (3, 3), (10, 10), (41, 8)])
@pytest.mark.parametrize("rho", [0.01, 0.4, 0.9, 0.995])
def test_solver_recovers_bivariate_normal_correlation(rho, rows, columns):
    n = 10**6
    noise_pedestal = (rows - 1) * (columns - 1)
    chi2_ratio = compute_bivariate_normal_chi2(
        rho, rows, columns
    ) / compute_bivariate_normal_chi2(1, rows, columns)
    chi_square = (
        noise_pedestal + (n * (min(rows, columns) - 1) - noise_pedestal) * chi2_ratio
    )
    assert solve_phik(chi_square, n, rows, columns) == pytest.approx(rho, rel=1e-5)


def test_phik_for_dependent_independent_and_undefined_pairs(table, either_size):
    rows = [(k % 3, "abc"[k % 3], k // 3 % 2, 7.0, None) for k in range(60)]
    df = table("code int, renamed string, unrelated int, flat double, void int", rows)
    pairs = phik_pairs(df, all_pairs(df.columns), ["flat", "void"]).collect()
    stats_by_pair = {(row.col_a, row.col_b): tuple(row)[2:] for row in pairs}
    assert stats_by_pair["code", "renamed"] == (60, 3, 3, 120.0, 1.0)
    assert stats_by_pair["code", "unrelated"] == (60, 3, 2, 0.0, 0.0)
    assert stats_by_pair["code", "flat"] == (60, 3, 1, None, None)
    assert stats_by_pair["code", "void"] == (0, 0, 0, None, None)


def test_churn_associations(spark, data_dir):
    binned_pdf = bin_interval_columns(
        run_named_sql_as_pandas(data_dir, "churn_prepare"), [*NUMERIC_FEATURES, "churn"]
    )
    assert_valid_ranking(churn.churn_drivers(spark, data_dir), binned_pdf, "churn", 11)
    matrix = churn.phik_matrix(spark, data_dir).collect()
    assert len(matrix) == 66
    for a, b, value in matrix:
        assert_phik_close(value, binned_pdf[a], binned_pdf[b])


def test_rating_associations(spark, data_dir):
    binned_pdf = bin_interval_columns(
        run_named_sql_as_pandas(data_dir, "venues_prepare"), ["seats"]
    )
    assert_valid_ranking(
        venues.venues_rating_drivers(spark, data_dir), binned_pdf, "rating", 6
    )


def test_rating_associations_after_repair(spark, awkward_dir):
    prepared_pdf = run_named_sql_as_pandas(awkward_dir, "venues_prepare").drop(
        columns=["seats", "price"]
    )
    repaired_pdf = prepared_pdf.merge(
        run_named_sql_as_pandas(awkward_dir, "venues_repair"), on="row_id"
    )
    repaired_pdf["bill_type"] = repaired_pdf.avg_bill.str.partition(":")[0]
    amount_cols = ["middle_avg_bill", "middle_coffee_cup", "corrected_avg_bill"]
    binned_pdf = bin_interval_columns(
        repaired_pdf, ["rating", "distance", "seats", *amount_cols]
    )
    assert_valid_ranking(
        venues.repaired_rating_drivers(spark, awkward_dir), binned_pdf, "rating", 12
    )
