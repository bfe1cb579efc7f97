"""Compare churned and retained customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.labels import map_labels
from tallyglass.operators.association import (
    all_pairs,
    chi_square,
    phik_pairs,
    rank_associations,
)
from tallyglass.operators.density import density_curves
from tallyglass.operators.frequencies import segment_vs_overall
from tallyglass.operators.histograms import (
    histogram_shared_bins,
    histogram_with_quantiles,
    scatter_density,
)
from tallyglass.operators.quantiles import FrequencyTable
from tallyglass.operators.reshape import stack
from tallyglass.plans.churn.prepare import FEATURES, NUMERIC_FEATURES
from tallyglass.plans.churn.profile import (
    CONTINUOUS_FEATURES,
    DISCRETE_FEATURES,
    HISTOGRAM_BINS,
)

BIN_WIDTHS = {"age": 2, "balance": 5000, "estimated_salary": 5000, "score": 10}

_INTERVAL_COLUMNS = [*NUMERIC_FEATURES, "churn"]
_CURVE_POINTS = 1000
_SCATTER_CELLS = 20


def churn_drivers(customers: DataFrame) -> DataFrame:
    """Rank the features by their phi-K correlation with churn."""
    return rank_associations(customers, FEATURES, "churn", _INTERVAL_COLUMNS)


def independence_tests(customers: DataFrame) -> DataFrame:
    """Compute pairwise chi-square statistics for the features and churn."""
    return chi_square(customers, all_pairs([*FEATURES, "churn"]), _INTERVAL_COLUMNS)


def association_matrix(customers: DataFrame) -> DataFrame:
    """Compute pairwise phi-K correlations for the features and churn."""
    phik_df = phik_pairs(customers, all_pairs([*FEATURES, "churn"]), _INTERVAL_COLUMNS)
    return phik_df.select("col_a", "col_b", "phik")


def churn_by_segment(customers: DataFrame) -> DataFrame:
    """Compute the churn rate by age and by each discrete feature, along with the overall rate."""
    rates_df = segment_vs_overall(customers, [*DISCRETE_FEATURES, "age"], "churn")
    return rates_df.toDF("feature", "value", "customers", "churn_rate", "overall_rate")


def distributions_by_churn(customers: DataFrame) -> DataFrame:
    """Compute densities of the continuous features by churn status, using shared bins."""
    values_df = stack(customers, CONTINUOUS_FEATURES, "feature", keep=["churn"])
    bin_width = map_labels("feature", BIN_WIDTHS)
    return histogram_shared_bins(values_df, "value", bin_width, "churn", ["feature"])


def curves_by_churn(customers: DataFrame) -> DataFrame:
    """Estimate smoothed density curves of the continuous features by churn status."""
    values_df = stack(
        _filter_known_churn(customers), CONTINUOUS_FEATURES, "feature", keep=["churn"]
    )
    group_cols = ["feature", "churn"]
    curves_df = density_curves(
        values_df, "value", _CURVE_POINTS, group_cols, margin=0.5, binned=True
    )
    return curves_df.select(*group_cols, "point", "x", "density")


def typical_age(customers: DataFrame) -> DataFrame:
    """Compute the mean and median age by churn status."""
    freq_table = FrequencyTable.of(_filter_known_churn(customers), "age", ["churn"])
    return freq_table.summarize({"median_age": 0.5}, mean_age=FrequencyTable.mean())


def age_histograms(customers: DataFrame) -> DataFrame:
    """Compute an age histogram per churn status, each with its own bin edges and median."""
    num_bins = HISTOGRAM_BINS["age"]
    return histogram_with_quantiles(
        customers, "age", num_bins, ["churn"], {"group_median": 0.5}
    )


def age_balance_scatter(customers: DataFrame) -> DataFrame:
    """Compute a 2D histogram of age and balance per churn status, using a shared grid."""
    return scatter_density(
        _filter_known_churn(customers), "age", "balance", _SCATTER_CELLS, ["churn"]
    )


def _filter_known_churn(customers: DataFrame) -> DataFrame:
    return customers.filter(F.isnotnull("churn"))
