"""Distribution statistics for venue ratings, seats and bills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.labels import map_labels
from tallyglass.operators.density import density_curves
from tallyglass.operators.histograms import histogram, histogram_with_quantiles
from tallyglass.operators.profiling import describe_numbers
from tallyglass.operators.reshape import with_overall_scope, stack, with_null_row
from tallyglass.operators.summaries import describe_numeric, skew_kurtosis

HISTOGRAM_BINS = {"rating": 40, "middle_avg_bill": 30}
_CURVE_POINTS = 200


def numeric_summary(venues: DataFrame) -> DataFrame:
    """Compute the count, mean, spread and exact quartiles of each numeric source column."""
    numeric_cols = ["rating", "chain", "seats", "middle_avg_bill", "middle_coffee_cup"]
    return describe_numbers(venues, numeric_cols).select(
        "column_name",
        "n",
        "mean",
        "std",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
        "iqr",
    )


def seat_histograms(venues: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a seat histogram and median per category, with separate bin edges for each."""
    return histogram_with_quantiles(
        venues, "seats", bins, ["category"], {"median": 0.5}
    )


def histograms(venues: DataFrame) -> DataFrame:
    """Compute histograms of ratings and bills."""
    unpivoted = stack(venues, list(HISTOGRAM_BINS), "measure")
    bins = map_labels("measure", HISTOGRAM_BINS)
    return histogram(unpivoted, "value", bins, ["measure"]).drop("density")


def overlay_curves(venues: DataFrame) -> DataFrame:
    """Compute exact density curves of ratings and bills, also scaled to histogram bin counts."""
    unpivoted = stack(venues, list(HISTOGRAM_BINS), "measure")
    curves = density_curves(unpivoted, "value", _CURVE_POINTS, ["measure"])
    bin_width = F.col("value_range") / map_labels("measure", HISTOGRAM_BINS)
    scaled_count = F.col("density") * F.col("n") * bin_width
    return curves.select(
        "measure", "point", "x", "density", scaled_count.alias("scaled_count")
    )


def boxplots(venues: DataFrame) -> DataFrame:
    """Compute box plot statistics of seats and ratings, overall and per category."""
    unpivoted = stack(venues, ["seats", "rating"], "measure", keep=["category"])
    scoped = with_overall_scope(unpivoted.filter(F.isnotnull("value")), "category")
    group_cols = ["measure", "scope", "category"]
    return describe_numeric(scoped, "value", group_cols).select(
        *group_cols,
        "n",
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_whisker",
        "upper_whisker",
        "outliers",
    )


def distribution_shapes(venues: DataFrame) -> DataFrame:
    """Compute the skewness and kurtosis of ratings, seats and bills."""
    unpivoted = stack(
        with_null_row(venues), ["rating", "seats", "middle_avg_bill"], "measure"
    )
    return skew_kurtosis(unpivoted, "value", ["measure"])
