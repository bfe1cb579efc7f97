"""Analysis of venue bills by location and price level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.labels import map_labels
from tallyglass.operators.density import density_curves
from tallyglass.operators.frequencies import value_counts
from tallyglass.operators.histograms import histogram_with_quantiles
from tallyglass.operators.quantiles import FrequencyTable
from tallyglass.operators.reshape import stack, stack_labels
from tallyglass.operators.staging import checkpoint
from tallyglass.operators.summaries import describe_numeric
from tallyglass.plans.venues.prepare import CENTRE, MIDDLE_BELT, OUTSKIRTS, is_central
from tallyglass.plans.venues.repair import impute_bills, with_parsed_bill

# Display names for the distance belts in reports.
BELT_NAMES = {CENTRE: "Центр", MIDDLE_BELT: "Средний пояс", OUTSKIRTS: "Окраины"}

_BINS = 60
_CURVE_POINTS = 200
_BOXPLOT_COLUMNS = ["q1", "median", "q3", "lower_whisker", "upper_whisker"]


def bill_by_location(venues: DataFrame) -> DataFrame:
    """Compute the mean and median source bill estimate by district and distance, in long format."""
    group_cols = ["dimension", "label"]
    unpivoted = stack_labels(
        venues, ["district", "distance"], *group_cols, keep=["middle_avg_bill"]
    )
    summary = FrequencyTable.of(unpivoted, "middle_avg_bill", group_cols).summarize(
        {"median": 0.5}, mean=FrequencyTable.mean()
    )
    return stack(summary, ["mean", "median"], "stat_type", keep=group_cols)


def bill_histograms(
    parsed: DataFrame, bill_col: str = "corrected_avg_bill"
) -> DataFrame:
    """Compute a histogram of parsed bills per price level, with the median and 99th percentile.

    Shows whether the levels are separated enough to impute bill and price level from each other.
    """
    return histogram_with_quantiles(
        parsed, bill_col, _BINS, ["price"], {"median": 0.5, "p99": 0.99}
    )


def bill_densities(
    parsed: DataFrame, bill_col: str = "corrected_avg_bill"
) -> DataFrame:
    """Compute exact density curves of parsed bills per price level, also scaled to bin counts."""
    curves = density_curves(
        parsed.filter(F.isnotnull("price")), bill_col, _CURVE_POINTS, ["price"]
    )
    scaled_count = F.col("density") * F.col("n") * F.col("value_range") / _BINS
    return curves.select(
        "price", "point", "x", "density", scaled_count.alias("scaled_count")
    )


def with_imputed_bills(venues: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse and impute bills, retaining ``keep_cols`` and skipping the other repair steps."""
    parsed = with_parsed_bill(venues).select(*keep_cols, "price", "corrected_avg_bill")
    return impute_bills(checkpoint(parsed))


def compare_repaired_bills(imputed: DataFrame) -> DataFrame:
    """Compare coverage, mean and box plot statistics of source and imputed bills by distance."""
    with_distance = imputed.filter(F.isnotnull("distance"))
    bills = stack(
        with_distance,
        ["middle_avg_bill", "corrected_avg_bill"],
        "measure",
        keep=["distance"],
    )
    stats = describe_numeric(bills, "value", ["distance", "measure"])
    summary = stats.join(
        value_counts(with_distance, ["distance"], "venues"), "distance"
    )
    return summary.select(
        "distance", "measure", "venues", "n", "mean", *_BOXPLOT_COLUMNS
    )


def bill_boxplots(venues: DataFrame) -> DataFrame:
    """Compute box plot statistics of imputed bills by distance, and by category in the centre."""
    bill_col = "corrected_avg_bill"
    imputed = with_imputed_bills(venues, "distance", "category").filter(
        F.isnotnull(bill_col)
    )
    breakdowns = {
        "distance": map_labels("distance", BELT_NAMES),
        "central_category": F.when(is_central(), F.col("category")),
    }
    group_cols = ["breakdown", "label"]
    stats = describe_numeric(
        stack_labels(imputed, breakdowns, *group_cols, keep=[bill_col]),
        bill_col,
        group_cols,
    )
    return stats.select(*group_cols, "n", *_BOXPLOT_COLUMNS)
