"""Reports on venue ratings and the features associated with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.labels import map_labels
from tallyglass.functions.numbers import round_float_noise
from tallyglass.operators.association import rank_associations
from tallyglass.operators.correlation import linear_trend, pearson_pairs
from tallyglass.operators.frequencies import crosstab_row_share, value_counts
from tallyglass.operators.joins import attach
from tallyglass.operators.ranking import rank_report, top_rows
from tallyglass.operators.reshape import stack
from tallyglass.operators.staging import stage
from tallyglass.operators.summaries import describe_numeric
from tallyglass.plans.venues.repair import (
    RATING_BANDS,
    bill_type,
    repair_with_originals,
)

# Price levels in ascending order, and the label for missing values (Russian for "not stated").
PRICE_LEVELS = ("низкие", "средние", "выше среднего", "высокие")
MISSING_LABEL = "не указано"

RATING_FEATURES = ["category", "district", "chain", "seats", "price", "is_24_7"]
NUMERIC_FEATURES = ["chain", "seats", "middle_avg_bill", "is_24_7"]

_UNREPAIRED_NUMERIC_FEATURES = ["distance", "middle_avg_bill", "middle_coffee_cup"]
_UNREPAIRED_CATEGORICAL_FEATURES = [
    "category",
    "district",
    "chain",
    "is_24_7",
    "bill_type",
]
UNREPAIRED_FEATURES = [*_UNREPAIRED_NUMERIC_FEATURES, *_UNREPAIRED_CATEGORICAL_FEATURES]


def ratings_by_category(venues: DataFrame) -> DataFrame:
    """Return rating summary statistics per category, ranked by mean rating."""
    summary = describe_numeric(
        venues.filter(F.isnotnull("category")), "rating", ["category"]
    )
    statistics = ["n", "mean", "std", "min_value", "q1", "median", "q3", "max_value"]
    order_by = [round_float_noise("mean").desc_nulls_last(), "category"]
    return rank_report(summary.select("category", *statistics), order_by)


def rating_drivers(venues: DataFrame) -> DataFrame:
    """Rank features by phi-K correlation with the rating, treating the rating as categorical."""
    return rank_associations(venues, RATING_FEATURES, "rating", interval=["seats"])


def repaired_rating_drivers(repaired: DataFrame) -> DataFrame:
    """Rank an extended feature set by phi-K correlation with the rating.

    Expects materialized repaired venues. The rating and all numeric features are binned.
    """
    features = [
        "seats",
        "seats_type",
        "corrected_avg_bill",
        "price",
        *UNREPAIRED_FEATURES,
    ]
    interval_columns = [
        "rating",
        *_UNREPAIRED_NUMERIC_FEATURES,
        "seats",
        "corrected_avg_bill",
    ]
    return rank_associations(repaired, features, "rating", interval_columns)


def repaired_with_features(venues: DataFrame) -> DataFrame:
    """Return repaired venues with their original values, rating and all other features."""
    with_bill_type = venues.withColumn("bill_type", bill_type())
    return repair_with_originals(with_bill_type, ["rating", *UNREPAIRED_FEATURES])


def rating_correlations(venues: DataFrame) -> DataFrame:
    """Rank numeric features by Pearson correlation with the rating, most positive first."""
    pairs = pearson_pairs(venues, [(feature, "rating") for feature in NUMERIC_FEATURES])
    correlations = pairs.select(F.col("col_a").alias("feature"), "n", "correlation")
    order_by = [round_float_noise("correlation").desc_nulls_last(), "feature"]
    return top_rows(correlations, order_by, len(NUMERIC_FEATURES))


def rating_by_group(venues: DataFrame) -> DataFrame:
    """Return the mean rating by price level, district and category, with display positions.

    Price levels sort from low to high, other labels by descending mean. Missing values sort last.
    """
    groups = _ratings_by_label(venues).groupBy("dimension", "label")
    means = groups.agg(
        F.count("*").alias("venues"), F.avg("rating").alias("avg_rating")
    )
    return _rank_for_chart(means).select(
        "dimension", "label", "position", "venues", "avg_rating"
    )


def rating_spread(venues: DataFrame) -> DataFrame:
    """Return strip plot points and their counts for each group in ``rating_by_group``."""
    keys = ["dimension", "label"]
    points = stage(
        value_counts(_ratings_by_label(venues), [*keys, "rating"])
    ).gathered()
    has_rating = F.isnotnull("rating")
    mean = F.try_divide(
        F.sum(F.col("rating") * F.col("n")), F.sum(F.when(has_rating, F.col("n")))
    )
    positions = _rank_for_chart(points.groupBy(*keys).agg(mean.alias("avg_rating")))
    return attach(points.filter(has_rating), positions, keys).select(
        *keys, "position", "rating", "n"
    )


def rating_band_shares(venues: DataFrame) -> DataFrame:
    """Return rating band shares per category, ranked by ascending share of the highest band."""
    columns = ("share_low", "share_medium", "share_high", "share_very_high")
    bands = dict(zip(columns, RATING_BANDS.labels))
    shares = crosstab_row_share(venues, "category", RATING_BANDS.label("rating"), bands)
    return rank_report(shares, ["share_very_high", "category"]).withColumnRenamed(
        "n", "venues"
    )


def rating_trends(venues: DataFrame) -> DataFrame:
    """Fit separate linear regressions of rating on bill and on distance from the centre."""
    return linear_trend(
        _ratings_by_predictor(venues), "value", "rating", by=["predictor"]
    )


def rating_scatter(venues: DataFrame) -> DataFrame:
    """Return the distinct points used to fit ``rating_trends``, with their counts."""
    points = _ratings_by_predictor(venues).withColumnRenamed("value", "x").dropna()
    return value_counts(points, ["predictor", "x", "rating"])


def _ratings_by_predictor(venues: DataFrame) -> DataFrame:
    return stack(venues, ["middle_avg_bill", "distance"], "predictor", keep=["rating"])


def _ratings_by_label(venues: DataFrame) -> DataFrame:
    dimensions = ["price", "district", "category"]
    labels = stack(
        venues, dimensions, "dimension", "label", cast="string", keep=["rating"]
    )
    return labels.fillna(MISSING_LABEL, ["label"])


def _rank_for_chart(groups: DataFrame) -> DataFrame:
    price_rank = map_labels(
        "label", {level: rank for rank, level in enumerate(PRICE_LEVELS)}
    )
    sort_key = F.when(F.col("dimension") == "price", price_rank).otherwise(
        -round_float_noise("avg_rating")
    )
    order_by = [F.col("label") == MISSING_LABEL, sort_key.asc_nulls_last(), "label"]
    return rank_report(groups, order_by, ["dimension"])
