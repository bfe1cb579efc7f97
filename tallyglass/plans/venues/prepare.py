"""Normalize, deduplicate and join raw listings and prices into one row per venue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import finite_or_null
from tallyglass.functions.text import classify_by_substring, contains_flag
from tallyglass.operators.cleaning import normalize_columns
from tallyglass.operators.duplicates import deduplicate_by_order, keep_first
from tallyglass.operators.joins import lookup_join
from tallyglass.operators.skew import detect_hot_keys

VENUE_KEYS = ["name", "address"]

# Opening hours text that marks a 24/7 venue (Russian for "daily, around the clock").
ALWAYS_OPEN = "ежедневно, круглосуточно"

# Ordinal distance from the centre: 0 for the central district, 2 for districts whose names
# contain "north-" or "south-" (in Russian), and 1 for all others.
CENTRE, MIDDLE_BELT, OUTSKIRTS = 0, 1, 2
_DISTANCE_BY_NAME_PART = {
    "центральный": CENTRE,
    "северо-": OUTSKIRTS,
    "юго-": OUTSKIRTS,
}


def prepare_venues(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Deduplicate venues, join each to its first price record, and normalize text columns.

    Both sides are deduplicated before the join, so duplicate ids cannot cause fan-out.
    """
    first_prices = keep_first(prices, ["id"]).drop("row_id")
    venues = _deduplicate_by_completeness(listings)
    hot_ids = detect_hot_keys(listings, ["id"])
    joined = lookup_join(
        venues,
        first_prices,
        ["id"],
        nulls_match=False,
        hot=hot_ids,
        spread_by=["row_id"],
    )
    return _with_features(normalize_columns(joined, ["price", "avg_bill"]))


def deduplicate_venues(listings: DataFrame) -> DataFrame:
    """Keep the most complete listing per name and address.

    Adds ``is_24_7`` and ``distance`` but does not join prices.
    """
    return _with_features(_deduplicate_by_completeness(listings))


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Normalize the columns used for deduplication and add a ``completeness`` score.

    The score is the combined length of ``category`` and ``hours``.
    """
    normalized = normalize_columns(listings, [*VENUE_KEYS, "category", "hours"])
    return normalized.withColumn(
        "completeness", F.length(F.concat_ws("", "category", "hours"))
    )


def is_central() -> Column:
    """Return a predicate that matches prepared venues in the central district."""
    return F.col("distance") == CENTRE


def _deduplicate_by_completeness(listings: DataFrame) -> DataFrame:
    order_by = [F.desc("completeness"), "row_id"]
    return deduplicate_by_order(
        normalize_listings(listings), VENUE_KEYS, order_by
    ).drop("completeness")


def _with_features(venues: DataFrame) -> DataFrame:
    return normalize_columns(venues, ["district"]).withColumns(
        {
            "rating": finite_or_null("rating"),
            "is_24_7": contains_flag("hours", ALWAYS_OPEN),
            "distance": classify_by_substring(
                "district", _DISTANCE_BY_NAME_PART, MIDDLE_BELT
            ),
        }
    )
