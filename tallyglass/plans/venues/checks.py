"""Data quality checks for the raw and prepared venue data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.operators import duplicates
from tallyglass.operators.cleaning import normalize_columns
from tallyglass.operators.frequencies import top_values
from tallyglass.operators.profiling import validate_flag
from tallyglass.operators.ranking import top_rows, top_rows_per_group
from tallyglass.operators.reshape import union_with_labels
from tallyglass.operators.staging import checkpoint
from tallyglass.plans.venues.prepare import ALWAYS_OPEN, VENUE_KEYS, normalize_listings
from tallyglass.plans.venues.repair import bill_type, with_parsed_bill


def check_id_uniqueness(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Check whether the join key ``id`` is unique in each source table."""
    sources = {"rest_info": listings, "rest_price": prices}
    counts = {
        name: duplicates.count_duplicates(df, ["id"]) for name, df in sources.items()
    }
    return union_with_labels(counts, "table_name")


def audit_duplicate_listings(listings: DataFrame) -> DataFrame:
    """Report which listings deduplication keeps and drops for each duplicated venue."""
    scored = checkpoint(
        normalize_listings(listings).select("row_id", *VENUE_KEYS, "completeness")
    )
    return duplicates.audit_duplicates(scored, VENUE_KEYS, "completeness")


def dedup_by_file_order(listings: DataFrame) -> DataFrame:
    """Deduplicate listings by file order, as a baseline for completeness-based deduplication.

    Keeps the last row per venue and category, treating it as a correction of earlier ones, then
    the first remaining row per venue.
    """
    keys = ["name", "category", "address"]
    normalized = normalize_columns(listings.select("row_id", "id", *keys), keys)
    return duplicates.keep_first(duplicates.keep_last(normalized, keys), VENUE_KEYS)


def check_always_open_flag(venues: DataFrame) -> DataFrame:
    """Validate the 24/7 flag for each ``hours`` value against an exact match on ``ALWAYS_OPEN``."""
    result = validate_flag(venues, "hours", "is_24_7", F.col("hours") == ALWAYS_OPEN)
    return result.withColumnRenamed("n", "venues")


def always_open_examples(venues: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` venues per 24/7 flag value, flagged first, for manual review."""
    flags = venues.select("row_id", "hours", "is_24_7")
    examples = top_rows_per_group(flags, ["is_24_7"], ["row_id"], limit).drop(
        "position"
    )
    return top_rows(examples, [F.desc("is_24_7"), "row_id"], 2 * limit)


def find_category_conflicts(venues: DataFrame) -> DataFrame:
    """Find names listed under multiple categories, which split a chain in the chain ranking."""
    conflicts = duplicates.find_conflicting_attributes(venues, ["name"], "category")
    return conflicts.toDF("name", "categories", "category_count", "venues")


def find_implausibly_large_venues(
    venues: DataFrame, seat_threshold: int = 1000, limit: int = 5
) -> DataFrame:
    """Return the largest venues with more than ``seat_threshold`` seats.

    Such seat counts usually describe a whole building rather than a single venue.
    """
    outliers = venues.filter(F.col("seats") > seat_threshold).select(
        "row_id", *VENUE_KEYS, "category", "seats"
    )
    return top_rows(outliers, [F.desc("seats"), "row_id"], limit)


def find_venues_at_top_address(venues: DataFrame) -> DataFrame:
    """Find venues at the most frequent address, to distinguish a food hall from a placeholder."""
    locations = checkpoint(
        venues.select("address", "row_id", "name", "category", "seats")
    )
    top_address = top_values(locations, ["address"], 1)
    return locations.join(F.broadcast(top_address), "address", "left_semi")


def check_bill_parsing(venues: DataFrame) -> DataFrame:
    """Compare parsed amounts with the source's estimates for each bill type."""
    parsed_amount = F.col("corrected_avg_bill")
    source_amount = F.coalesce("middle_avg_bill", "middle_coffee_cup")
    parsed = with_parsed_bill(venues.filter(F.isnotnull("avg_bill")))
    return parsed.groupBy(bill_type().alias("bill_type")).agg(
        F.count("*").alias("venues"),
        F.count_if(parsed_amount == source_amount).alias("agreeing"),
        F.count_if(parsed_amount != source_amount).alias("differing"),
        F.count_if(parsed_amount.isNotNull() & source_amount.isNull()).alias(
            "recovered"
        ),
        F.count_if(parsed_amount.isNull()).alias("unparsed"),
    )


def count_bill_prefixes(prices: DataFrame) -> DataFrame:
    """Count rows and non-null source estimates for each ``avg_bill`` prefix."""
    bills = prices.filter(F.isnotnull("avg_bill"))
    return bills.groupBy(bill_type().alias("bill_type")).agg(
        F.count("*").alias("n"),
        F.count("middle_avg_bill").alias("with_bill"),
        F.count("middle_coffee_cup").alias("with_cup"),
    )
