"""Food venue queries, each taking a Spark session and a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.operators import correlation, profiling, ranking, summaries
from tallyglass.operators.reshape import union_with_labels
from tallyglass.operators.staging import checkpoint
from tallyglass.operators.tokens import compare_vocabularies
from tallyglass.plans.reporting import log_check
from tallyglass.plans.venues import bills, checks, distributions, jobs, market, ratings
from tallyglass.plans.venues.prepare import deduplicate_venues, prepare_venues
from tallyglass.plans.venues.repair import repair_venues, with_parsed_bill
from tallyglass.sources.csv_files import export_sources
from tallyglass.sources.scratch import new_scratch_path
from tallyglass.sources.tables import read_table, read_tables

_TEXT_COLUMNS = ["name", "category", "address", "district", "hours"]


def venues_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sources to CSV, run the study in a new directory, and return its findings."""
    csv_dir = export_sources(spark, data_dir, jobs.SOURCES)
    return jobs.run_study(spark, csv_dir, new_scratch_path(spark, "venues-study"))


def repair_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sources to CSV, run the repair study in a new directory, and return its summary."""
    csv_dir = export_sources(spark, data_dir, jobs.SOURCES)
    return jobs.run_repair_study(
        spark, csv_dir, new_scratch_path(spark, "repair-study")
    )


def venues_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalized row per venue with prices, logging id uniqueness and row loss."""
    listings, prices = read_tables(spark, data_dir, *jobs.SOURCES)
    venues = checkpoint(prepare_venues(listings, prices))
    log_check("venues_id_uniqueness", checks.check_id_uniqueness(listings, prices))
    log_check("venues_row_loss", profiling.profile_row_loss(listings, venues))
    return venues


def venues_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's seats, bill and price level with missing values imputed."""
    return repair_venues(_load_venues_with_prices(spark, data_dir))


def venues_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of venues per category."""
    return market.category_mix(_load_venues_without_prices(spark, data_dir))


def venues_district_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return venue counts and shares per district, and per category in the central district."""
    return market.district_mix(_load_venues_without_prices(spark, data_dir))


def district_bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by venue count, with a count and share label for each."""
    return market.district_labels(_load_venues_without_prices(spark, data_dir))


def venues_chain_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and shares of chain and independent venues, overall and per category."""
    return market.chain_share(_load_venues_without_prices(spark, data_dir))


def venues_top_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 largest chains by venue count."""
    return market.top_chains(_load_venues_with_prices(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 largest chains, grouped by name regardless of category."""
    return market.top_brands(_load_venues_with_prices(spark, data_dir))


def seat_size_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tiny, normal and large venues per category, after imputing seats."""
    return market.size_classes(_load_venues_without_prices(spark, data_dir))


def venues_seating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics, the median and the mode of seats per category."""
    return market.seating(_load_venues_without_prices(spark, data_dir))


def compare_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median and mode of seats per category, with and without tiny and large venues."""
    return market.typical_seats(_load_venues_without_prices(spark, data_dir))


def venues_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by mean rating."""
    return ratings.ratings_by_category(_load_venues_without_prices(spark, data_dir))


def venues_rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank six features by their association with the rating."""
    venues = _load_venues_with_prices(spark, data_dir).select(
        *ratings.RATING_FEATURES, "rating"
    )
    return ratings.rating_drivers(checkpoint(venues))


def repaired_rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank twelve original and imputed features by their association with the binned rating."""
    repaired = ratings.repaired_with_features(_load_venues_with_prices(spark, data_dir))
    return ratings.repaired_rating_drivers(
        checkpoint(repaired.drop("avg_bill", "rating_cat"))
    )


def rating_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by their Pearson correlation with the rating."""
    return ratings.rating_correlations(_load_venues_with_prices(spark, data_dir))


def venues_rating_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating by price level, district and category, with display positions."""
    return ratings.rating_by_group(_load_venues_with_prices(spark, data_dir))


def rating_spread_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count venues per rating, by price level, district and category."""
    return ratings.rating_spread(_load_venues_with_prices(spark, data_dir))


def rating_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points and counts for rating against bill and against distance."""
    return ratings.rating_scatter(_load_venues_with_prices(spark, data_dir))


def crosstab_row_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each rating band within each category."""
    return ratings.rating_band_shares(_load_venues_without_prices(spark, data_dir))


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate linear regressions of rating on bill and on distance from the centre."""
    return ratings.rating_trends(_load_venues_with_prices(spark, data_dir))


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation matrix of the numeric venue columns."""
    columns = ["rating", *ratings.NUMERIC_FEATURES]
    return correlation.pearson_matrix(
        _load_venues_with_prices(spark, data_dir), columns
    )


def venues_bill_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median bill by district and by distance from the centre."""
    return bills.bill_by_location(_load_venues_with_prices(spark, data_dir))


def venues_bill_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of imputed bills by distance, and by category in the centre."""
    return bills.bill_boxplots(_load_venues_with_prices(spark, data_dir))


def bill_histograms_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of parsed bills for each price level."""
    return bills.bill_histograms(
        with_parsed_bill(_load_venues_with_prices(spark, data_dir))
    )


def bill_density_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a density curve of parsed bills for each price level, to overlay on its histogram."""
    parsed = with_parsed_bill(_load_venues_with_prices(spark, data_dir)).select(
        "price", "corrected_avg_bill"
    )
    return bills.bill_densities(checkpoint(parsed))


def bill_repair_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and imputed bills by distance from the centre."""
    imputed = bills.with_imputed_bills(
        _load_venues_with_prices(spark, data_dir), "distance", "middle_avg_bill"
    )
    return bills.compare_repaired_bills(imputed)


def seat_histograms_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of seats for each category."""
    return distributions.seat_histograms(_load_venues_without_prices(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for every numeric column."""
    return distributions.numeric_summary(_load_venues_with_prices(spark, data_dir))


def venues_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of ratings and bills."""
    venues = _load_venues_with_prices(spark, data_dir).select(
        *distributions.HISTOGRAM_BINS
    )
    return distributions.histograms(checkpoint(venues))


def kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates of ratings and bills, scaled to match their histograms."""
    venues = _load_venues_with_prices(spark, data_dir).select(
        *distributions.HISTOGRAM_BINS
    )
    return distributions.overlay_curves(checkpoint(venues))


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of seats and ratings, overall and per category."""
    return distributions.boxplots(_load_venues_without_prices(spark, data_dir))


def skew_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skewness and excess kurtosis of ratings, seats and bills."""
    return distributions.distribution_shapes(_load_venues_with_prices(spark, data_dir))


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return venues whose seat counts fall outside the box plot fences."""
    venues = _load_venues_without_prices(spark, data_dir).select(
        "row_id", "name", "category", "seats"
    )
    return summaries.outlier_rows(
        checkpoint(venues.filter(F.isnotnull("seats"))), "seats"
    )


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which listing is kept for each venue with duplicates."""
    return checks.audit_duplicate_listings(_load_listings(spark, data_dir))


def dedup_keep_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by file order, keeping one per venue."""
    return checks.dedup_by_file_order(_load_listings(spark, data_dir))


def validate_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the 24/7 flag against its source text and a stricter rule."""
    return checks.check_always_open_flag(_load_venues_without_prices(spark, data_dir))


def flag_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five venues with and without the 24/7 flag."""
    return checks.always_open_examples(_load_venues_without_prices(spark, data_dir))


def conflicting_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find venue names recorded under more than one category."""
    return checks.find_category_conflicts(_load_venues_without_prices(spark, data_dir))


def row_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of listings removed by deduplication."""
    return profiling.profile_row_loss(
        _load_listings(spark, data_dir), _load_venues_without_prices(spark, data_dir)
    )


def implausibly_large_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest venues listed with more than 1000 seats."""
    return checks.find_implausibly_large_venues(
        _load_venues_without_prices(spark, data_dir)
    )


def busiest_address_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all venues at the most frequent address."""
    return checks.find_venues_at_top_address(
        _load_venues_without_prices(spark, data_dir)
    )


def bill_parse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare amounts parsed from the bill text with the estimates in the source data."""
    return checks.check_bill_parsing(_load_venues_with_prices(spark, data_dir))


def bill_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per bill text prefix, and how many have a numeric value in the source."""
    return checks.count_bill_prefixes(read_table(spark, data_dir, "rest_price"))


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count, distinct count and mode of each raw text column."""
    return profiling.describe_text(
        _load_listings(spark, data_dir), ["id", *_TEXT_COLUMNS]
    )


def profile_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values in each raw text column that differ only in case or whitespace."""
    return profiling.profile_spellings(_load_listings(spark, data_dir), _TEXT_COLUMNS)


def profile_joint_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing value overlap per column pair, to show if one could impute the other."""
    columns = ["avg_bill", "hours", "price", "seats"]
    return profiling.profile_joint_missing(
        _load_venues_with_prices(spark, data_dir), columns
    )


def profile_null_vs_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null and zero seat counts in the raw listings, overall and per category."""
    listings = _load_listings(spark, data_dir)
    categorized = listings.filter(F.isnotnull("category"))
    scopes = {
        "category": profiling.profile_null_vs_zero(categorized, "seats", ["category"]),
        "all": profiling.profile_null_vs_zero(listings, "seats"),
    }
    return union_with_labels(scopes, "scope")


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw listings in file order."""
    return ranking.top_rows(_load_listings(spark, data_dir), ["row_id"], 5)


def sample_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return a random sample of 30 raw listings, deterministic for a given seed."""
    columns = ["row_id", "name", "category", "district", "rating", "seats"]
    return ranking.sample_rows(
        _load_listings(spark, data_dir).select(*columns), "row_id", 30, seed
    )


def vocabulary_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vocabularies of chain and independent venue names."""
    listings = _load_listings(spark, data_dir)
    chain = F.col("chain")
    return compare_vocabularies(
        listings.filter(chain == 1), listings.filter(chain == 0), "name"
    )


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rest_info")


def _load_venues_without_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prepared venues without the price join, for reports that use no price columns."""
    return deduplicate_venues(_load_listings(spark, data_dir))


def _load_venues_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_venues(*read_tables(spark, data_dir, *jobs.SOURCES))
