"""Food venue analysis jobs that read the two source CSV files and write result tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.operators.profiling import profile_missing, profile_row_loss
from tallyglass.operators.quantiles import exact_quantiles
from tallyglass.operators.reshape import union_with_labels
from tallyglass.plans.reporting import (
    scalar_finding,
    log_check,
    ranked_feature_finding,
    top_group_finding,
)
from tallyglass.plans.venues import bills, distributions, market, ratings
from tallyglass.plans.venues.checks import check_id_uniqueness
from tallyglass.plans.venues.prepare import prepare_venues
from tallyglass.plans.venues.repair import (
    repair_ledger,
    repair_venues,
    count_unpriced_venues,
)
from tallyglass.sources.csv_files import load_source_csvs
from tallyglass.sources.tables import write_table, write_tables

SOURCES = ("rest_info", "rest_price")

# List the slowest reports first so that the others run concurrently with them.
REPORTS = {
    "venues_repair": repair_venues,
    "venues_rating_drivers": ratings.rating_drivers,
    "venues_bill_boxplots": bills.bill_boxplots,
    "venues_top_chains": market.top_chains,
    "venues_ratings": ratings.ratings_by_category,
    "venues_rating_by_group": ratings.rating_by_group,
    "venues_histograms": distributions.histograms,
    "venues_seating": market.seating,
    "venues_bill_by_location": bills.bill_by_location,
    "venues_category_mix": market.category_mix,
    "venues_district_mix": market.district_mix,
    "venues_chain_share": market.chain_share,
}


def run_study(
    spark: SparkSession, input_dir: str, output_dir: str, *, multi_line: bool = True
) -> DataFrame:
    """Write the prepared venues and all checks and reports, overwriting previous output.

    Returns the persisted table of key findings.
    """
    listings, prices = load_source_csvs(
        spark, input_dir, SOURCES, multi_line=multi_line
    )
    venues = write_table(prepare_venues(listings, prices), output_dir, "venues_prepare")
    checks = {
        "venues_id_uniqueness": lambda: check_id_uniqueness(listings, prices),
        "venues_missing_values": lambda: profile_missing(venues),
        "venues_row_loss": lambda: profile_row_loss(listings, venues),
    }
    reports = {name: partial(report, venues) for name, report in REPORTS.items()}
    tables = write_tables(spark, output_dir, reports | checks)
    for name in checks:
        log_check(name, tables[name])
    return write_table(_build_findings(venues, tables), output_dir, "venues_findings")


def run_repair_study(
    spark: SparkSession, input_dir: str, output_dir: str, *, multi_line: bool = True
) -> DataFrame:
    """Write the repaired venues and imputation reports, overwriting previous output.

    Returns the persisted summary of imputed values per category.
    """
    venues = prepare_venues(
        *load_source_csvs(spark, input_dir, SOURCES, multi_line=multi_line)
    )
    repaired = write_table(
        ratings.repaired_with_features(venues), output_dir, "repaired_venues"
    )
    original_bills = repaired.select(
        F.col("original_price").alias("price"), "parsed_bill"
    )
    reports = {
        "repaired_rating_drivers": lambda: ratings.repaired_rating_drivers(repaired),
        "bill_histograms_by_price": lambda: bills.bill_histograms(
            original_bills, "parsed_bill"
        ),
        "bill_density_by_price": lambda: bills.bill_densities(
            original_bills, "parsed_bill"
        ),
        "bill_repair_effect": lambda: bills.compare_repaired_bills(repaired),
        "repair_ledger": lambda: repair_ledger(repaired),
        "unpriced_venues": lambda: count_unpriced_venues(repaired),
    }
    tables = write_tables(spark, output_dir, reports)
    log_check("unpriced_venues", tables["unpriced_venues"])
    return tables["repair_ledger"]


def _build_findings(venues: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    districts = tables["venues_district_mix"].filter(F.col("breakdown") == "district")
    district_bills = tables["venues_bill_by_location"].filter(
        (F.col("dimension") == "district") & (F.col("stat_type") == "median")
    )
    price_ratings = venues.groupBy("price").agg(F.avg("rating").alias("mean"))
    findings = {
        "venues": scalar_finding(venues, F.count("*")),
        "chain_share": scalar_finding(venues, F.avg((F.col("chain") == 1).cast("int"))),
        "median_seats": scalar_finding(
            exact_quantiles(venues, "seats", {"median": 0.5}), F.max("median")
        ),
        "largest_category": top_group_finding(
            tables["venues_category_mix"], "category", "venues"
        ),
        "largest_district": top_group_finding(districts, "label", "venues"),
        "best_rated_category": top_group_finding(
            tables["venues_ratings"], "category", "mean"
        ),
        "best_rated_price": top_group_finding(price_ratings, "price", "mean"),
        "dearest_district": top_group_finding(district_bills, "label", "value"),
        "strongest_driver": ranked_feature_finding(tables["venues_rating_drivers"], 1),
    }
    return union_with_labels(findings, "finding")
