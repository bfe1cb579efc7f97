"""Market composition reports by venue category, district, chain and size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.labels import format_count_and_share, format_money
from tallyglass.functions.numbers import percent
from tallyglass.operators.frequencies import group_mode, top_values, value_shares
from tallyglass.operators.quantiles import FREQUENCY, VALUE, FrequencyTable
from tallyglass.operators.ranking import rank_report
from tallyglass.operators.reshape import with_overall_scope, stack_labels
from tallyglass.operators.staging import checkpoint, stage
from tallyglass.plans.venues.prepare import is_central
from tallyglass.plans.venues.repair import (
    MIN_NORMAL_SEATS,
    NORMAL_SEATS_QUANTILE,
    impute_seats,
)

# Label for a chain with no known price level (Russian for "no data").
MISSING_PRICE_LABEL = "нет данных"


def category_mix(venues: DataFrame) -> DataFrame:
    """Return the count and share of venues per category."""
    return value_shares(venues, "category", count="venues").drop("total")


def district_mix(venues: DataFrame) -> DataFrame:
    """Return venue counts and shares per district, and per category in the central district."""
    breakdowns = {
        "district": "district",
        "central_category": F.when(is_central(), F.col("category")),
    }
    labels = stack_labels(venues, breakdowns, "breakdown", "label")
    return value_shares(labels, "label", ["breakdown"], "venues").drop("total")


def district_labels(venues: DataFrame) -> DataFrame:
    """Rank districts by descending venue count, with count and share labels for a bar chart."""
    shares = value_shares(venues, "district", count="venues")
    label = format_count_and_share("venues", "total").alias("label")
    return rank_report(
        shares.select("district", "venues", label), [F.desc("venues"), "district"]
    )


def chain_share(venues: DataFrame) -> DataFrame:
    """Return counts and shares of chain and independent venues, overall and per category."""
    scoped = with_overall_scope(venues.select("category", "chain"), "category")
    return value_shares(scoped, "chain", ["scope", "category"], "venues").drop("total")


def top_chains(
    venues: DataFrame, count: int = 15, keys: Sequence[str] = ("name", "category")
) -> DataFrame:
    """Return the largest chains with their ratings, most common price level and mean bill.

    Ranking depends only on venue count, so medians and modes are computed only for the top chains.
    """
    keys = list(keys)
    columns = [*keys, "rating", "price", "middle_avg_bill"]
    chain_venues = checkpoint(venues.filter(F.col("chain") == 1).select(*columns))
    top_counts = stage(top_values(chain_venues, keys, count, "venues"))
    top_chain_venues = chain_venues.join(top_counts.for_lookup(), keys, "left_semi")
    ratings = FrequencyTable.of(top_chain_venues, "rating", keys).summarize(
        {"median_rating": 0.5}, avg_rating=FrequencyTable.mean()
    )
    bills = top_chain_venues.groupBy(*keys).agg(
        F.avg("middle_avg_bill").alias("avg_bill_mean")
    )
    prices = group_mode(top_chain_venues, "price", keys)
    chains = top_counts.rows.join(ratings, keys).join(prices, keys).join(bills, keys)
    return chains.select(
        "position",
        *keys,
        "venues",
        "avg_rating",
        "median_rating",
        F.coalesce("mode", F.lit(MISSING_PRICE_LABEL)).alias("modal_price"),
        "avg_bill_mean",
    )


def top_brands(venues: DataFrame) -> DataFrame:
    """Return ``top_chains`` grouped by name only, so a chain in several categories appears once."""
    brands = top_chains(venues, keys=["name"])
    return brands.withColumn("avg_bill_text", format_money("avg_bill_mean"))


def seating(venues: DataFrame) -> DataFrame:
    """Summarize seats per category: null, zero and size bucket counts, plus the median and mode."""
    seats = F.col(VALUE)
    buckets = {
        "seats_na": seats.isNull(),
        "seats_0": seats == 0,
        "seats_lt_5": seats < 5,
        "seats_5_1000": (seats >= 5) & (seats < 1000),
        "seats_ge_1000": seats >= 1000,
    }
    summary = FrequencyTable.of(
        venues.filter(F.isnotnull("category")), "seats", ["category"]
    ).summarize(
        {"seats_median": 0.5},
        venues=F.sum(FREQUENCY),
        seats_mode=FrequencyTable.mode(),
        **{
            name: FrequencyTable.count(condition) for name, condition in buckets.items()
        },
    )
    percentages = [percent(name, "venues").alias(f"{name}_pct") for name in buckets]
    return summary.select(
        "category", "venues", *buckets, *percentages, "seats_median", "seats_mode"
    )


def size_classes(venues: DataFrame) -> DataFrame:
    """Return the count and share of each size class per category, after imputing seats."""
    venue_seats = venues.filter(F.isnotnull("category")).select(
        "category", "district", "seats"
    )
    classified = impute_seats(checkpoint(venue_seats))
    return value_shares(classified, "seats_type", ["category"], "venues").drop("total")


def typical_seats(venues: DataFrame) -> DataFrame:
    """Return the median and mode of seats per category, for all and for normal-sized venues."""
    frequencies = FrequencyTable.of(
        venues.filter(F.isnotnull("category")), "seats", ["category"]
    )
    all_stats = frequencies.summarize(
        {"seat_limit": NORMAL_SEATS_QUANTILE, "median_all": 0.5},
        mode_all=FrequencyTable.mode(),
    ).select("category", "seat_limit", "median_all", "mode_all")
    seats = F.col(VALUE)
    normal_seats = F.when(seats.between(MIN_NORMAL_SEATS, F.col("seat_limit")), seats)
    normal_frequencies = frequencies.regrouped(
        frequencies.beside(all_stats).withColumn(VALUE, normal_seats), all_stats.columns
    )
    return normal_frequencies.summarize(
        {"median_normal": 0.5}, mode_normal=FrequencyTable.mode()
    ).select(*all_stats.columns, "median_normal", "mode_normal")
