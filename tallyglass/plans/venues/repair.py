"""Impute missing seats, bills and price levels for prepared venues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.labels import Bands
from tallyglass.functions.numbers import range_midpoint
from tallyglass.operators.imputation import (
    classify_by_group_quantile,
    impute_group_median,
    impute_nearest_category,
    tally_after_median_imputation,
)
from tallyglass.operators.quantiles import FREQUENCY, VALUE, FrequencyTable
from tallyglass.operators.reshape import stack
from tallyglass.operators.staging import checkpoint

# Low, medium, high and very high ratings.
RATING_BANDS = Bands(
    (0, 3, 4, 4.5, 5.1), ("Низкая", "Средняя", "Высокая", "Очень высокая")
)

# Bounds for a normal-sized venue: a minimum seat count and an upper quantile within its category.
MIN_NORMAL_SEATS = 5
NORMAL_SEATS_QUANTILE = 0.75


def repair_venues(venues: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Impute each venue's seats, bill and price level, and add its size class and rating band.

    Missing bills are imputed from the price level, then missing price levels from the bill.
    The ``keep`` columns pass through. Frequency tables for seats and bills are computed once each;
    post-imputation statistics are derived from them and applied in a single final pass.
    """
    required_columns = [
        "row_id",
        "category",
        "district",
        "seats",
        "rating",
        "price",
        "corrected_avg_bill",
    ]
    parsed = checkpoint(
        with_parsed_bill(venues).select(*dict.fromkeys([*required_columns, *keep]))
    )
    bill_frequencies = FrequencyTable.of(parsed, "corrected_avg_bill", ["price"])
    imputed = impute_bills(impute_seats(parsed), bill_frequencies)
    imputed_frequencies = tally_after_median_imputation(bill_frequencies, ["price"])
    return impute_nearest_category(
        imputed, "price", "corrected_avg_bill", imputed_frequencies
    ).select(
        "row_id",
        "seats",
        "seats_type",
        RATING_BANDS.label("rating").alias("rating_cat"),
        "corrected_avg_bill",
        "price",
        *keep,
    )


def repair_with_originals(venues: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Run ``repair_venues``, adding ``original_seats``, ``original_price`` and ``parsed_bill``."""
    originals = {
        "original_seats": F.col("seats"),
        "original_price": F.col("price"),
        "parsed_bill": range_midpoint("avg_bill"),
    }
    return repair_venues(venues.withColumns(originals), [*originals, "avg_bill", *keep])


def repair_ledger(repaired: DataFrame) -> DataFrame:
    """Return null counts and medians before and after imputation, per ``field`` and category.

    Expects the output of ``repair_with_originals``. Price levels are categorical, so their
    medians are null.
    """
    states = {
        "seats before": "original_seats",
        "seats after": "seats",
        "bill before": "parsed_bill",
        "bill after": "corrected_avg_bill",
        "price before": F.when(F.isnotnull("original_price"), 0),
        "price after": F.when(F.isnotnull("price"), 0),
    }
    unpivoted = stack(repaired, states, "state", keep=["category"])
    summary = FrequencyTable.of(unpivoted, "value", ["state", "category"]).summarize(
        {"median": 0.5},
        venues=F.sum(FREQUENCY),
        missing=FrequencyTable.count(F.isnull(VALUE)),
    )
    field, phase = (F.substring_index("state", " ", index) for index in (1, -1))
    median = F.when(field != "price", F.col("median"))

    def get_metric(phase_name: str, metric: Column) -> Column:
        return F.max(F.when(phase == phase_name, metric))

    missing_before = get_metric("before", F.col("missing"))
    missing_after = get_metric("after", F.col("missing"))
    return summary.groupBy(field.alias("field"), "category", "venues").agg(
        missing_before.alias("missing_before"),
        (missing_before - missing_after).alias("filled"),
        missing_after.alias("missing_after"),
        get_metric("before", median).alias("median_before"),
        get_metric("after", median).alias("median_after"),
    )


def count_unpriced_venues(repaired: DataFrame) -> DataFrame:
    """Return one row counting venues missing both bill and price level, before and after repair."""
    return repaired.agg(
        F.count_if(F.isnull("parsed_bill") & F.isnull("original_price")).alias(
            "before_repair"
        ),
        F.count_if(F.isnull("corrected_avg_bill") & F.isnull("price")).alias(
            "after_repair"
        ),
    )


def impute_seats(venues: DataFrame) -> DataFrame:
    """Impute missing seats with the median for the venue's category and district.

    Adds the size class ``seats_type``: 0 for tiny, 1 for normal and 2 for large.
    """
    frequencies = FrequencyTable.of(venues, "seats", ["category", "district"])
    imputed_frequencies = tally_after_median_imputation(
        frequencies, ["category"], fallback=0
    )
    imputed = impute_group_median(
        venues, "seats", frequencies.by, fallback=0, tally=frequencies
    )
    return classify_by_group_quantile(
        imputed,
        "seats",
        imputed_frequencies.by,
        "seats_type",
        MIN_NORMAL_SEATS,
        NORMAL_SEATS_QUANTILE,
        imputed_frequencies,
    )


def bill_type() -> Column:
    """Extract the bill type, such as a cup of coffee, from the text before the first colon."""
    return F.substring_index("avg_bill", ":", 1)


def with_parsed_bill(venues: DataFrame) -> DataFrame:
    """Add ``corrected_avg_bill``, parsed from bill text of any type, including coffee and beer."""
    return venues.withColumn("corrected_avg_bill", range_midpoint("avg_bill"))


def impute_bills(
    parsed: DataFrame, frequencies: FrequencyTable | None = None
) -> DataFrame:
    """Impute missing or unparseable bills with the median for their price level."""
    return impute_group_median(
        parsed, "corrected_avg_bill", ["price"], tally=frequencies
    )
