"""Data quality checks for the marketplace tables. Violations are returned as rows, never raised.

``with_items``, ``with_payments`` and ``with_reviews`` each aggregate a child table by order and
left join it to the orders; the added columns are null for orders with no child rows. The checks
filter on those columns, so they can all share the same joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.frequencies import top_values, value_counts
from tallyglass.operators.joins import attach, lookup_join
from tallyglass.operators.quantiles import VALUE, FrequencyTable, approx_percentiles
from tallyglass.operators.ranking import with_row_number
from tallyglass.operators.skew import detect_hot_keys
from tallyglass.operators.staging import checkpoint
from tallyglass.plans.marketplace.tables import (
    DELIVERED,
    filter_closed_orders,
    five_point_score,
    has_status,
    order_cost,
)

# Lower bounds of the low, normal, high, very high and extra high order cost bands.
LOW_COST = 700
NORMAL_COST = 1500
HIGH_COST = 5522
VERY_HIGH_COST = 15_000
EXTREME_COST = 100_000


def score_scale(reviews: DataFrame) -> DataFrame:
    """Return each raw review score with its five-point equivalent and review count."""
    rescaled = five_point_score(lowest_rescaled=10).alias("rescaled_score")
    counts = value_counts(reviews, ["review_score"], "reviews")
    return counts.select("review_score", rescaled, "reviews")


def with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add each order's ``cost`` and ``numbered_items``, the count of non-null item IDs."""
    item_stats = items.groupBy("order_id").agg(
        order_cost().alias("cost"), F.count("order_item_id").alias("numbered_items")
    )
    return orders.join(item_stats, "order_id", "left")


def with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the count of each order's ``payments`` and the range of their sequence numbers."""
    payment_stats = payments.groupBy("order_id").agg(
        F.min("payment_sequential").alias("min_sequential"),
        F.max("payment_sequential").alias("max_sequential"),
        F.count("*").alias("payments"),
    )
    return orders.join(payment_stats, "order_id", "left")


def with_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the count of each order's ``reviews`` and the range of their raw scores."""
    review_stats = reviews.groupBy("order_id").agg(
        F.count("*").alias("reviews"),
        F.min("review_score").alias("min_score"),
        F.max("review_score").alias("max_score"),
    )
    return orders.join(review_stats, "order_id", "left")


def find_multi_review_orders(orders: DataFrame) -> DataFrame:
    """Filter ``with_reviews`` output to closed orders with more than one review."""
    multi_review_orders = filter_closed_orders(orders).filter(F.col("reviews") > 1)
    return multi_review_orders.select("order_id", "reviews", "min_score", "max_score")


def find_unreviewed_orders(orders: DataFrame) -> DataFrame:
    """Filter ``with_reviews`` output to orders with no reviews, regardless of status."""
    return orders.filter(F.isnull("reviews")).select("order_id", "order_status")


def find_payment_sequence_anomalies(
    orders: DataFrame, max_payments: int = 5
) -> DataFrame:
    """Filter ``with_payments`` output to closed orders with anomalous payment sequences.

    Flags orders that exceed ``max_payments`` or have multiple payments whose sequence starts above 1.
    """
    payment_count = F.col("payments")
    many_payments = payment_count > max_payments
    late_start = (payment_count > 1) & (F.col("min_sequential") > 1)
    anomalies = filter_closed_orders(orders).filter(many_payments | late_start)
    return anomalies.select(
        "order_id",
        "min_sequential",
        "max_sequential",
        "payments",
        many_payments.alias("many_payments"),
        F.coalesce(late_start, F.lit(False)).alias("late_start"),
    )


def find_unpaid_orders(orders: DataFrame) -> DataFrame:
    """Filter ``with_payments`` output to delivered orders with no payment sequence number."""
    return orders.filter(has_status(DELIVERED) & F.isnull("min_sequential")).select(
        "order_id"
    )


def count_empty_orders(orders: DataFrame) -> DataFrame:
    """Filter ``with_items`` output to closed orders with no item IDs, adding counts per status."""
    has_no_items = F.zeroifnull("numbered_items") == 0
    empty_orders = checkpoint(
        filter_closed_orders(orders)
        .filter(has_no_items)
        .select("order_id", "order_status")
    )
    return attach(
        empty_orders,
        value_counts(empty_orders, ["order_status"], "status_total"),
        ["order_status"],
    )


def order_costs(orders: DataFrame) -> DataFrame:
    """Select buyer and ``cost`` from ``with_items`` output for closed orders with an item ID."""
    non_empty_orders = filter_closed_orders(orders).filter(F.col("numbered_items") > 0)
    return non_empty_orders.select("order_id", "buyer_id", "cost")


def rank_order_costs(costs: DataFrame) -> DataFrame:
    """Assign each order a ``position`` by descending cost, with nulls first."""
    return with_row_number(
        costs.select("order_id", "cost"), [F.desc_nulls_first("cost"), "order_id"]
    )


def cost_distribution(costs: DataFrame) -> DataFrame:
    """Return one row with the mean, exact median, min and max cost, and order counts per band.

    The very high band includes the extra high band.
    """
    cost = F.col(VALUE)
    bands = {
        "extra_high_orders": cost > EXTREME_COST,
        "very_high_orders": cost > VERY_HIGH_COST,
        "high_orders": (cost > HIGH_COST) & (cost <= VERY_HIGH_COST),
        "normal_orders": (cost > NORMAL_COST) & (cost <= HIGH_COST),
        "low_orders": cost.between(LOW_COST, NORMAL_COST),
        "very_low_orders": cost < LOW_COST,
    }
    summary = FrequencyTable.of(costs, "cost").summarize(
        {"median_cost": 0.5},
        avg_cost=FrequencyTable.mean(),
        min_cost=F.min(cost),
        max_cost=F.max(cost),
        **{name: FrequencyTable.count(band) for name, band in bands.items()},
    )
    return summary.select("avg_cost", "median_cost", "min_cost", "max_cost", *bands)


def cost_percentiles_by_region(
    users: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate order cost percentiles per non-null region, salting hot buyer keys."""
    buyer_regions = users.filter(F.isnotnull("region")).select("buyer_id", "region")
    costs = order_costs(with_items(orders, items))
    hot_keys = detect_hot_keys(orders, ["buyer_id"])
    regional_costs = lookup_join(
        costs,
        buyer_regions,
        ["buyer_id"],
        "inner",
        nulls_match=False,
        hot=hot_keys,
        spread_by=["order_id"],
    )
    return approx_percentiles(regional_costs, "cost", percentiles, ["region"])


def get_order_payments(payments: DataFrame, order_ids: Sequence[str]) -> DataFrame:
    """Return all payments for the given orders. The filter is pushed down to the scan."""
    return payments.filter(F.col("order_id").isin(list(order_ids)))


def get_payments_for_top_orders(payments: DataFrame, top_n: int = 3) -> DataFrame:
    """Return all payments for the ``top_n`` orders by payment count."""
    top_orders = top_values(payments, ["order_id"], top_n).select("order_id")
    return payments.join(F.broadcast(top_orders), "order_id", "left_semi")
