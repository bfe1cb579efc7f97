"""Customer feature mart with one row per user and region, for the top regions by order count.

The mart is rolled up in three steps, from child rows to orders to accounts to customers. Each step
aggregates before joining, so every join is one-to-one. This prevents join fan-out from inflating
sums and mitigates skew: even an account with a third of all orders shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import alias_columns, all_not_null
from tallyglass.operators.frequencies import value_counts
from tallyglass.plans.marketplace.tables import (
    CANCELED,
    DELIVERED,
    MONEY_TRANSFER,
    PROMO_CODE,
    Marketplace,
    filter_closed_orders,
    five_point_score,
    has_status,
    order_cost,
)

CUSTOMER_KEYS = ["user_id", "region"]
REGION_COUNT = 3

MART_SCHEMA = (
    "user_id bigint, region string, first_order_ts timestamp_ntz, last_order_ts timestamp_ntz, "
    "lifetime int, total_orders bigint, avg_order_rating double, num_orders_with_rating bigint, "
    "num_canceled_orders bigint, canceled_orders_ratio double, total_order_costs decimal(28,2), "
    "avg_order_cost double, num_installment_orders bigint, num_orders_with_promo bigint, "
    "used_money_transfer int, used_installments int, used_cancel int"
)

# Some payment sequences start at 2, so either number may identify an order's first payment.
_INITIAL_PAYMENT_NUMBERS = (1, 2)

# Least common multiple of 1 through 16. Scaling by it makes the mean of up to 16 scores an integer,
# so rating sums are exact and reruns give bit-identical results regardless of row order.
_SCORE_SCALE_FACTOR = 720_720.0


def build_mart(marketplace: Marketplace, region_count: int = REGION_COUNT) -> DataFrame:
    """Build activity, rating, spending and payment features for customers in the top regions."""
    regions = get_top_regions(marketplace, region_count)
    return customer_features(
        marketplace, filter_accounts_by_region(marketplace.users, regions)
    )


def get_top_regions(marketplace: Marketplace, limit: int = REGION_COUNT) -> DataFrame:
    """Return the top ``limit`` regions by closed order count.

    The result is small, so it has a broadcast hint. The null region is also ranked and sorts last
    on ties.
    """
    account_counts = value_counts(
        filter_closed_orders(marketplace.orders), ["buyer_id"], "orders"
    )
    by_region = account_counts.join(marketplace.users, "buyer_id").groupBy("region")
    region_counts = by_region.agg(F.sum("orders").alias("orders"))
    top_regions = region_counts.orderBy(
        F.desc("orders"), F.asc_nulls_last("region")
    ).limit(limit)
    return F.broadcast(top_regions.select("region"))


def filter_accounts_by_region(users: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the accounts in the given regions that have non-null customer keys."""
    return users.filter(all_not_null(CUSTOMER_KEYS)).join(
        regions, "region", "left_semi"
    )


def customer_features(marketplace: Marketplace, accounts: DataFrame) -> DataFrame:
    """Compute mart rows for ``accounts``, which must include every account of each customer."""
    totals = _aggregate_by_customer(_build_order_facts(marketplace), accounts)
    total_cents = (F.col("total_order_costs") * 100).cast("double")
    mean_rating = F.try_divide(
        "rating_units", F.col("rated_orders") * _SCORE_SCALE_FACTOR
    )
    return totals.select(
        *CUSTOMER_KEYS,
        "first_order_ts",
        "last_order_ts",
        lifetime_days().alias("lifetime"),
        "total_orders",
        mean_rating.alias("avg_order_rating"),
        F.col("rated_orders").alias("num_orders_with_rating"),
        "num_canceled_orders",
        F.try_divide("num_canceled_orders", "total_orders").alias(
            "canceled_orders_ratio"
        ),
        F.col("total_order_costs").cast("decimal(28,2)"),
        # Integer cents cast to double exactly, so equal averages produce identical doubles.
        F.try_divide(total_cents, F.col("costed_orders") * 100).alias("avg_order_cost"),
        "num_installment_orders",
        "num_orders_with_promo",
        F.col("used_money_transfer").cast("int"),
        F.col("used_installments").cast("int"),
        (F.col("num_canceled_orders") > 0).cast("int").alias("used_cancel"),
    )


def lifetime_days() -> Column:
    """Return the number of calendar days between a customer's first and last orders."""
    return F.datediff("last_order_ts", "first_order_ts")


def _build_order_facts(marketplace: Marketplace) -> DataFrame:
    """Build one row per closed order. Payment flags are null when their inputs are missing."""
    costs = marketplace.items.groupBy("order_id").agg(order_cost().alias("cost"))
    ratings = marketplace.reviews.groupBy("order_id").agg(
        F.avg(five_point_score(lowest_rescaled=6) * _SCORE_SCALE_FACTOR).alias(
            "rating_units"
        )
    )
    payment_type = F.col("payment_type")
    is_initial_payment = F.col("payment_sequential").isin(*_INITIAL_PAYMENT_NUMBERS)
    payments = marketplace.payments.groupBy("order_id").agg(
        (F.max("payment_installments") > 1).alias("in_installments"),
        F.bool_or(payment_type == PROMO_CODE).alias("with_promo"),
        F.bool_or((payment_type == MONEY_TRANSFER) & is_initial_payment).alias(
            "by_transfer"
        ),
    )
    facts = filter_closed_orders(marketplace.orders)
    for order_metrics in (costs, ratings, payments):
        facts = facts.join(order_metrics, "order_id", "left")
    return facts


def _aggregate_by_customer(order_facts: DataFrame, accounts: DataFrame) -> DataFrame:
    # Output column -> (account-level aggregate, function that rolls it up to customer level).
    metrics = {
        "first_order_ts": (F.min("order_purchase_ts"), F.min),
        "last_order_ts": (F.max("order_purchase_ts"), F.max),
        "total_orders": (F.count("*"), F.sum),
        "num_canceled_orders": (F.count_if(has_status(CANCELED)), F.sum),
        "rating_units": (F.sum("rating_units"), F.sum),
        "rated_orders": (F.count("rating_units"), F.sum),
        "total_order_costs": (F.sum("delivered_cost"), F.sum),
        "costed_orders": (F.count("delivered_cost"), F.sum),
        "num_installment_orders": (F.count_if("in_installments"), F.sum),
        "num_orders_with_promo": (F.count_if("with_promo"), F.sum),
        "used_money_transfer": (F.bool_or("by_transfer"), F.bool_or),
        "used_installments": (F.bool_or("in_installments"), F.bool_or),
    }
    return (
        order_facts.withColumn(
            "delivered_cost", F.when(has_status(DELIVERED), F.col("cost"))
        )
        .groupBy("buyer_id")
        .agg(
            *alias_columns(
                {name: account_agg for name, (account_agg, _) in metrics.items()}
            )
        )
        .join(accounts, "buyer_id")
        .groupBy(*CUSTOMER_KEYS)
        .agg(
            *alias_columns(
                {name: rollup_fn(name) for name, (_, rollup_fn) in metrics.items()}
            )
        )
    )
