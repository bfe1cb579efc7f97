"""The four customer mart reports. Amounts and percentages are rounded half away from zero."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.labels import Bands, format_days_and_hours, format_percent
from tallyglass.functions.numbers import (
    round_float_noise,
    integer_divide,
    rounded_ratio,
)
from tallyglass.operators.reshape import union_with_labels
from tallyglass.plans.marketplace.mart import CUSTOMER_KEYS

# Customer segments by number of orders: 1, 2 to 5, 6 to 10, and 11 or more.
ORDER_COUNT_SEGMENTS = Bands(
    (1, 2, 6, 11, math.inf),
    ("1 заказ", "2-5 заказов", "6-10 заказов", "11 и более заказов"),
)

_MONEY_TYPE = "decimal(28,2)"


def order_count_segments(
    mart: DataFrame, segments: Bands = ORDER_COUNT_SEGMENTS
) -> DataFrame:
    """Report user count, average order count and order cost per segment, highest cost first.

    Cost is order-weighted: total spend on delivered orders divided by the number of orders,
    including canceled ones.
    """
    order_count = F.sum("total_orders")
    report = mart.groupBy(segments.label("total_orders").alias("segment")).agg(
        F.count_distinct("user_id").alias("users_in_segment"),
        rounded_ratio(order_count, F.count("*"), 1)
        .cast("decimal(20,1)")
        .alias("avg_orders"),
        rounded_ratio(F.sum("total_order_costs"), order_count, 2)
        .cast(_MONEY_TYPE)
        .alias("avg_order_cost"),
    )
    return report.orderBy(F.desc_nulls_first("avg_order_cost"), "segment")


def top_customers(
    mart: DataFrame, limit: int = 15, min_orders: int = 3, *, nulls_first: bool = True
) -> DataFrame:
    """Return the top repeat customers by average order cost. Ties share a ``rank``.

    Customers without a delivered order have a null cost and sort first by default.
    """
    cost_desc = (F.desc_nulls_first if nulls_first else F.desc_nulls_last)(
        "avg_order_cost"
    )
    repeat_customers = mart.filter(F.col("total_orders") >= min_orders)
    # Ranking after the limit gives correct global ranks because all higher-ranked rows are kept.
    top_n = repeat_customers.orderBy(cost_desc, *CUSTOMER_KEYS).limit(limit)
    return top_n.select(
        "region",
        "user_id",
        F.rank().over(Window.orderBy(cost_desc)).alias("rank"),
        "total_orders",
        F.col("avg_order_cost").cast(_MONEY_TYPE),
    )


def top_customers_by_null_order(mart: DataFrame) -> DataFrame:
    """Union the ``top_customers`` results for both ``null_order`` values, 'first' and 'last'."""
    rankings = {
        "first": top_customers(mart),
        "last": top_customers(mart, nulls_first=False),
    }
    return union_with_labels(rankings, "null_order")


def region_summary(mart: DataFrame) -> DataFrame:
    """Report customers, orders, mean per-customer order cost and payment metrics by region."""
    customer_count = F.count("*")
    order_count = F.sum("total_orders")
    report = mart.groupBy("region").agg(
        customer_count.alias("users_count"),
        order_count.alias("orders_count"),
        _mean_of_means("avg_order_cost").cast(_MONEY_TYPE).alias("avg_order_cost"),
        format_percent(F.sum("num_installment_orders"), order_count).alias(
            "installment_orders_percent"
        ),
        format_percent(F.sum("num_orders_with_promo"), order_count).alias(
            "promo_orders_percent"
        ),
        format_percent(F.sum("used_cancel"), customer_count).alias(
            "cancelled_users_percent"
        ),
    )
    return report.orderBy("region")


def first_order_cohorts(mart: DataFrame, year: int = 2023) -> DataFrame:
    """Report cohort size, spending, ratings, money transfers and lifetime by first-order month."""
    first_order_ts = F.col("first_order_ts")
    start, end = (
        F.lit(f"{y:04d}-01-01").cast("timestamp_ntz") for y in (year, year + 1)
    )
    new_customers = mart.filter((first_order_ts >= start) & (first_order_ts < end))
    # A sum of intervals would overflow at 292,000 years, which a large cohort easily exceeds.
    lifetime_seconds = (F.col("last_order_ts") - first_order_ts).cast("decimal(20,6)")
    avg_lifetime_hours = integer_divide(F.sum(lifetime_seconds), F.count("*") * 3600)
    user_count = F.count_distinct("user_id")
    month_start = F.make_date(F.lit(year), "month_num", F.lit(1))
    by_month = new_customers.withColumn("month_num", F.month(first_order_ts)).groupBy(
        "month_num"
    )
    report = by_month.agg(
        F.date_format(month_start, "MMM yyyy").alias("month_name"),
        user_count.alias("users_count"),
        F.sum("total_orders").alias("orders_count"),
        _mean_of_means("avg_order_cost").cast(_MONEY_TYPE).alias("avg_order_cost"),
        _mean_of_means("avg_order_rating")
        .cast("decimal(12,2)")
        .alias("avg_order_rating"),
        format_percent(F.sum("used_money_transfer"), user_count, 1).alias(
            "used_money_transfer_percent"
        ),
        format_days_and_hours(avg_lifetime_hours).alias("avg_lifetime"),
    )
    return report.orderBy("month_num")


def _mean_of_means(column: str) -> Column:
    """Average a column of averages, removing floating-point error so that ties round correctly."""
    return round_float_noise(F.avg(F.col(column).cast("decimal(34,14)")))
