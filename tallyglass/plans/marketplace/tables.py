"""The five marketplace source tables and their order status and payment type codes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.sources.tables import read_table

# Order statuses and payment types as they appear in the source data.
DELIVERED = "Доставлено"
CANCELED = "Отменено"
PROMO_CODE = "промокод"
MONEY_TRANSFER = "денежный перевод"

_TABLE_NAMES = (
    "shop_users",
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
)


@dataclass(frozen=True)
class Marketplace:
    """Source tables for buyer accounts, orders, order items, payments and reviews.

    ``buyer_id`` is the unique key of ``users``, and ``order_id`` of ``orders``. A user
    (``user_id``) may have multiple accounts, possibly in different regions.
    """

    users: DataFrame
    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Marketplace:
        """Load the tables from Parquet files in ``folder``."""
        return cls(*(read_table(spark, folder, name) for name in _TABLE_NAMES))

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Marketplace:
        """Load the tables from a catalog namespace, such as a metastore database or JDBC schema."""
        return cls(*(spark.table(f"{namespace}.{name}") for name in _TABLE_NAMES))


def has_status(*statuses: str) -> Column:
    """Return a predicate that matches orders with any of the given statuses."""
    return F.col("order_status").isin(*statuses)


def filter_closed_orders(orders: DataFrame) -> DataFrame:
    """Return only delivered and canceled orders."""
    return orders.filter(has_status(DELIVERED, CANCELED))


def order_cost() -> Column:
    """Sum price plus delivery cost over an order's items, skipping items where either is null."""
    return F.sum(F.col("price") + F.col("delivery_cost")).cast("decimal(28,2)")


def five_point_score(lowest_rescaled: int) -> Column:
    """Normalize review scores to 5 points, treating scores >= ``lowest_rescaled`` as out of 50."""
    score = F.col("review_score")
    return F.when(score >= lowest_rescaled, (score / 10).cast("int")).otherwise(score)
