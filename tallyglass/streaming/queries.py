"""Run the streaming jobs to completion over stored tables, as in a backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyglass.sources.scratch import new_scratch_path
from tallyglass.sources.tables import read_table
from tallyglass.streaming import customer_activity, unpaid_orders, venue_directory
from tallyglass.streaming.runner import replay_table


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all orders and return each customer's activity."""
    table = customer_activity.activity_table(
        spark, new_scratch_path(spark, "customer-activity")
    )
    orders = replay_table(spark, data_dir, "shop_orders")
    users = read_table(spark, data_dir, "shop_users")
    customer_activity.start(orders, users, table).awaitTermination()
    return table.read()


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all orders and payments and return the delivered orders that remain unpaid."""
    table = unpaid_orders.unpaid_table(spark, new_scratch_path(spark, "unpaid-orders"))
    orders = replay_table(spark, data_dir, "shop_orders")
    payments = replay_table(spark, data_dir, "order_payments")
    unpaid_orders.start(orders, payments, table).awaitTermination()
    return table.read()


def stream_venues_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all listings and return the deduplicated venue directory."""
    table = venue_directory.directory_table(
        spark, new_scratch_path(spark, "venue-directory")
    )
    venue_directory.start(
        replay_table(spark, data_dir, "rest_info"), table
    ).awaitTermination()
    return table.read()
