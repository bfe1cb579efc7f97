"""Incrementally maintain order counts and first and last order times per customer and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyglass.functions.columns import all_not_null
from tallyglass.operators.staging import stage
from tallyglass.plans.marketplace.mart import CUSTOMER_KEYS, lifetime_days
from tallyglass.plans.marketplace.tables import (
    CANCELED,
    filter_closed_orders,
    has_status,
)
from tallyglass.sources.keyed_table import KeyedTable
from tallyglass.streaming.runner import start_upserts

_SCHEMA = (
    "user_id bigint, region string, first_order_ts timestamp_ntz, last_order_ts timestamp_ntz, "
    "lifetime int, total_orders bigint, num_canceled_orders bigint"
)


def activity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the customer activity table at ``path``."""
    return KeyedTable(spark, path, _SCHEMA, CUSTOMER_KEYS)


def start(
    orders: DataFrame, users: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Aggregate a stream of orders into the activity table for the customers in ``users``.

    A stream-static join would send all orders of a hot account to one task. To avoid this skew,
    each batch is pre-aggregated by account, then combined with the affected customers' stored rows.
    """
    accounts = users.filter(all_not_null(CUSTOMER_KEYS))

    def build_changes(batch_df: DataFrame) -> DataFrame:
        per_account = batch_df.groupBy("buyer_id").agg(
            F.min("order_purchase_ts").alias("first_order_ts"),
            F.max("order_purchase_ts").alias("last_order_ts"),
            F.count("*").alias("total_orders"),
            F.count_if(has_status(CANCELED)).alias("num_canceled_orders"),
        )
        new_activity = stage(
            _aggregate_activity(
                accounts.join(stage(per_account).for_lookup(), "buyer_id")
            )
        )
        stored_activity = table.read_keys(new_activity.for_lookup())
        return _aggregate_activity(new_activity.rows.unionByName(stored_activity))

    return start_upserts(filter_closed_orders(orders), table, build_changes, interval)


def _aggregate_activity(activity: DataFrame) -> DataFrame:
    totals = activity.groupBy(*CUSTOMER_KEYS).agg(
        F.min("first_order_ts").alias("first_order_ts"),
        F.max("last_order_ts").alias("last_order_ts"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("num_canceled_orders").alias("num_canceled_orders"),
    )
    return totals.withColumn("lifetime", lifetime_days())
