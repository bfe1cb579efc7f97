"""Incrementally maintain a table of delivered orders that have no payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyglass.operators.staging import checkpoint
from tallyglass.plans.marketplace.tables import DELIVERED, has_status
from tallyglass.sources.keyed_table import DELETED, KeyedTable
from tallyglass.streaming.runner import start_upserts

_SCHEMA = "order_id string, buyer_id bigint, order_purchase_ts timestamp_ntz"


def unpaid_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the unpaid orders table at ``path``."""
    return KeyedTable(spark, path, _SCHEMA, ["order_id"])


def start(
    orders: DataFrame,
    payments: DataFrame,
    table: KeyedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each delivered order until it has a payment with a non-null ``payment_sequential``.

    A payment may arrive before its order. A stream-stream outer join would need a time bound on
    payments, so both streams are instead aggregated into one fixed-size state row per order,
    regardless of its number of payments.
    """
    deliveries = orders.filter(has_status(DELIVERED)).withColumn("paid", F.lit(False))
    valid_payments = payments.filter(F.isnotnull("payment_sequential"))
    payment_events = valid_payments.select("order_id", F.lit(True).alias("paid"))
    events = deliveries.unionByName(payment_events, allowMissingColumns=True)
    per_order = events.groupBy("order_id").agg(
        F.max("buyer_id").alias("buyer_id"),
        F.max("order_purchase_ts").alias("order_purchase_ts"),
        F.bool_or("paid").alias(DELETED),
    )

    def build_changes(batch_df: DataFrame) -> DataFrame:
        # Most orders are paid before they would be inserted, so only write deletes for stored keys.
        updates = checkpoint(batch_df)
        deletes = table.read_keys(updates.filter(DELETED)).withColumn(
            DELETED, F.lit(True)
        )
        return updates.filter(~F.col(DELETED)).unionByName(deletes)

    return start_upserts(per_order, table, build_changes, interval)
