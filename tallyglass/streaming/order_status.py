"""Maintain the customer mart from order status changes, including late and duplicate events."""

from __future__ import annotations

import posixpath
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyglass.operators.duplicates import deduplicate_by_order, keep_last
from tallyglass.operators.joins import lookup_join
from tallyglass.operators.staging import stage
from tallyglass.plans.marketplace.refresh import refresh_mart
from tallyglass.plans.marketplace.tables import Marketplace
from tallyglass.sources.keyed_table import KeyedTable
from tallyglass.sources.schemas import SCHEMAS
from tallyglass.streaming.runner import start_upserts

# The change feed has one row per order state. The highest version is the current state.
FEED = "order_versions"
FEED_SCHEMA = f"{SCHEMAS['shop_orders']}, version int"

# A batch with at least this fraction of the stored row count triggers a full rewrite of the orders.
_BULK_THRESHOLD = 0.25


def open_current_orders_table(mart: KeyedTable) -> KeyedTable:
    """Return the table holding each order's latest version, stored under the mart's path."""
    return KeyedTable(
        mart.spark, posixpath.join(mart.path, "orders"), FEED_SCHEMA, ["order_id"]
    )


def start(
    change_feed: DataFrame,
    shop: Marketplace,
    mart: KeyedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the mart from a stream of order versions, used instead of the orders in ``shop``.

    Each batch upserts newer versions, then recomputes the affected customers from the stored
    orders. This retracts the effect of earlier statuses and is safe to retry after a failure
    between the two steps.

    A small batch writes only the newer versions. A large batch rewrites the orders table in a
    single shuffle, so later reads do not have to deduplicate those versions again.
    """
    orders = open_current_orders_table(mart)

    def filter_newer_versions(batch_df: DataFrame) -> DataFrame:
        latest = stage(keep_last(batch_df, ["order_id"], "version"))
        stored_df = orders.read_keys(latest.for_lookup()).select("order_id", "version")
        joined_df = lookup_join(
            latest.rows, stored_df.toDF("order_id", "known"), ["order_id"]
        )
        return joined_df.filter(F.isnull("known") | (F.col("version") > F.col("known")))

    def build_snapshot_if_bulk(batch_df: DataFrame) -> DataFrame | None:
        min_bulk_rows = _BULK_THRESHOLD * orders.stored_rows()
        if min_bulk_rows and batch_df.count() < min_bulk_rows:
            return None
        stored_df = orders.read()
        # Break version ties in favor of the stored row, unless the version is null.
        combined_df = stored_df.withColumn(
            "wins_ties", F.isnotnull("version")
        ).unionByName(
            batch_df.to(stored_df.schema).withColumn("wins_ties", F.isnull("version"))
        )
        return deduplicate_by_order(
            combined_df, ["order_id"], [F.desc("version"), F.desc("wins_ties")]
        )

    def refresh(batch_df: DataFrame) -> None:
        refresh_mart(
            mart, replace(shop, orders=orders.read().drop("version")), batch_df
        )

    return start_upserts(
        change_feed,
        orders,
        filter_newer_versions,
        interval,
        after_merge=refresh,
        to_table=build_snapshot_if_bulk,
    )
