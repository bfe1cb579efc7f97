"""Incremental refresh of the stored customer mart."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.operators.joins import attach, build_bloom_filter
from tallyglass.operators.reshape import inline_table
from tallyglass.operators.staging import StagedTable, stage, stage_with_count
from tallyglass.plans.marketplace.mart import (
    CUSTOMER_KEYS,
    MART_SCHEMA,
    REGION_COUNT,
    filter_accounts_by_region,
    get_top_regions,
    customer_features,
)
from tallyglass.plans.marketplace.tables import Marketplace, filter_closed_orders
from tallyglass.sources.keyed_table import DELETED, KeyedTable


def open_mart_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the mart at ``path`` as a keyed table that supports incremental refresh."""
    return KeyedTable(spark, path, MART_SCHEMA, CUSTOMER_KEYS)


def refresh_mart(
    table: KeyedTable,
    marketplace: Marketplace,
    arrived: DataFrame,
    region_count: int = REGION_COUNT,
) -> DataFrame:
    """Incrementally update the stored mart to match a full rebuild and return a change report.

    ``marketplace`` holds the current source tables, and ``arrived`` the orders added or changed
    since the last refresh. Only the affected customers and any new top regions are recomputed, so
    an empty table gets a full build. The refresh is idempotent: rows are recomputed from the
    sources rather than from deltas, so a rerun writes nothing.
    """
    before = table.read()
    # The mart covers only a few regions. Inlining their names as literals lets Spark prune the
    # scans for added, retained or removed regions whenever that set is empty.
    top_regions = _collect_region_names(get_top_regions(marketplace, region_count)) - {
        None
    }
    stored_regions = _collect_region_names(before.select("region").distinct())
    region_lookup = F.broadcast(
        inline_table(table.spark, zip(top_regions), "region string")
    )
    eligible_accounts = filter_accounts_by_region(marketplace.users, region_lookup)
    retained_accounts = _filter_by_region(
        eligible_accounts, top_regions & stored_regions
    )
    added_accounts = _filter_by_region(eligible_accounts, top_regions - stored_regions)
    removed_rows = _filter_by_region(before, stored_regions - top_regions)

    stale_keys = stage(_find_affected_customers(retained_accounts, arrived))
    to_recompute = attach(
        retained_accounts, stale_keys, CUSTOMER_KEYS, "left_semi"
    ).unionByName(added_accounts)
    accounts, account_count = stage_with_count(to_recompute)
    recomputed = customer_features(
        _prefilter_by_accounts(marketplace, accounts, account_count),
        accounts.for_lookup(),
    )

    outdated = before.join(
        stale_keys.for_lookup(), CUSTOMER_KEYS, "left_semi"
    ).unionByName(removed_rows)
    changes = stage(_compute_changes(outdated, recomputed))
    if not changes.is_empty:
        table.merge(changes.rows)
    return change_report(before, table.read())


def change_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Assign each customer in either mart an ``action``: 'insert', 'delete', 'update' or 'keep'."""
    old = before.select(*CUSTOMER_KEYS, F.col("total_orders").alias("orders_before"))
    new = after.select(
        *CUSTOMER_KEYS,
        F.col("total_orders").alias("orders_after"),
        F.col("total_order_costs").alias("costs_after"),
    )
    action = (
        F.when(F.isnull("orders_before"), "insert")
        .when(F.isnull("orders_after"), "delete")
        .when(F.col("orders_before") != F.col("orders_after"), "update")
        .otherwise("keep")
    )
    return old.join(new, CUSTOMER_KEYS, "full").select(
        *CUSTOMER_KEYS,
        action.alias("action"),
        "orders_before",
        "orders_after",
        "costs_after",
    )


def _collect_region_names(regions: DataFrame) -> set[str | None]:
    return {row.region for row in regions.collect()}


def _filter_by_region(rows: DataFrame, names: set[str | None]) -> DataFrame:
    """Filter rows to the given regions. ``None`` in ``names`` matches a null region."""
    in_regions = F.col("region").isin(sorted(names - {None}))
    return rows.filter(in_regions | F.isnull("region") if None in names else in_regions)


def _find_affected_customers(accounts: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the distinct customer keys of accounts that have an order in ``arrived``."""
    affected_accounts = accounts.join(
        arrived.select("buyer_id").distinct(), "buyer_id", "left_semi"
    )
    return affected_accounts.select(*CUSTOMER_KEYS).distinct()


def _prefilter_by_accounts(
    marketplace: Marketplace, accounts: StagedTable, account_count: int
) -> Marketplace:
    """Prefilter closed orders and their child tables to ``accounts`` to reduce shuffle size.

    Key sets too large to broadcast use a Bloom filter. The mart's joins drop its false positives.
    """
    orders = filter_closed_orders(marketplace.orders)
    child_tables = (marketplace.items, marketplace.payments, marketplace.reviews)
    if accounts.is_small:
        orders = attach(orders, accounts, ["buyer_id"], "left_semi")
    else:
        orders = build_bloom_filter(accounts.rows, "buyer_id", account_count)(orders)
    staged_orders, order_count = stage_with_count(orders)
    if staged_orders.is_small:
        filtered = (
            df.join(staged_orders.for_lookup(), "order_id", "left_semi")
            for df in child_tables
        )
    else:
        filtered = map(
            build_bloom_filter(staged_orders.rows, "order_id", order_count),
            child_tables,
        )
    return Marketplace(marketplace.users, staged_orders.rows, *filtered)


def _compute_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the upserts and deletes needed to turn ``old`` into ``new``."""
    features = F.struct(*(name for name in new.columns if name not in CUSTOMER_KEYS))
    joined = old.select(*CUSTOMER_KEYS, features.alias("old")).join(
        new.select(*CUSTOMER_KEYS, features.alias("new")), CUSTOMER_KEYS, "full"
    )
    changed = joined.filter(~F.equal_null("old", "new"))
    return changed.select(*CUSTOMER_KEYS, "new.*", F.isnull("new").alias(DELETED))
