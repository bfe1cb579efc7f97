"""Tests for the customer mart, its reports and incremental refresh, using hand-computed cases."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyglass.operators.joins import build_bloom_filter
from tallyglass.plans.marketplace import queries, refresh, reports
from tallyglass.plans.marketplace.mart import build_mart, customer_features
from tallyglass.plans.marketplace.refresh import open_mart_table, refresh_mart
from tallyglass.plans.marketplace.tables import (
    CANCELED,
    DELIVERED,
    MONEY_TRANSFER,
    Marketplace,
)
from tallyglass.sources.tables import read_table
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    settings,
    with_read_count,
    write_sources,
)

NOON = datetime(2023, 5, 10, 12)


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    """User 1 has two accounts, user 2 only canceled orders, and user 3 a null payment sequence."""
    data_dir = write_sources(
        tmp_path_factory.mktemp("shop"),
        shop_users=[
            (10, 1, "north"),
            (11, 1, "north"),
            (20, 2, "north"),
            (30, 3, "north"),
        ],
        shop_orders=[
            ("a", 10, DELIVERED, datetime(2023, 1, 31, 23)),
            ("b", 11, DELIVERED, datetime(2023, 2, 1, 1)),
            *((order_id, 20, CANCELED, NOON) for order_id in "cde"),
            *((order_id, 30, DELIVERED, NOON) for order_id in "fgh"),
        ],
        order_items=[
            *[("a", 1, Decimal("100.00"), Decimal("0.50"))] * 2,
            ("a", 2, Decimal(999), None),
            ("c", 1, Decimal(5000), Decimal(0)),
            ("f", 1, Decimal("1.00"), Decimal(0)),
            ("g", 1, Decimal("1.01"), Decimal(0)),
        ],
        order_payments=[
            ("a", 2, MONEY_TRANSFER, 1),
            ("a", 3, "card", 6),
            ("f", None, MONEY_TRANSFER, 1),
        ],
        order_reviews=[("a", 5), ("a", 39), ("b", 2), ("f", None)],
    )
    return queries.customer_feature_mart(spark, data_dir)


def get_customer_row(mart, user_id):
    return mart.filter(F.col("user_id") == user_id).first()


def test_mart_avoids_join_fanout_and_averages_ratings_per_order_first(mart):
    row = get_customer_row(mart, 1)
    assert (row.total_orders, row.total_order_costs, row.avg_order_cost) == (
        2,
        201,
        201.0,
    )
    assert (row.avg_order_rating, row.num_orders_with_rating) == (3.0, 2)
    assert (
        row.used_money_transfer,
        row.used_installments,
        row.num_installment_orders,
    ) == (1, 1, 1)


def test_unknown_costs_and_payment_flags_stay_null(mart):
    row = get_customer_row(mart, 2)
    assert (row.total_order_costs, row.used_money_transfer, row.used_installments) == (
        None,
    ) * 3
    assert (row.canceled_orders_ratio, row.used_cancel, row.num_orders_with_promo) == (
        1.0,
        1,
        0,
    )
    row = get_customer_row(mart, 3)
    assert (row.used_money_transfer, row.used_installments, row.avg_order_rating) == (
        None,
        0,
        None,
    )


def test_lifetime_is_calendar_days_in_mart_and_elapsed_time_in_cohorts(mart):
    assert get_customer_row(mart, 1).lifetime == 1
    january = (
        reports.first_order_cohorts(mart).filter("month_name = 'Jan 2023'").first()
    )
    assert january.avg_lifetime == "0 days 2 hours"
    assert january.used_money_transfer_percent == "100.0%"


def test_null_costs_rank_first_or_last_and_half_cents_round_up(mart):
    assert_rows_equal(
        reports.top_customers_by_null_order(mart).drop("region", "total_orders"),
        [
            ("first", 2, 1, None),
            ("first", 3, 2, Decimal("1.01")),
            ("last", 3, 1, Decimal("1.01")),
            ("last", 2, 2, None),
        ],
    )


def test_mean_rounds_half_up_despite_floating_point_error(table, mart):
    # (100/3 + 100/3 + 100/3 + 0.02) / 4 is 25.005.
    costs_df = table("avg_order_cost double", zip([100 / 3 - 1e-14] * 3 + [0.02]))
    placeholder_columns = {
        name: F.lit(1) for name in mart.columns if name != "avg_order_cost"
    }
    summary_df = reports.region_summary(costs_df.withColumns(placeholder_columns))
    assert summary_df.first().avg_order_cost == Decimal("25.01")


def test_cohorts_ignore_session_time_zone(spark, awkward_dir):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        cohorts_df = queries.first_order_cohorts(spark, awkward_dir)
        assert_matches_sql(cohorts_df, awkward_dir, "first_order_cohorts")


def test_bucketed_catalog_tables_avoid_shuffle_on_order_id(
    spark, awkward_dir, tmp_path
):
    spark.sql(f"CREATE DATABASE bucketed LOCATION '{tmp_path}'")
    read_table(spark, awkward_dir, "shop_users").write.saveAsTable(
        "bucketed.shop_users"
    )
    for name in ("shop_orders", "order_items", "order_payments", "order_reviews"):
        writer = read_table(spark, awkward_dir, name).write
        writer.bucketBy(4, "order_id").saveAsTable(f"bucketed.{name}")
    with settings(spark, LARGE_TABLE_CONF):
        mart_df = build_mart(Marketplace.from_catalog(spark, "bucketed"))
        assert "hashpartitioning(order_id" not in get_physical_plan(mart_df)
        assert_matches_sql(mart_df, awkward_dir, "customer_feature_mart")


def test_lookup_ignores_unknown_and_duplicate_keys(spark, awkward_dir):
    payments = read_table(spark, awkward_dir, "order_payments").collect()
    result_df = queries.order_payment_lookup(
        spark, awkward_dir, ["order-0", "nowhere", "order-0"]
    )
    assert_rows_equal(result_df, [row for row in payments if row.order_id == "order-0"])
    assert queries.order_payment_lookup(spark, awkward_dir, []).isEmpty()


def test_refresh_matches_full_rebuild_and_rerun_is_noop(spark, tmp_path, either_size):
    old_orders = [("old-1", 1), ("old-2", 1), ("old-3", 2), ("old-4", 3)]
    new_orders = [("new-1", 4), ("new-2", 4), ("new-3", 5)]
    data_dir = write_sources(
        tmp_path / "shop",
        shop_users=[(1, 1, "big"), (2, 2, "big"), (5, 2, "big"), (3, 3, "fading")]
        + [(4, 4, "rising"), (6, 6, "rising")],
        shop_orders=[
            (*order, DELIVERED, NOON)
            for order in [*old_orders, ("old-5", 6), *new_orders]
        ],
    )
    shop = Marketplace.from_folder(spark, data_dir)
    is_new = F.col("order_id").startswith("new")
    table = open_mart_table(spark, str(tmp_path / "mart"))
    table.replace(
        build_mart(replace(shop, orders=shop.orders.filter(~is_new)), region_count=2)
    )

    report_df = refresh_mart(table, shop, shop.orders.filter(is_new), region_count=2)
    assert_rows_equal(
        report_df.select("user_id", "action", "orders_before", "orders_after"),
        [
            (1, "keep", 2, 2),
            (2, "update", 1, 2),
            (3, "delete", 1, None),
            (4, "insert", None, 2),
            (6, "insert", None, 1),
        ],
    )
    assert_rows_equal(table.read(), build_mart(shop, region_count=2).collect())

    version = table.next_version()
    rerun_report_df = refresh_mart(
        table, shop, shop.orders.filter(is_new), region_count=2
    )
    assert {row.action for row in rerun_report_df.collect()} == {"keep"}
    assert table.next_version() == version


def test_large_refresh_prunes_items_of_unaffected_customers(
    spark, tmp_path, monkeypatch
):
    data_dir = write_sources(
        tmp_path / "shop",
        shop_users=[(n, n, "north") for n in range(1000)],
        shop_orders=[(f"order-{n}", n, DELIVERED, NOON) for n in range(1000)],
        order_items=[(f"order-{n}", 1, Decimal(n), Decimal(0)) for n in range(1000)],
    )
    shop = Marketplace.from_folder(spark, data_dir)
    is_new = F.col("buyer_id") < 100
    table = open_mart_table(spark, str(tmp_path / "mart"))
    item_counts = []
    table.replace(build_mart(replace(shop, orders=shop.orders.filter(~is_new))))

    def spy_customer_features(filtered_shop, accounts):
        item_counts.append(filtered_shop.items.count())
        return customer_features(filtered_shop, accounts)

    monkeypatch.setattr(refresh, "customer_features", spy_customer_features)
    with settings(spark, LARGE_TABLE_CONF):
        refresh_mart(table, shop, shop.orders.filter(is_new))
    assert 100 <= sum(item_counts) < 150
    assert_rows_equal(table.read(), build_mart(shop).collect())


def test_refresh_skips_scans_for_unchanged_regions(spark, tmp_path):
    data_dir = write_sources(
        tmp_path / "shop",
        shop_users=[(n, n, "north") for n in range(10)],
        shop_orders=[(f"order-{n}", n, DELIVERED, NOON) for n in range(10)],
    )
    shop = Marketplace.from_folder(spark, data_dir)
    table = open_mart_table(spark, str(tmp_path / "mart"))

    def refresh_and_count_scans():
        users_df, users_read = with_read_count(shop.users)
        new_orders_df, new_orders_read = with_read_count(shop.orders)
        refresh_mart(table, replace(shop, users=users_df), new_orders_df)
        return users_read.value / 10, new_orders_read.value / 10

    assert refresh_and_count_scans() == (2, 0)
    assert refresh_and_count_scans() == (3, 1)
    assert_rows_equal(table.read(), build_mart(shop).collect())


def test_refresh_handles_null_keys_and_duplicate_rows(spark, tmp_path, either_size):
    buyers = [1, 2, 2, 2, 3, 4, None]
    data_dir = write_sources(
        tmp_path / "shop",
        shop_users=[
            (1, 1, "north"),
            (1, 1, "north"),
            (2, 2, None),
            (3, None, "north"),
            (4, 4, ""),
        ],
        shop_orders=[
            (f"order-{n}", buyer, DELIVERED, NOON) for n, buyer in enumerate(buyers)
        ]
        * 2,
    )
    shop = Marketplace.from_folder(spark, data_dir)
    table = open_mart_table(spark, str(tmp_path / "mart"))
    rebuilt_df = build_mart(shop)
    table.replace(rebuilt_df.withColumn("region", F.nullif("region", F.lit(""))))
    report_df = refresh_mart(table, shop, shop.orders).select(
        "user_id", "region", "action"
    )
    assert_rows_equal(
        report_df, [(1, "north", "keep"), (4, None, "delete"), (4, "", "insert")]
    )
    assert_rows_equal(table.read(), rebuilt_df.collect())


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_bloom_filter_produces_no_false_negatives_or_duplicates(table, key_type):
    keys = [None, *range(-300, 300, 2)]
    apply_bloom_filter = build_bloom_filter(
        table("key bigint", zip(keys * 2)), "key", len(keys)
    )
    assert_rows_equal(
        apply_bloom_filter(table(f"key {key_type}", zip(keys))), zip(keys)
    )
