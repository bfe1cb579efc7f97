"""Test that streaming results match batch results despite late files, crashes and restarts."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tallyglass.cli import main
from tallyglass.plans.marketplace.refresh import open_mart_table
from tallyglass.plans.marketplace.tables import CANCELED, DELIVERED, Marketplace
from tallyglass.sources.keyed_table import KeyedTable
from tallyglass.sources.tables import read_table
from tallyglass.streaming import (
    customer_activity,
    order_status,
    unpaid_orders,
    venue_directory,
)
from tallyglass.streaming.runner import read_stream
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    settings,
    write_rows,
    write_sources,
)

NUM_BATCHES = 3


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def write_landing_batch(landing, batch_index):
    for name in ("shop_orders", "order_payments", "rest_info"):
        rows = EDGE_CASE_TABLES[name][batch_index::NUM_BATCHES]
        write_rows(
            landing / f"{name}.parquet" / f"part-{batch_index}.parquet", name, rows
        )


def activity_job(spark, landing, output, data_dir):
    table = customer_activity.activity_table(spark, output)
    users_df = read_table(spark, data_dir, "shop_users")
    return table, customer_activity.start(
        read_stream(spark, landing, "shop_orders"), users_df, table
    )


def unpaid_job(spark, landing, output, data_dir):
    table = unpaid_orders.unpaid_table(spark, output)
    streams = (
        read_stream(spark, landing, name) for name in ("shop_orders", "order_payments")
    )
    return table, unpaid_orders.start(*streams, table)


def directory_job(spark, landing, output, data_dir):
    # Snapshot frequently so that a snapshot is written between restarts.
    table = replace(
        venue_directory.directory_table(spark, output), merges_per_snapshot=2
    )
    return table, venue_directory.start(read_stream(spark, landing, "rest_info"), table)


@pytest.mark.parametrize(
    ("job", "result"),
    [
        (activity_job, "stream_customer_activity"),
        (unpaid_job, "stream_unpaid_orders"),
        (directory_job, "stream_venues_dedup"),
    ],
)
def test_crashes_before_and_after_merge_do_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, job, result
):
    landing = tmp_path / "landing"
    original_merge = KeyedTable.merge

    def run_job():
        table, query = job(spark, str(landing), str(tmp_path / "table"), awkward_dir)
        query.awaitTermination()
        return table

    def crash_after_merge(table, changes, version):
        original_merge(table, changes, version)
        raise RuntimeError("staged crash")

    def crash_before_merge(table, changes, version):
        raise RuntimeError("staged crash")

    for batch_index, failing_merge in enumerate(
        [crash_after_merge, crash_before_merge]
    ):
        write_landing_batch(landing, batch_index)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="staged"
        ):
            patch.setattr(KeyedTable, "merge", failing_merge)
            run_job()
    write_landing_batch(landing, 2)
    table = run_job()
    assert table.next_version() == NUM_BATCHES
    assert_matches_sql(table.read(), awkward_dir, result)


def test_running_stream_lists_orders_only_while_unpaid(spark, tmp_path):
    source_names = ("shop_orders", "order_payments")
    for name in source_names:
        (tmp_path / f"{name}.parquet").mkdir()
    table = unpaid_orders.unpaid_table(spark, str(tmp_path / "table"))
    streams = (read_stream(spark, str(tmp_path), name) for name in source_names)
    query = unpaid_orders.start(*streams, table, interval="200 milliseconds")

    def ingest_batch(batch_index, order_ids, payments):
        orders = [(order_id, 1, "Доставлено", None) for order_id in order_ids]
        for name, rows in zip(source_names, (orders, payments)):
            # Write then rename so the stream never reads a partially written file.
            write_rows(tmp_path / "draft", name, rows)
            (tmp_path / "draft").rename(
                tmp_path / f"{name}.parquet" / f"{batch_index}.parquet"
            )
        # The first call may return based on a directory listing started before the files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return table.read().select("order_id")

    try:
        unpaid_df = ingest_batch(1, ["late", "never"], [("early", 1), ("never", None)])
        assert_rows_equal(unpaid_df, [("late",), ("never",)])
        assert_rows_equal(
            ingest_batch(2, ["early"], [("late", 2), ("late", 2)]), [("never",)]
        )
    finally:
        query.stop()
    changes_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{table.path}/changes-*"
    )
    assert_rows_equal(changes_df.select("order_id"), [("late",), ("late",), ("never",)])


def test_mart_uses_highest_version_of_each_order(spark, table, tmp_path, monkeypatch):
    items = [
        (order_id, 1, Decimal(price), Decimal(0))
        for order_id, price in [("a", 10), ("b", 5)]
    ]
    users = [(1, 1, "north"), (2, 2, "north")]
    data_dir = write_sources(tmp_path / "shop", shop_users=users, order_items=items)
    output = str(tmp_path / "mart")

    def ingest_batch(*updates):
        rows = [
            (order_id, buyer_id, status, None, version)
            for order_id, buyer_id, status, version in updates
        ]
        feed_writer = table(order_status.FEED_SCHEMA, rows).write.mode("append")
        feed_writer.parquet(f"{data_dir}/{order_status.FEED}.parquet")
        main(["order-status", "--input", data_dir, "--output", output])
        mart_df = open_mart_table(spark, output).read()
        return mart_df.select(
            "user_id", "total_orders", "num_canceled_orders", "total_order_costs"
        )

    def crash(*args):
        raise RuntimeError("staged crash")

    initial_df = ingest_batch(
        ("a", 1, DELIVERED, 2), ("b", 1, DELIVERED, 2), ("c", 2, DELIVERED, 1)
    )
    assert_rows_equal(initial_df, [(1, 2, 0, Decimal("15.00")), (2, 1, 0, None)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged"
    ):
        patch.setattr(order_status, "refresh_mart", crash)
        ingest_batch(
            ("a", 1, CANCELED, 3),
            ("a", 1, CANCELED, 3),
            ("b", 1, "new", 1),
            ("c", 2, None, 2),
        )
    assert_rows_equal(ingest_batch(), [(1, 2, 1, Decimal("5.00"))])


def test_large_batch_rewrites_orders_table_and_small_batch_appends(
    spark, table, tmp_path
):
    data_dir = write_sources(tmp_path / "shop", shop_users=[(1, 1, "north")])
    marketplace = Marketplace.from_folder(spark, data_dir)
    mart = open_mart_table(spark, str(tmp_path / "mart"))
    orders_table = order_status.open_current_orders_table(mart)

    def ingest_batch(*updates):
        rows = [
            (str(order_id), 1, status, None, version)
            for order_id, status, version in updates
        ]
        feed_writer = table(order_status.FEED_SCHEMA, rows).write.mode("append")
        feed_writer.parquet(f"{data_dir}/{order_status.FEED}.parquet")
        stream = read_stream(
            spark, data_dir, order_status.FEED, schema=order_status.FEED_SCHEMA
        )
        order_status.start(stream, marketplace, mart).awaitTermination()
        return mart.read().select("total_orders", "num_canceled_orders")

    initial_df = ingest_batch(
        *((order_id, DELIVERED, 2) for order_id in range(19)), (19, DELIVERED, None)
    )
    assert_rows_equal(initial_df, [(20, 0)])
    cancellations = [(order_id, CANCELED, 3) for order_id in range(5)] * 2
    updated_df = ingest_batch(
        *cancellations, (5, CANCELED, 1), (6, CANCELED, 2), (19, CANCELED, None)
    )
    assert_rows_equal(updated_df, [(20, 6)])
    assert "Exchange" not in get_physical_plan(orders_table.read())
    assert orders_table.stored_rows() == 20
    assert_rows_equal(ingest_batch((0, DELIVERED, 2), (7, CANCELED, 3)), [(20, 7)])
    assert (orders_table.stored_rows(), orders_table.next_version()) == (21, 3)
