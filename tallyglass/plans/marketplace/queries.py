"""Marketplace queries, each taking a Spark session and a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.plans.marketplace import audit, jobs, reports
from tallyglass.plans.marketplace.mart import build_mart
from tallyglass.plans.marketplace.refresh import open_mart_table, refresh_mart
from tallyglass.plans.marketplace.tables import Marketplace
from tallyglass.sources.scratch import new_scratch_path
from tallyglass.sources.tables import read_table, read_tables, write_table


def marketplace_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart and its four reports to a new scratch directory and return control totals."""
    return jobs.run_reports(
        spark, data_dir, new_scratch_path(spark, "marketplace-reports")
    )


def marketplace_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all data quality findings to a new scratch directory and return their counts."""
    return jobs.run_audit(spark, data_dir, new_scratch_path(spark, "marketplace-audit"))


def customer_feature_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the customer mart, overwrite any previous version and return the written table."""
    output_dir = output_dir or new_scratch_path(spark, "marketplace-mart")
    return write_table(_load_mart(spark, data_dir), output_dir, "customer_feature_mart")


def customer_mart_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Write the mart as of ``cutoff``, refresh it with the remaining orders and report changes."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    purchase_ts = F.col("order_purchase_ts")
    is_old = purchase_ts < F.lit(cutoff).cast("timestamp_ntz")
    table = open_mart_table(spark, new_scratch_path(spark, "marketplace-mart"))
    table.replace(
        build_mart(replace(marketplace, orders=marketplace.orders.filter(is_old)))
    )
    return refresh_mart(
        table, marketplace, marketplace.orders.filter(~is_old | purchase_ts.isNull())
    )


def order_count_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by order count and report each segment's average order cost."""
    return reports.order_count_segments(_load_mart(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top repeat customers by average order cost, with nulls first and nulls last."""
    return reports.top_customers_by_null_order(_load_mart(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order and payment metrics for the top regions."""
    return reports.region_summary(_load_mart(spark, data_dir))


def first_order_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly cohorts of customers whose first order was in 2023."""
    return reports.first_order_cohorts(_load_mart(spark, data_dir))


def audit_score_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct review scores before and after rescaling."""
    return audit.score_scale(read_table(spark, data_dir, "order_reviews"))


def audit_empty_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered and canceled orders that have no items."""
    return audit.count_empty_orders(_load_orders_with_items(spark, data_dir))


def audit_multiple_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered and canceled orders with more than one review."""
    return audit.find_multi_review_orders(_load_orders_with_reviews(spark, data_dir))


def audit_unreviewed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders without a review."""
    return audit.find_unreviewed_orders(_load_orders_with_reviews(spark, data_dir))


def audit_order_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank non-empty delivered and canceled orders by descending cost."""
    return audit.rank_order_costs(
        audit.order_costs(_load_orders_with_items(spark, data_dir))
    )


def audit_cost_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize and bucket order costs to reveal outliers."""
    return audit.cost_distribution(
        audit.order_costs(_load_orders_with_items(spark, data_dir))
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles and 99th percentile of order cost per region."""
    tables = read_tables(spark, data_dir, "shop_users", "shop_orders", "order_items")
    return audit.cost_percentiles_by_region(*tables)


def audit_payment_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with unusually many payments or a payment sequence that does not start at 1."""
    return audit.find_payment_sequence_anomalies(
        _load_orders_with_payments(spark, data_dir)
    )


def audit_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered orders without a payment."""
    return audit.find_unpaid_orders(_load_orders_with_payments(spark, data_dir))


def order_payment_lookup(
    spark: SparkSession, data_dir: str, order_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return all payments for ``order_ids``, by default the top three orders by payment count."""
    payments = read_table(spark, data_dir, "order_payments")
    if order_ids is None:
        return audit.get_payments_for_top_orders(payments)
    return audit.get_order_payments(payments, order_ids)


def _load_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_mart(Marketplace.from_folder(spark, data_dir))


def _load_orders_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.with_items(*read_tables(spark, data_dir, "shop_orders", "order_items"))


def _load_orders_with_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.with_payments(
        *read_tables(spark, data_dir, "shop_orders", "order_payments")
    )


def _load_orders_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.with_reviews(
        *read_tables(spark, data_dir, "shop_orders", "order_reviews")
    )
