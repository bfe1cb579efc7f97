"""Marketplace jobs that read a directory of source tables and write to an output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.functions.numbers import sum_or_zero
from tallyglass.operators.frequencies import value_counts
from tallyglass.operators.reshape import union_with_labels
from tallyglass.operators.staging import materialize
from tallyglass.plans.marketplace import audit, reports
from tallyglass.plans.marketplace.mart import build_mart
from tallyglass.plans.marketplace.refresh import open_mart_table, refresh_mart
from tallyglass.plans.marketplace.tables import (
    CANCELED,
    DELIVERED,
    Marketplace,
    has_status,
)
from tallyglass.sources.tables import read_tables, write_table, write_tables


def run_reports(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the customer mart and its four reports, overwriting any previous output.

    Returns control totals computed from the written tables: the ``row_count`` and the number of
    ``users`` for each ``output``.
    """
    marketplace = Marketplace.from_folder(spark, input_dir)
    mart = write_table(build_mart(marketplace), output_dir, "customer_feature_mart")
    outputs = {"customer_feature_mart": mart} | _write_reports(mart, output_dir)
    user_counts = {
        "customer_feature_mart": F.count_distinct("user_id"),
        "order_count_segments": sum_or_zero("users_in_segment"),
        "top_customers": F.count_distinct("user_id"),
        "region_summary": sum_or_zero("users_count"),
        "first_order_cohorts": sum_or_zero("users_count"),
    }
    control_totals = {
        name: df.agg(F.count("*").alias("row_count"), user_counts[name].alias("users"))
        for name, df in outputs.items()
    }
    return union_with_labels(control_totals, "output")


def run_refresh(
    spark: SparkSession, input_dir: str, output_dir: str, arrived_path: str
) -> DataFrame:
    """Incrementally refresh the mart and rewrite its reports. The first run does a full build.

    ``arrived_path`` must contain the new orders and any existing orders whose items, payments or
    reviews have changed. All of them must already be in the source tables. Returns the number of
    ``customers`` per ``action``.
    """
    marketplace = Marketplace.from_folder(spark, input_dir)
    changed_orders = spark.read.schema(marketplace.orders.schema).parquet(arrived_path)
    table = open_mart_table(spark, output_dir)
    changes = refresh_mart(table, marketplace, changed_orders)
    _write_reports(table.read(), output_dir)
    return value_counts(changes, ["action"], "customers")


def run_audit(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run all data quality checks, overwrite the audit tables and return finding counts."""
    orders, items, payments, reviews = read_tables(
        spark,
        input_dir,
        "shop_orders",
        "order_items",
        "order_payments",
        "order_reviews",
    )
    joined = audit.with_reviews(audit.with_payments(orders, payments), reviews)
    facts = materialize(audit.with_items(joined, items).drop("order_purchase_ts"))
    costs = audit.order_costs(facts)
    outputs = write_tables(
        spark,
        output_dir,
        {
            "audit_order_costs": lambda: audit.rank_order_costs(costs),
            "audit_cost_distribution": lambda: audit.cost_distribution(costs),
            "audit_empty_orders": lambda: audit.count_empty_orders(facts),
            "audit_score_scale": lambda: audit.score_scale(reviews),
            "audit_multiple_reviews": lambda: audit.find_multi_review_orders(facts),
            "audit_unreviewed_orders": lambda: audit.find_unreviewed_orders(facts),
            "audit_payment_sequences": lambda: audit.find_payment_sequence_anomalies(
                facts
            ),
            "audit_unpaid_orders": lambda: audit.find_unpaid_orders(facts),
        },
    )
    out_of_range_reviews = F.when(
        ~F.col("review_score").between(1, 5), F.col("reviews")
    )
    checks = {
        "off_scale_scores": (
            outputs["audit_score_scale"],
            sum_or_zero(out_of_range_reviews),
        ),
        "empty_canceled": (
            outputs["audit_empty_orders"],
            F.count_if(has_status(CANCELED)),
        ),
        "empty_delivered": (
            outputs["audit_empty_orders"],
            F.count_if(has_status(DELIVERED)),
        ),
        "multiple_reviews": (outputs["audit_multiple_reviews"], F.count("*")),
        "unreviewed": (outputs["audit_unreviewed_orders"], F.count("*")),
        "extreme_cost": (costs, F.count_if(F.col("cost") > audit.EXTREME_COST)),
        "many_payments": (
            outputs["audit_payment_sequences"],
            F.count_if("many_payments"),
        ),
        "late_start": (outputs["audit_payment_sequences"], F.count_if("late_start")),
        "unpaid": (outputs["audit_unpaid_orders"], F.count("*")),
    }
    counts = {
        name: df.agg(agg_expr.alias("findings"))
        for name, (df, agg_expr) in checks.items()
    }
    return union_with_labels(counts, "check_name")


def _write_reports(mart: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    report_builders = {
        "order_count_segments": lambda: reports.order_count_segments(mart),
        "top_customers": lambda: reports.top_customers_by_null_order(mart),
        "region_summary": lambda: reports.region_summary(mart),
        "first_order_cohorts": lambda: reports.first_order_cohorts(mart),
    }
    return write_tables(mart.sparkSession, output_dir, report_builders)
