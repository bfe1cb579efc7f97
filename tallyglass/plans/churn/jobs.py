"""Churn jobs that read the two source CSV files and write results to an output directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.operators.profiling import profile_missing
from tallyglass.operators.reshape import union_with_labels
from tallyglass.plans.churn import leavers, profile, risk
from tallyglass.plans.churn.prepare import SOURCES, prepare_customers, check_duplicates
from tallyglass.plans.reporting import (
    scalar_finding,
    log_check,
    ranked_feature_finding,
    top_group_finding,
)
from tallyglass.sources.csv_files import load_source_csvs
from tallyglass.sources.tables import write_table, write_tables

# List the slowest reports first so that the others run concurrently with them.
REPORTS = {
    "churn_drivers": leavers.churn_drivers,
    "churn_density_curves": leavers.curves_by_churn,
    "churn_numeric_profile": profile.numeric_profile,
    "churn_histograms": profile.histograms,
    "churn_distributions": leavers.distributions_by_churn,
    "churn_customer_profile": profile.discrete_profile,
    "churn_by_segment": leavers.churn_by_segment,
    "churn_typical_age": leavers.typical_age,
}


def run_study(
    spark: SparkSession, input_dir: str, output_dir: str, *, multi_line: bool = True
) -> DataFrame:
    """Join the bank's source files and write the result, data quality checks and reports.

    Overwrites the output of earlier runs. Returns the saved table of key findings.
    """
    accounts, clients = load_source_csvs(
        spark, input_dir, SOURCES, multi_line=multi_line
    )
    customers = write_table(
        prepare_customers(accounts, clients), output_dir, "churn_prepare"
    )
    checks = {
        "churn_repeats": lambda: check_duplicates(accounts, clients),
        "churn_missing_in_accounts": lambda: profile_missing(accounts),
        "churn_missing_in_clients": lambda: profile_missing(clients),
    }
    reports = {name: partial(report, customers) for name, report in REPORTS.items()}
    output_tables = write_tables(spark, output_dir, reports | checks)
    for name in checks:
        log_check(name, output_tables[name])
    return write_table(
        _build_findings(customers, output_tables), output_dir, "churn_findings"
    )


def run_risk(
    spark: SparkSession, input_dir: str, output_dir: str, *, multi_line: bool = True
) -> DataFrame:
    """Write each customer's out-of-sample churn risk score and return ranking quality metrics."""
    accounts, clients = load_source_csvs(
        spark, input_dir, SOURCES, multi_line=multi_line
    )
    scores_df = risk.score_out_of_sample(prepare_customers(accounts, clients))
    saved_scores_df = write_table(scores_df, output_dir, "churn_risk")
    return write_table(
        risk.evaluate_risk_scores(saved_scores_df), output_dir, "churn_risk_quality"
    )


def _build_findings(
    customers: DataFrame, output_tables: Mapping[str, DataFrame]
) -> DataFrame:
    findings = {
        "customers": scalar_finding(customers, F.count("*")),
        "churn_rate": scalar_finding(customers, F.avg("churn")),
        "balance_share": scalar_finding(customers, F.avg("is_balance")),
    }
    for group, churn in (("stayed", 0), ("left", 1)):
        ages_df = output_tables["churn_typical_age"].filter(F.col("churn") == churn)
        for statistic in ("mean_age", "median_age"):
            findings[f"{statistic}_{group}"] = scalar_finding(ages_df, F.max(statistic))
    for feature in ("city", "products"):
        segments_df = output_tables["churn_by_segment"].filter(
            F.col("feature") == feature
        )
        findings[f"riskiest_{feature}"] = top_group_finding(
            segments_df, "value", "churn_rate"
        )
    for rank in (1, 2, 3):
        findings[f"driver_{rank}"] = ranked_feature_finding(
            output_tables["churn_drivers"], rank
        )
    return union_with_labels(findings, "finding")
