"""Churn queries. Each takes a SparkSession and a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyglass.concurrency import run_concurrently
from tallyglass.operators import cleaning, frequencies, histograms, profiling
from tallyglass.operators.reshape import union_with_labels
from tallyglass.operators.staging import checkpoint, materialize
from tallyglass.plans.churn import jobs, leavers, profile, risk
from tallyglass.plans.churn.prepare import (
    FEATURES,
    SOURCES,
    prepare_customers,
    check_duplicates,
)
from tallyglass.plans.churn.profile import CONTINUOUS_FEATURES
from tallyglass.plans.reporting import log_check
from tallyglass.sources.csv_files import export_sources
from tallyglass.sources.scratch import new_scratch_path
from tallyglass.sources.tables import read_table, read_tables, write_table

_INTEGER_COLUMNS = {
    "bank_information": [
        "score",
        "objects",
        "products",
        "credit_card",
        "loyalty",
        "churn",
    ],
    "clients_information": ["age"],
}


def churn_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sources to CSV, run the study in a scratch directory and return its findings."""
    csv_dir = export_sources(spark, data_dir, SOURCES)
    return jobs.run_study(spark, csv_dir, new_scratch_path(spark, "churn-study"))


def churn_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join accounts to client details, logging duplicate rows and IDs in both tables."""
    accounts, clients = read_tables(spark, data_dir, *SOURCES)
    log_check("churn_repeats", check_duplicates(accounts, clients))
    return prepare_customers(accounts, clients)


def churn_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and proportions for each discrete feature."""
    customers = _load_checkpointed_customers(
        spark, data_dir, "userid", *profile.DISCRETE_FEATURES, "churn"
    )
    return profile.discrete_profile(customers)


def churn_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary and box plot statistics for balance, credit score, salary and age."""
    customers = materialize(
        _load_customers(spark, data_dir).select(*CONTINUOUS_FEATURES)
    )
    return profile.numeric_profile(customers)


def churn_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of balance, credit score, salary and age."""
    return profile.histograms(
        _load_checkpointed_customers(spark, data_dir, *CONTINUOUS_FEATURES)
    )


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the eleven features by their association with churn."""
    return leavers.churn_drivers(
        _load_checkpointed_customers(spark, data_dir, *FEATURES, "churn")
    )


def phik_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square independence test statistics for all pairs of customer columns."""
    return leavers.independence_tests(
        _load_checkpointed_customers(spark, data_dir, *FEATURES, "churn")
    )


def phik_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the phi-K correlation for all pairs of customer columns."""
    return leavers.association_matrix(
        _load_checkpointed_customers(spark, data_dir, *FEATURES, "churn")
    )


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's churn rate with the overall rate."""
    return leavers.churn_by_segment(_load_customers(spark, data_dir))


def pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per city, pivoted by churn label."""
    columns = {"churn_0": 0, "churn_1": 1}
    return frequencies.pivot_counts(
        _load_customers(spark, data_dir), "city", "churn", columns
    )


def churn_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churned and retained customers on shared bins of age, balance, salary and score."""
    customers = _load_checkpointed_customers(
        spark, data_dir, *CONTINUOUS_FEATURES, "churn"
    )
    return leavers.distributions_by_churn(customers)


def churn_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves of age, balance, salary and score for each churn label."""
    return leavers.curves_by_churn(
        _load_checkpointed_customers(spark, data_dir, *CONTINUOUS_FEATURES, "churn")
    )


def histogram_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an age histogram per churn label, each with its own bin edges."""
    return leavers.age_histograms(_load_customers(spark, data_dir))


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of age and balance for each churn label."""
    return leavers.age_balance_scatter(
        _load_checkpointed_customers(spark, data_dir, "age", "balance", "churn")
    )


def churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's out-of-sample churn risk and log the ROC AUC."""
    scored = checkpoint(risk.score_out_of_sample(_load_customers(spark, data_dir)))
    log_check("churn_risk_quality", risk.evaluate_risk_scores(scored))
    return scored


def churn_risk_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ROC AUC and mean calibration of the out-of-sample risk scores."""
    return risk.evaluate_risk_scores(
        risk.score_out_of_sample(_load_customers(spark, data_dir))
    )


def churn_typical_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median age of churned and retained customers."""
    return leavers.typical_age(_load_customers(spark, data_dir))


def churn_score_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per credit score of 840 or higher to check whether scores are capped."""
    return profile.count_top_scores(_load_customers(spark, data_dir))


def churn_account_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of the coded account columns to detect invalid codes."""
    return profile.account_codes(read_table(spark, data_dir, "bank_information"))


def histogram_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of each account column for exploratory analysis."""
    accounts = read_table(spark, data_dir, "bank_information")
    return histograms.histogram_all_columns(accounts.drop("userid"))


def missingness_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accounts with null and non-null balances."""
    return profiling.compare_by_missingness(
        read_table(spark, data_dir, "bank_information"),
        "balance",
        {
            "score": "mean",
            "objects": "median",
            "products": "median",
            "credit_card": "mean",
            "loyalty": "mean",
            "churn": "mean",
            "estimated_salary": "mean",
        },
    )


def downcast_integers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both bank tables with downcast integer columns and return their ranges and types."""
    output_dir = output_dir or new_scratch_path(spark, "bank-narrowed")

    def downcast_table(name: str) -> DataFrame:
        columns = _INTEGER_COLUMNS[name]
        downcast_df = cleaning.downcast_integers(
            read_table(spark, data_dir, name), columns
        )
        return cleaning.integer_ranges(
            write_table(downcast_df, output_dir, f"{name}_narrow"), columns
        )

    return union_with_labels(
        run_concurrently(spark, downcast_table, _INTEGER_COLUMNS), "table_name"
    )


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_customers(*read_tables(spark, data_dir, *SOURCES))


def _load_checkpointed_customers(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load and checkpoint the given customer columns for reports that scan them twice."""
    return checkpoint(_load_customers(spark, data_dir).select(*columns))
