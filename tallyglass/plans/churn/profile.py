"""Descriptive statistics for the bank's customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.labels import map_labels
from tallyglass.operators.duplicates import list_duplicates
from tallyglass.operators.frequencies import value_counts, value_shares
from tallyglass.operators.histograms import histogram
from tallyglass.operators.profiling import describe_numbers
from tallyglass.operators.reshape import stack, stack_labels

DISCRETE_FEATURES = [
    "objects",
    "products",
    "credit_card",
    "loyalty",
    "gender",
    "city",
    "is_balance",
]
HISTOGRAM_BINS = {"balance": 25, "score": 50, "estimated_salary": 50, "age": 37}
CONTINUOUS_FEATURES = list(HISTOGRAM_BINS)


def discrete_profile(customers: DataFrame) -> DataFrame:
    """Compute row count, distinct ``users`` and ``share`` per discrete feature and churn value.

    A direct distinct count would shuffle every ID once per feature. User and row counts differ
    only because of duplicate IDs, so the distinct count runs on those rows alone and the excess
    is subtracted from the row count.
    """
    features = [*DISCRETE_FEATURES, "churn"]
    group_cols = ["feature", "value"]
    shares_df = value_shares(
        stack_labels(customers, features, "feature"), "value", ["feature"]
    )
    duplicates_df = list_duplicates(customers, ["userid"])
    duplicate_counts_df = (
        stack_labels(duplicates_df, features, "feature", keep=["userid"])
        .groupBy(*group_cols)
        .agg((F.count("*") - F.count_distinct("userid")).alias("surplus"))
    )
    user_count = F.col("n") - F.zeroifnull("surplus")
    return shares_df.join(duplicate_counts_df, group_cols, "left").select(
        *group_cols, "n", user_count.alias("users"), "share"
    )


def account_codes(accounts: DataFrame) -> DataFrame:
    """Return the distinct values, including null, of the categorical account columns."""
    columns = ["objects", "products", "credit_card", "loyalty", "churn"]
    return stack(accounts, columns, "column_name", cast="bigint").distinct()


def count_top_scores(customers: DataFrame, min_score: int = 840) -> DataFrame:
    """Count customers per credit score at or above ``min_score``. A spike indicates a score cap."""
    return value_counts(
        customers.filter(F.col("score") >= min_score), ["score"], "customers"
    )


def numeric_profile(customers: DataFrame) -> DataFrame:
    """Compute exact summary and box plot statistics for the continuous features.

    Expects ``customers`` to be materialized.
    """
    stats_df = describe_numbers(customers, CONTINUOUS_FEATURES, continuous=True)
    summary_cols = ["n", "mean", "std", "min_value", "q1", "median", "q3", "max_value"]
    box_plot_cols = ["iqr", "lower_whisker", "upper_whisker"]
    return stats_df.select(
        F.col("column_name").alias("feature"), *summary_cols, *box_plot_cols
    )


def histograms(customers: DataFrame) -> DataFrame:
    """Compute equal-width histograms of the continuous features."""
    values_df = stack(customers, CONTINUOUS_FEATURES, "feature")
    num_bins = map_labels("feature", HISTOGRAM_BINS)
    return histogram(values_df, "value", num_bins, ["feature"]).drop("density")
