"""Validate and join the bank's account and client data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import flag
from tallyglass.functions.numbers import finite_or_null
from tallyglass.operators.duplicates import count_row_and_key_duplicates
from tallyglass.operators.joins import join_many_to_many
from tallyglass.operators.reshape import union_with_labels

SOURCES = ("bank_information", "clients_information")

NUMERIC_FEATURES = [
    "objects",
    "products",
    "balance",
    "estimated_salary",
    "score",
    "credit_card",
    "loyalty",
    "is_balance",
    "age",
]
FEATURES = [*NUMERIC_FEATURES, "gender", "city"]


def prepare_customers(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Join accounts to client details and add the ``is_balance`` flag.

    The inputs are not deduplicated, so a duplicate ID produces one row per match. Duplicates are
    reported by ``check_duplicates`` and left for the data owners to fix.
    """
    cleaned_df = accounts.withColumns(
        {name: finite_or_null(name) for name in ("balance", "estimated_salary")}
    )
    flagged_df = cleaned_df.withColumn("is_balance", flag(F.isnotnull("balance")))
    return join_many_to_many(flagged_df, clients, ["userid"])


def check_duplicates(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Count duplicate rows and duplicate user IDs in each source."""
    duplicate_counts = {
        name: count_row_and_key_duplicates(df, ["userid"])
        for name, df in zip(SOURCES, (accounts, clients))
    }
    return union_with_labels(duplicate_counts, "table_name")
