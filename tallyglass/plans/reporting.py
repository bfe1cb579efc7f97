"""Job reporting helpers for logging data quality checks and building single-row findings."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName, all_not_null, as_column
from tallyglass.functions.numbers import round_float_noise

logger = logging.getLogger(__name__)


def log_check(title: str, result: DataFrame) -> None:
    """Collect and log the result of a data quality check.

    The row count should be bounded by the schema, such as one row per table or column.
    """
    for row in result.collect():
        logger.info("%s: %s", title, row.asDict())


def scalar_finding(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Return a single-row finding with a null ``label`` and the aggregate as its ``value``."""
    label = F.lit(None).cast("string").alias("label")
    return df.agg(label, agg_expr.cast("double").alias("value"))


def top_group_finding(
    df: DataFrame, label: ColumnOrName, value: ColumnOrName
) -> DataFrame:
    """Return a finding for the group with the highest value, breaking ties by lowest label.

    Rows with a null label or value are ignored. If none remain, the result is one all-null row.
    """
    candidates = df.select(
        as_column(label).cast("string").alias("label"),
        as_column(value).cast("double").alias("value"),
    ).filter(all_not_null(["label", "value"]))
    top_row = F.min(F.struct(-round_float_noise("value"), "label", "value"))
    return candidates.agg(
        top_row["label"].alias("label"), top_row["value"].alias("value")
    )


def ranked_feature_finding(ranking: DataFrame, position: int) -> DataFrame:
    """Return a finding for the feature at ``position`` in an association ranking."""
    matched = ranking.filter((F.col("position") == position) & F.isnotnull("phik"))
    return matched.agg(
        F.min("feature").alias("label"), F.lit(None).cast("double").alias("value")
    )
