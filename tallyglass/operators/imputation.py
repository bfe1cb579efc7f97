"""Null imputation and value classification based on group statistics.

A row with a null in any group column belongs to no group and gets no statistic. Each operator
scans its input twice, so persist or checkpoint an input that is expensive to compute. To skip the
first scan, pass a precomputed frequency table for the same column and groups as ``tally``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyglass.functions.columns import alias_columns, all_not_null, as_column, flag
from tallyglass.functions.numbers import finite_or_null
from tallyglass.operators.joins import attach, lookup_join
from tallyglass.operators.quantiles import VALUE, FrequencyTable
from tallyglass.operators.ranking import with_running_weight
from tallyglass.operators.staging import stage


def impute_group_mean(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    fallback: float | None = None,
) -> DataFrame:
    """Fill nulls with the group's mean, or with ``fallback`` if no mean is available."""
    means = {
        f"_mean_{index}": F.avg(finite_or_null(name))
        for index, name in enumerate(columns)
    }
    with_means = attach(
        df, df.groupBy(*by).agg(*alias_columns(means)), by, nulls_match=False
    )
    filled = {
        name: _fill_nulls(df, name, mean, fallback)
        for name, mean in zip(columns, means)
    }
    return with_means.withColumns(filled).drop(*means)


def impute_group_median(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    fallback: float | None = None,
    tally: FrequencyTable | None = None,
) -> DataFrame:
    """Fill nulls with the group's exact median, or with ``fallback`` if no median is available."""
    with_medians = _with_quantile(
        df, tally or FrequencyTable.of(df, column, by), 0.5, "_median"
    )
    filled = _fill_nulls(df, column, "_median", fallback)
    return with_medians.withColumn(column, filled).drop("_median")


def tally_after_median_imputation(
    tally: FrequencyTable, by: Sequence[str], fallback: float | None = None
) -> FrequencyTable:
    """Derive the frequencies per ``by`` after ``impute_group_median``, without a source scan."""
    return tally.regrouped(
        impute_group_median(tally.rows, VALUE, tally.by, fallback, tally), by
    )


def classify_by_group_quantile(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    output_col: str,
    lower_bound: float,
    quantile: float,
    tally: FrequencyTable | None = None,
) -> DataFrame:
    """Add a class column: 0 below ``lower_bound``, else 2 above the group's quantile, else 1.

    Null values get a null class. Rows without a group use 0 as the quantile threshold.
    """
    value = as_column(column)
    threshold = F.zeroifnull("_limit")
    size_class = (
        F.when(value < lower_bound, 0)
        .when(value > threshold, 2)
        .when(value.isNotNull(), 1)
    )
    with_thresholds = _with_quantile(
        df, tally or FrequencyTable.of(df, column, by), quantile, "_limit"
    )
    return with_thresholds.withColumn(output_col, size_class).drop("_limit")


def impute_nearest_category(
    df: DataFrame,
    category_col: str,
    value_col: str,
    tally: FrequencyTable | None = None,
) -> DataFrame:
    """Fill each null category with the category whose median is nearest to the row's value."""
    tally = tally or FrequencyTable.of(df, value_col, [category_col])
    medians = tally.summarize({"median": 0.5}).filter(all_not_null([category_col]))
    unlabelled = tally.rows.filter(F.isnull(category_col)).select(
        F.col(VALUE).alias(value_col)
    )
    nearest = nearest_label(unlabelled, value_col, medians, "median", category_col)
    joined = tally.attach(
        df, nearest.withColumnRenamed(category_col, "_nearest"), [value_col]
    )
    return joined.withColumn(category_col, F.coalesce(category_col, "_nearest")).drop(
        "_nearest"
    )


def nearest_label(
    df: DataFrame,
    value_col: str,
    reference_df: DataFrame,
    reference_col: str,
    label_col: str,
) -> DataFrame:
    """Return the label of the nearest reference point for each distinct finite value.

    Ties go to the lowest label. Values and reference points are sorted together, and a running
    count of reference points identifies each value's two neighbours. This avoids a cross join, so
    neither side has to be small.
    """
    values_df = df.select(
        value_col, finite_or_null(value_col).cast("double").alias("_at")
    ).distinct()
    references = reference_df.groupBy(
        finite_or_null(reference_col).cast("double").alias("_at")
    ).agg(F.min(label_col).alias("_label"))
    points = stage(
        values_df.unionByName(references, allowMissingColumns=True).filter(
            F.isnotnull("_at")
        )
    )
    is_reference = F.isnotnull("_label")
    running_counts = with_running_weight(points, ["_at", "_label"], flag(is_reference))

    # At running count k, a reference point bounds intervals k - 1 and k; a value is in interval k.
    interval = F.col("running_weight")
    intervals = F.when(is_reference, F.array(interval - 1, interval)).otherwise(
        F.array(interval)
    )
    with_intervals = running_counts.withColumn("_gap", F.explode(intervals))
    neighbours = F.collect_list(F.when(is_reference, F.struct("_at", "_label")))
    if points.is_small:
        with_neighbours = with_intervals.withColumn(
            "_neighbours", neighbours.over(Window.partitionBy("_gap"))
        )
    else:
        bounds = (
            with_intervals.filter(is_reference)
            .groupBy("_gap")
            .agg(neighbours.alias("_neighbours"))
        )
        with_neighbours = lookup_join(with_intervals, bounds, ["_gap"])
    distances = F.transform(
        "_neighbours",
        lambda point: F.struct(
            F.abs(point["_at"] - F.col("_at")), point["_label"].alias("label")
        ),
    )
    nearest = F.array_min(distances)["label"].alias(label_col)
    return with_neighbours.filter(F.isnotnull(value_col)).select(value_col, nearest)


def _with_quantile(
    df: DataFrame, tally: FrequencyTable, quantile: float, output_col: str
) -> DataFrame:
    return tally.attach(
        df, tally.summarize({output_col: quantile}), tally.by, nulls_match=False
    )


def _fill_nulls(
    df: DataFrame, column: str, statistic_col: str, fallback: float | None
) -> Column:
    """Fill nulls while preserving the column's type, rounding half to even for integer columns."""
    data_type = df.schema[column].dataType
    fill_value = F.coalesce(statistic_col, F.lit(fallback))
    if isinstance(data_type, IntegralType):
        fill_value = F.rint(fill_value)
    return F.coalesce(as_column(column), fill_value.cast(data_type))
