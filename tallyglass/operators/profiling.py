"""Data profiling: missing values, value domains and duplicates.

Each profile covers all of its columns in one scan and has one or more rows per ``column_name``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import alias_columns, as_column, flag
from tallyglass.functions.labels import map_labels
from tallyglass.functions.numbers import finite_or_null, parse_number, percent
from tallyglass.functions.text import normalize_text
from tallyglass.operators.frequencies import band_counts, value_counts
from tallyglass.operators.joins import attach
from tallyglass.operators.quantiles import (
    FREQUENCY,
    VALUE,
    FrequencyTable,
    exact_quantiles,
)
from tallyglass.operators.ranking import top_rows, top_rows_per_group
from tallyglass.operators.reshape import (
    aggregate_to_rows,
    inline_table,
    stack,
    stack_labels,
    with_null_row,
)
from tallyglass.operators.staging import checkpoint
from tallyglass.operators.summaries import describe_numeric, iqr_fences

# Distinct-count sketches have 2^15 registers, for a standard error of about 0.6%.
_SKETCH_BITS = 15


def profile_schema(rows: DataFrame) -> DataFrame:
    """Return each column's ``position``, ``data_type``, ``row_count`` and ``non_null`` count.

    NaN counts as null.
    """

    def profile_column(position: int, name: str, data_type: str) -> dict[str, Column]:
        value = as_column(name)
        nan_as_null = (
            F.nanvl(value, F.lit(None)) if data_type in ("float", "double") else value
        )
        return {
            "column_name": F.lit(name),
            "position": F.lit(position),
            "data_type": F.lit(data_type),
            "row_count": F.count("*"),
            "non_null": F.count(nan_as_null),
        }

    columns = enumerate(rows.dtypes, start=1)
    return aggregate_to_rows(
        rows, [profile_column(position, *column) for position, column in columns]
    )


def profile_missing(rows: DataFrame) -> DataFrame:
    """Rank the columns that have missing values by descending missing count.

    Returns each column's rank as ``position``, its ``missing`` count and its ``percent`` missing.
    """
    counts = profile_schema(rows).withColumn(
        "missing", F.col("row_count") - F.col("non_null")
    )
    missing_df = counts.filter(F.col("missing") > 0).drop("position")
    return top_rows(
        missing_df, [F.desc("missing"), "column_name"], len(rows.columns)
    ).select(
        "column_name",
        "position",
        "missing",
        percent("missing", "row_count").alias("percent"),
    )


def profile_joint_missing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each pair of columns, count the rows that are null in each, in both and in only one."""
    is_null = {name: F.isnull(as_column(name)) for name in columns}
    pairs = [
        {
            "col_a": F.lit(a),
            "col_b": F.lit(b),
            "missing_a": F.count_if(is_null[a]),
            "missing_b": F.count_if(is_null[b]),
            "missing_both": F.count_if(is_null[a] & is_null[b]),
        }
        for a, b in combinations(sorted(columns), 2)
    ]
    return aggregate_to_rows(rows, pairs).withColumns(
        {
            f"only_{side}": F.col(f"missing_{side}") - F.col("missing_both")
            for side in "ab"
        }
    )


def profile_null_vs_zero(
    rows: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's row count ``n`` and the counts and percentages of nulls and zeros."""
    value = as_column(column)
    conditions = {f"null_{column}": value.isNull(), f"zero_{column}": value == 0}
    counts = band_counts(rows, conditions, by, places=1)
    return counts.toDF(*by, "n", *conditions, "null_percent", "zero_percent")


def compare_by_missingness(
    rows: DataFrame, column: str, statistics: Mapping[str, Literal["mean", "median"]]
) -> DataFrame:
    """Compare the rows that have a finite number in ``column`` with those that do not.

    Returns one row per value of the flag ``is_<column>``, with ``n`` and the requested statistic
    of each other column, named like ``mean_score``. Clear differences indicate that values are not
    missing completely at random.
    """
    flag_col = f"is_{column}"
    flagged = rows.withColumn(flag_col, flag(finite_or_null(column).isNotNull()))
    mean_cols, median_cols = (
        {f"{stat}_{name}": name for name in statistics if statistics[name] == stat}
        for stat in ("mean", "median")
    )
    mean_exprs = {
        alias: F.avg(finite_or_null(name)) for alias, name in mean_cols.items()
    }
    summary = flagged.groupBy(flag_col).agg(
        F.count("*").alias("n"), *alias_columns(mean_exprs)
    )
    if median_cols:
        stacked = stack(flagged, median_cols, "statistic", keep=[flag_col])
        medians = exact_quantiles(
            stacked, "value", {"median": 0.5}, [flag_col, "statistic"]
        )
        pivoted = (
            medians.groupBy(flag_col)
            .pivot("statistic", list(median_cols))
            .max("median")
        )
        summary = summary.join(pivoted, flag_col)
    return summary.select(
        flag_col, "n", *(f"{stat}_{name}" for name, stat in statistics.items())
    )


def describe_numbers(
    rows: DataFrame, columns: Sequence[str], *, continuous: bool = False
) -> DataFrame:
    """Run ``describe_numeric`` per column for count, mean, spread, quartiles and box plot stats."""
    stacked = stack(with_null_row(rows), columns, "column_name")
    return describe_numeric(stacked, "value", ["column_name"], continuous=continuous)


def describe_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return non-null count ``n``, ``distinct_values``, ``top_value`` and ``top_count``."""
    stacked = stack(with_null_row(rows), columns, "column_name", VALUE, cast="string")
    return (
        value_counts(stacked, stacked.columns, FREQUENCY)
        .groupBy("column_name")
        .agg(
            FrequencyTable.count().alias("n"),
            F.count(VALUE).alias("distinct_values"),
            FrequencyTable.mode().alias("top_value"),
            F.max(F.when(F.isnotnull(VALUE), F.col(FREQUENCY))).alias("top_count"),
        )
    )


def count_column_values(rows: DataFrame) -> DataFrame:
    """Return each column's row count ``n`` per ``value``, cast to string and including null.

    Also returns the column's ``data_type``. Every column has a null row, even if its count is 0.
    """

    def normalize_zero(name: str, data_type: str) -> Column:
        # Adding zero converts -0.0 to 0.0.
        return as_column(name) + 0.0 if data_type == "double" else as_column(name)

    value_exprs = {
        name: normalize_zero(name, data_type) for name, data_type in rows.dtypes
    }
    stacked = stack(with_null_row(rows), value_exprs, "column_name", cast="string")
    return value_counts(stacked, stacked.columns).select(
        "column_name",
        map_labels("column_name", dict(rows.dtypes)).alias("data_type"),
        "value",
        (F.col("n") - flag(F.isnull("value"))).alias("n"),
    )


def profile_domain(
    rows: DataFrame, columns: Sequence[str], preview_size: int = 150
) -> DataFrame:
    """Return each column's row count ``n`` and ``percent`` per ``value``, including null.

    ``distinct_values`` is the column's cardinality. ``in_preview`` flags the first
    ``preview_size`` values in sort order (nulls last), which places variant spellings together.
    """
    stacked = stack(rows, columns, "column_name", cast="string")
    counts = checkpoint(value_counts(stacked, stacked.columns))
    sort_key = F.struct(F.isnull("value").alias("is_null"), "value")
    totals = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.count("*").alias("distinct_values")
    )
    preview_df = top_rows_per_group(
        counts, ["column_name"], [F.asc_nulls_last("value")], preview_size
    )
    preview_cutoffs = preview_df.groupBy("column_name").agg(
        F.max(sort_key).alias("preview_end")
    )
    return attach(
        counts, totals.join(preview_cutoffs, "column_name"), ["column_name"]
    ).select(
        *counts.columns,
        percent("n", "row_count").alias("percent"),
        "distinct_values",
        (sort_key <= F.col("preview_end")).alias("in_preview"),
    )


def profile_spellings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report how many values case and whitespace normalization would merge in each text column.

    Counts the distinct raw ``spellings``, the distinct ``normalized_values``, and the
    ``values_with_variants``. Values are deduplicated first to avoid normalizing every row.
    """
    spellings = stack(
        with_null_row(rows), columns, "column_name", cast="string"
    ).distinct()
    normalized = spellings.withColumn("value", normalize_text("value"))
    return (
        normalized.groupBy("column_name", "value")
        .agg(F.count("value").alias("n"))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("spellings"),
            F.count("value").alias("normalized_values"),
            F.count_if(F.col("n") > 1).alias("values_with_variants"),
        )
    )


def profile_numeric_domain(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse text columns as numbers and compute count, range, mean, median and clamped fences."""
    stacked = stack(with_null_row(rows), columns, "column_name", cast="string")
    return iqr_fences(
        stacked, parse_number("value"), ["column_name"], clamp=True
    ).select(
        "column_name",
        "n",
        "min_value",
        "mean",
        "median",
        "max_value",
        "lower_fence",
        "upper_fence",
    )


def profile_invalid_numbers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-null ``value`` that fails to parse as a number, with its row count ``n``."""
    stacked = stack_labels(rows, columns, "column_name")
    return value_counts(stacked.filter(parse_number("value").isNull()), stacked.columns)


def profile_frequency(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize each column's row counts per value, treating null as a single value."""
    stacked = stack(rows, columns, "column_name", cast="string")
    counts = value_counts(stacked, stacked.columns).select("column_name", "n")
    # A placeholder row with a null ``n`` keeps each column in the summary when the table is empty.
    placeholders = inline_table(
        rows.sparkSession, [(name,) for name in columns], "column_name string"
    )
    freq_table = FrequencyTable.of(
        counts.unionByName(placeholders, allowMissingColumns=True), "n", ["column_name"]
    )
    summary = freq_table.summarize(
        {"median_count": 0.5},
        distinct_values=FrequencyTable.count(),
        mean_count=FrequencyTable.mean(),
        mode_count=FrequencyTable.mode(),
        min_count=F.min(VALUE),
        max_count=F.max(VALUE),
    )
    statistic_cols = [
        f"{name}_count" for name in ("mean", "median", "mode", "min", "max")
    ]
    return summary.select("column_name", "distinct_values", *statistic_cols)


def approx_cardinality(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute an exact ``non_null`` count and a HyperLogLog ``distinct_estimate`` per column.

    Only fixed-size sketches are shuffled.
    """

    def profile_column(name: str) -> dict[str, Column]:
        value = as_column(name)
        # Hash first to support any column type and to count empty strings, which the sketch skips.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        return {
            "column_name": F.lit(name),
            "non_null": F.count(value),
            "distinct_estimate": F.hll_sketch_estimate(sketch),
        }

    return aggregate_to_rows(rows, [profile_column(name) for name in columns])


def validate_flag(
    rows: DataFrame, source_col: str, flag_col: str, rule: Column
) -> DataFrame:
    """Validate a derived 0/1 flag against an independent rule, for each source value."""
    with_expected = rows.select(source_col, flag_col, flag(rule).alias("expected"))
    return value_counts(with_expected, with_expected.columns).select(
        *with_expected.columns, F.equal_null(flag_col, "expected").alias("agrees"), "n"
    )


def profile_row_loss(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return one row of ``rows_before``, ``rows_after``, ``rows_removed`` and ``percent_lost``."""
    counts = before_df.agg(F.count("*").alias("rows_before"))
    return with_row_loss(
        counts.withColumn("rows_after", after_df.agg(F.count("*")).scalar())
    )


def with_row_loss(counts: DataFrame) -> DataFrame:
    """Add ``rows_removed`` and ``percent_lost``, based on ``rows_before`` and ``rows_after``."""
    with_removed = counts.withColumn(
        "rows_removed", F.col("rows_before") - F.col("rows_after")
    )
    return with_removed.withColumn(
        "percent_lost", percent("rows_removed", "rows_before")
    )
