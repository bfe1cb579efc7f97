"""One- and two-dimensional histograms. Null and non-finite values are ignored.

Most operators scan the input twice, once for the range and once for the counts, and shuffle only
aggregated bins. Persist or checkpoint an input that is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from tallyglass.functions.columns import alias_columns, all_not_null
from tallyglass.functions.grids import grid_cell, grid_indexes, grid_point
from tallyglass.functions.numbers import finite_or_null
from tallyglass.operators.frequencies import value_counts, with_share
from tallyglass.operators.joins import attach, lookup_join
from tallyglass.operators.quantiles import FREQUENCY, VALUE, FrequencyTable
from tallyglass.operators.reshape import stack
from tallyglass.operators.staging import stage


def finite_values(df: DataFrame, value_col: str, keep_cols: Sequence[str]) -> DataFrame:
    """Select ``keep_cols`` and a double ``value`` column from rows whose value is finite."""
    values_df = df.select(
        *keep_cols, finite_or_null(value_col).cast("double").alias("value")
    )
    return values_df.filter(F.isnotnull("value"))


def histogram(
    df: DataFrame,
    value_col: str,
    bins: int | Column,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute an equal-width histogram between each group's min and max, including empty bins.

    ``bins`` may depend on the group columns. Each bin includes its lower edge, and the last also
    includes its upper edge. If min equals max, the range is padded by 0.5 on each side. Returns a
    zero-based ``bin``, ``lower_edge``, ``upper_edge``, ``n``, and a ``density`` that integrates to
    1 per group. Each row counts once unless a ``weight`` column is given.
    """
    values_df = finite_values(df, value_col, [*by, weight] if weight else by)
    count = F.sum(weight) if weight else F.count("*")
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    group_stats = values_df.groupBy(*by).agg(
        (F.min("value") - padding).alias("_low"),
        (F.max("value") + padding).alias("_high"),
        count.alias("_total"),
    )
    ranges = stage(
        group_stats.filter(F.isnotnull("_low")).withColumn("_bins", F.lit(bins))
    )
    value, low, high, num_bins = map(F.col, ("value", "_low", "_high", "_bins"))
    width = (high - low) / num_bins

    def bin_edge(index: Column) -> Column:
        return grid_point(index, low, high, num_bins)

    # Floating-point division can be off by one bin for a value on an edge, so check the edges.
    estimate = F.least(F.floor(F.try_divide(value - low, width)), num_bins - 1)
    corrected = F.when(value < bin_edge(estimate), estimate - 1).when(
        value >= bin_edge(estimate + 1), estimate + 1
    )
    bin_index = F.least(corrected.otherwise(estimate), num_bins - 1).cast("int")
    binned = attach(values_df, ranges, by).withColumn("bin", bin_index)

    keys = [*by, "bin"]
    all_bins = ranges.rows.withColumn("bin", grid_indexes(num_bins))
    n = F.zeroifnull("n")
    return lookup_join(
        all_bins, binned.groupBy(*keys).agg(count.alias("n")), keys
    ).select(
        *keys,
        bin_edge(F.col("bin")).alias("lower_edge"),
        bin_edge(F.col("bin") + 1).alias("upper_edge"),
        n.alias("n"),
        F.try_divide(n, F.col("_total") * width).alias("density"),
    )


def histogram_with_quantiles(
    df: DataFrame,
    value_col: str,
    bins: int,
    by: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the ``histogram`` and named quantiles of each non-null group in a single scan."""
    freq_table = FrequencyTable.of(df.filter(all_not_null(by)), value_col, by)
    histogram_df = histogram(freq_table.rows, VALUE, bins, by, weight=FREQUENCY)
    return histogram_df.join(freq_table.summarize(quantiles), list(by))


def histogram_all_columns(df: DataFrame, bins: int = 10) -> DataFrame:
    """Compute bins and counts for every numeric column, keyed by ``column_name``."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    stacked = stack(df, numeric_cols, "column_name")
    return histogram(stacked, "value", bins, ["column_name"]).drop("density")


def histogram_shared_bins(
    df: DataFrame,
    value_col: str,
    width: int | Column,
    class_col: str,
    by: Sequence[str] = (),
    *,
    cover_max: bool = False,
) -> DataFrame:
    """Return the non-empty bins of each non-null class in ``class_col``, using shared bin edges.

    Edges are integers: they start at the group's minimum, truncated towards zero, and step by
    ``width`` up to its rounded maximum. Out-of-range values are excluded from counts and
    densities; ``cover_max`` extends the range at both ends to include every value.
    """
    values_df = finite_values(df, value_col, [*by, class_col])
    width = F.lit(width)
    if not isinstance(values_df.select(width).schema[0].dataType, IntegralType):
        raise TypeError("the edges are whole numbers, so the width must be an integer")
    low, high = F.min("value"), F.max("value")
    if cover_max:
        first_edge = F.floor(low).cast("double")
        num_bins = F.greatest(F.ceil((high - first_edge) / width), F.lit(1))
    else:
        first_edge = low - low % 1
        num_bins = F.floor((F.rint(high) - first_edge) / width)
    edges = {
        "_first": first_edge,
        "_last": first_edge + num_bins * width,
        "_width": width,
    }
    ranges = values_df.groupBy(*by).agg(*alias_columns(edges))

    value, first_edge, last_edge, step = map(F.col, ("value", *edges))
    in_range_df = attach(values_df, ranges, by).filter(
        F.isnotnull(class_col)
        & (first_edge < last_edge)
        & value.between(first_edge, last_edge)
    )
    # Integer operands keep the bin index exact. The last bin includes its upper edge.
    bin_index = F.floor((F.floor(value) - first_edge) / step)
    lower_edge = F.least(first_edge + bin_index * step, last_edge - step)
    binned = in_range_df.withColumn("lower_edge", lower_edge.try_cast("bigint"))
    keys = [*by, class_col, "lower_edge"]
    return with_share(value_counts(binned, keys), "n", [*by, class_col]).select(
        *keys,
        F.try_add("lower_edge", width).alias("upper_edge"),
        "n",
        (F.col("share") / width).alias("density"),
    )


def equal_width_cells(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, Column]:
    """Build an expression for each column that splits its range into ``bins`` equal-width bins.

    Runs one aggregation and collects only each column's min and max to the driver.
    """
    if not columns:
        return {}
    values = {name: finite_or_null(name).cast("double") for name in columns}
    range_exprs = {
        name: F.array(F.min(value), F.max(value)) for name, value in values.items()
    }
    (ranges,) = df.agg(*alias_columns(range_exprs)).collect()
    return {
        name: grid_cell(value, *ranges[name], bins) for name, value in values.items()
    }


def scatter_density(
    df: DataFrame, x: str, y: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a 2D histogram: the count ``n`` per non-empty cell of a grid shared by all groups."""
    points = df.filter(all_not_null([finite_or_null(x), finite_or_null(y)]))
    axes = {
        f"{name}_bin": expr
        for name, expr in equal_width_cells(points, [x, y], bins).items()
    }
    return value_counts(points.withColumns(axes), [*by, *axes])
