"""Gaussian kernel density estimation (KDE)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.grids import grid_indexes, grid_point
from tallyglass.operators.frequencies import value_counts
from tallyglass.operators.histograms import finite_values
from tallyglass.operators.joins import attach, lookup_join
from tallyglass.operators.staging import stage

# A kernel underflows to zero beyond this many bandwidths, so truncating it there is lossless.
_EXACT_KERNEL_CUTOFF = 39.0
# A kernel is below 1e-13 of its peak beyond this many bandwidths.
_BINNED_KERNEL_CUTOFF = 8.0
_BINS_PER_BANDWIDTH = 12
# Smaller densities are sums of subnormal floats and are numerically unreliable.
_MIN_DENSITY = 1e-290


def density_curves(
    df: DataFrame,
    value_col: str,
    num_points: int,
    by: Sequence[str] = (),
    *,
    margin: float = 0.0,
    binned: bool = False,
) -> DataFrame:
    """Estimate each group's density at ``num_points`` evenly spaced points, with Scott's bandwidth.

    The curve covers the group's range, padded on each side by the fraction ``margin``. Groups with
    fewer than two distinct values are omitted. Returns ``point``, ``x`` and ``density``, plus the
    group's count ``n`` and ``value_range`` for scaling the curve to a histogram.

    Exact mode evaluates one kernel per distinct value. ``binned`` merges values much closer than
    a bandwidth into their centroid before the shuffle, which makes the cost nearly independent of
    the row count and keeps the error below 0.2% of the peak density.
    """
    values_df = finite_values(df, value_col, by)
    curve_params = stage(_curve_settings(values_df, num_points, by, margin))
    value, start, step, bandwidth = map(
        F.col, ("value", "_start", "_step", "_bandwidth")
    )

    if binned:
        # When the grid step exceeds the bandwidth, kernels are evaluated in their steep tails,
        # where binning error matters more. Use narrower bins to compensate.
        bin_width = bandwidth / (
            _BINS_PER_BANDWIDTH * F.greatest(step / bandwidth, F.lit(1.0))
        )
        kernels = (
            attach(values_df, curve_params, by)
            .groupBy(*by, F.floor((value - start) / bin_width).alias("_bin"))
            .agg(F.count("*").alias("_weight"), F.avg(value - start).alias("_offset"))
        )
        centre = start + F.col("_offset")
    else:
        kernels = value_counts(values_df, values_df.columns, "_weight")
        centre = value

    radius = (_BINNED_KERNEL_CUTOFF if binned else _EXACT_KERNEL_CUTOFF) * bandwidth
    points_in_radius = F.sequence(
        F.greatest(F.floor((centre - radius - start) / step), F.lit(0)).cast("int"),
        F.least(F.ceil((centre + radius - start) / step), F.lit(num_points - 1)).cast(
            "int"
        ),
    )
    x = grid_point(F.col("point"), start, F.col("_end"), num_points - 1)
    distance = (x - centre) / bandwidth
    kernel_sums = (
        attach(kernels, curve_params, by)
        .filter(bandwidth.isNotNull())
        .withColumn("point", F.explode(points_in_radius))
        .groupBy(*by, "point")
        .agg(
            F.sum(F.col("_weight") * F.exp(-0.5 * distance * distance)).alias("_height")
        )
    )

    grid = curve_params.rows.withColumn("point", grid_indexes(num_points))
    density = F.col("_height") / (F.col("n") * bandwidth * math.sqrt(2 * math.pi))
    return lookup_join(grid, kernel_sums, [*by, "point"]).select(
        *by,
        "point",
        x.alias("x"),
        F.when(density >= _MIN_DENSITY, density).otherwise(0.0).alias("density"),
        "n",
        "value_range",
    )


def _curve_settings(
    values_df: DataFrame, num_points: int, by: Sequence[str], margin: float
) -> DataFrame:
    min_value = F.min("value")
    max_value = F.max("value")
    n = F.count("*")
    value_range = max_value - min_value
    start = min_value - margin * value_range
    end = max_value + margin * value_range
    curve_params = values_df.groupBy(*by).agg(
        n.alias("n"),
        value_range.alias("value_range"),
        start.alias("_start"),
        end.alias("_end"),
        ((end - start) / (num_points - 1)).alias("_step"),
        (F.stddev_samp("value") * F.pow(n, -0.2)).alias("_bandwidth"),
    )
    return curve_params.filter((F.col("value_range") > 0) & (F.col("_bandwidth") > 0))
