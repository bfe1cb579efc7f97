"""Evenly spaced grids and equal-width bins over a numeric range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grid_indexes(count: Column | int) -> Column:
    """Generate one row for each index from 0 to ``count - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def grid_point(
    index: Column, low: Column, high: Column, num_steps: Column | int
) -> Column:
    """Return point ``index`` of an evenly spaced grid from ``low`` to exactly ``high``."""
    return F.when(index == num_steps, high).otherwise(
        low + index * ((high - low) / num_steps)
    )


def grid_cell(
    value: Column, low: float | None, high: float | None, num_bins: int
) -> Column:
    """Return the zero-based index of the value's equal-width bin in ``[low, high]``.

    A zero-width range has a single bin. Nulls are preserved.
    """
    if low == high:
        return F.when(value.isNotNull(), 0)
    bin_index = F.least(
        F.floor(num_bins * (value - low) / (high - low)), F.lit(num_bins - 1)
    )
    return F.when(value.isNotNull(), bin_index.cast("int"))
