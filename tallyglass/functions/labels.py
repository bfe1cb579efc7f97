"""Format numbers and codes as report labels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName, as_column
from tallyglass.functions.numbers import integer_divide, rounded_ratio


@dataclass(frozen=True)
class Bands:
    """Labeled half-open bins ``[lower, upper)`` defined by strictly increasing edges."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("bands need exactly one more edge than labels")
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError(f"band edges must rise: {self.edges}")

    def label(self, value: ColumnOrName) -> Column:
        """Return the label of the value's bin, or null if the value is null or out of range."""
        value = as_column(value)
        result = F.when(value < self.edges[0], None)
        for upper_edge, label in zip(self.edges[1:], self.labels):
            result = result.when(value < upper_edge, label)
        return result


def map_labels(code: ColumnOrName, labels: Mapping[int | str, int | str]) -> Column:
    """Map each code to its label. Unmapped codes become null."""
    return F.try_element_at(
        F.create_map(*map(F.lit, chain(*labels.items()))), as_column(code)
    )


def format_percent(part: ColumnOrName, total: ColumnOrName, scale: int = 2) -> Column:
    """Format a ratio as a percentage like ``'12.50%'``, rounding half away from zero."""
    return F.concat(
        rounded_ratio(as_column(part) * 100, total, scale).cast("string"), F.lit("%")
    )


def format_count_and_share(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Format a count and its percentage of a total like ``'120 (12.5%)'``, rounding half-even."""
    percentage = rounded_ratio(as_column(count) * 100, total, 1, half_even=True).cast(
        "string"
    )
    return F.concat(
        as_column(count).cast("string"), F.lit(" ("), percentage, F.lit("%)")
    )


def format_money(
    amount: ColumnOrName, currency: str = "₽", null_text: str = "—"
) -> Column:
    """Format an amount like ``'1250.00 ₽'``, rounding half-even. Null becomes ``null_text``."""
    formatted = F.bround(as_column(amount), 2).cast("decimal(38,2)").cast("string")
    return F.coalesce(F.concat(formatted, F.lit(f" {currency}")), F.lit(null_text))


def format_days_and_hours(hours: ColumnOrName) -> Column:
    """Format a whole number of hours like ``'3 days 2 hours'``."""
    hours = as_column(hours)
    days = integer_divide(hours, 24).cast("string")
    remaining_hours = (hours % 24).cast("string")
    return F.concat(days, F.lit(" days "), remaining_hours, F.lit(" hours"))
