"""Helpers for referencing columns and combining predicates."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a name to a Column, escaping dots and backticks. A Column is returned unchanged."""
    if isinstance(column, Column):
        return column
    return F.col("`" + column.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def alias_columns(expressions: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression to its key, for use in ``select`` or ``agg``."""
    return [
        as_column(expression).alias(name) for name, expression in expressions.items()
    ]


def all_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Return true where none of the columns is null."""
    return reduce(
        operator.and_, (F.isnotnull(as_column(c)) for c in columns), F.lit(True)
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true where at least one condition is true."""
    return reduce(operator.or_, conditions, F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)
