"""Row-level data cleaning: column renaming, type casting and text normalization."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import as_column
from tallyglass.functions.numbers import parse_number, parse_whole_number
from tallyglass.functions.text import (
    NULL_SENTINELS,
    normalize_text,
    sentinels_to_null,
    squeeze_spaces,
)
from tallyglass.operators.reshape import aggregate_to_rows

# Bit width of each signed integer type, narrowest first.
_INTEGER_TYPES = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def snake_case(name: str) -> str:
    """Convert to snake case: ``'CreditCard'`` to ``'credit_card'``, ``'NA sales'`` to ``'na_sales'``."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", " ", name)
    return "_".join(spaced.lower().split())


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to snake case, raising ``ValueError`` if the new names collide."""
    names = [snake_case(name) for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"several columns would be called {duplicates}")
    return df.toDF(*names)


def normalize_columns(
    df: DataFrame, columns: Sequence[str], *, lower: bool = True
) -> DataFrame:
    """Trim and collapse whitespace in string columns, lowercasing them by default."""
    normalize = normalize_text if lower else squeeze_spaces
    return df.withColumns({name: normalize(name) for name in columns})


def nullify_sentinels(
    df: DataFrame, sentinels: Sequence[str] = NULL_SENTINELS
) -> DataFrame:
    """Strip leading spaces in all string columns and set empty strings and ``sentinels`` to null."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: sentinels_to_null(name, sentinels) for name in string_cols}
    )


def coerce_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given SQL types. Values that cannot be cast become null."""
    return df.withColumns({name: _coerce(name, dtype) for name, dtype in types.items()})


def _coerce(name: str, dtype: str) -> Column:
    if dtype in _INTEGER_TYPES:
        return parse_whole_number(name).try_cast(dtype)
    if dtype in ("float", "double"):
        return parse_number(name).cast(dtype)
    return as_column(name).try_cast(dtype)


def integer_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the min, max and smallest safe integer type (``narrow_type``) per ``column_name``."""

    def build_aggregates(name: str) -> dict[str, Column]:
        min_value = F.min(as_column(name)).cast("bigint")
        max_value = F.max(as_column(name)).cast("bigint")
        narrow_type = F.when(min_value.isNull(), "tinyint")
        for dtype, bits in _INTEGER_TYPES.items():
            type_max = 2 ** (bits - 1) - 1
            narrow_type = narrow_type.when(
                (min_value >= -type_max - 1) & (max_value <= type_max), dtype
            )
        return {
            "column_name": F.lit(name),
            "min_value": min_value,
            "max_value": max_value,
            "narrow_type": narrow_type,
        }

    return aggregate_to_rows(df, [build_aggregates(name) for name in columns])


def downcast_integers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each integer column to the smallest type that holds all of its values."""
    narrow_types = (
        integer_ranges(df, columns).select("column_name", "narrow_type").collect()
    )
    return df.withColumns(
        {name: as_column(name).cast(dtype) for name, dtype in narrow_types}
    )
