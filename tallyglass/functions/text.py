"""Normalizing, splitting and classifying text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName, as_column, flag

# Unicode whitespace, which includes tabs, line breaks and the no-break space.
_WHITESPACE_PATTERN = r"(?U)\s+"
# Any whitespace other than a single ASCII space.
_IRREGULAR_WHITESPACE_PATTERN = r"(?U)\s(?:\s|(?<! ))"

# Strings that represent a missing value in exported files.
NULL_SENTINELS = ("NA", "N/A", "NaN", "nan", "NULL", "null", "None")


def squeeze_spaces(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    text = as_column(text)
    # Most text needs no replacement, and the regex check costs a quarter as much as replacing.
    collapsed = F.when(
        text.rlike(_IRREGULAR_WHITESPACE_PATTERN),
        F.regexp_replace(text, _WHITESPACE_PATTERN, " "),
    )
    return F.trim(collapsed.otherwise(text))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and normalize its whitespace so that variants compare equal."""
    return F.lower(squeeze_spaces(text))


def split_words(text: ColumnOrName) -> Column:
    """Split on whitespace into non-empty tokens, in order. Null text yields an empty array."""
    tokens = F.split(F.coalesce(as_column(text), F.lit("")), _WHITESPACE_PATTERN)
    return F.array_remove(tokens, "")


def sentinels_to_null(
    column: ColumnOrName, sentinels: Sequence[str] = NULL_SENTINELS
) -> Column:
    """Strip leading spaces, then replace empty strings and sentinel values with null."""
    text = F.ltrim(as_column(column))
    return F.when(~text.isin("", *sentinels), text)


def contains_flag(text: ColumnOrName, substring: str) -> Column:
    """Return 1 if the text contains ``substring``, and 0 if it does not or is null."""
    return flag(as_column(text).contains(substring))


def classify_by_substring(
    text: ColumnOrName, labels: Mapping[str, int | str], default: int | str
) -> Column:
    """Return the label of the first key found in the text, or ``default``. Nulls are preserved."""
    text = as_column(text)
    result = F.when(text.isNull(), None)
    for substring, label in labels.items():
        result = result.when(text.contains(substring), label)
    return result.otherwise(default)
