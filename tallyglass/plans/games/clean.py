"""Type casting, imputation and deduplication of raw game sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import all_not_null
from tallyglass.functions.numbers import sum_or_zero
from tallyglass.functions.text import NULL_SENTINELS
from tallyglass.operators.cleaning import nullify_sentinels, coerce_columns
from tallyglass.operators.duplicates import deduplicate_by_order, list_duplicates
from tallyglass.operators.frequencies import value_counts
from tallyglass.operators.imputation import impute_group_mean
from tallyglass.operators.profiling import with_row_loss
from tallyglass.operators.reshape import stack

# Null sentinels specific to this source, plus the standard ones.
GAME_MISSING_WORDS = ("tbd", "unknown", "none", *NULL_SENTINELS)

NUMERIC_COLUMNS = {
    "year_of_release": "bigint",
    "na_sales": "double",
    "eu_sales": "double",
    "jp_sales": "double",
    "other_sales": "double",
    "critic_score": "bigint",
    "user_score": "double",
}
RELEASE_KEYS = ["name", "platform", "year_of_release"]

_REQUIRED_COLUMNS = ["name", "genre"]
_IMPUTED_SALES_COLUMNS = ["eu_sales", "jp_sales"]


def cast_raw_games(raw: DataFrame) -> DataFrame:
    """Cast raw string columns to their types. Unparseable values and sentinels become null."""
    return nullify_sentinels(coerce_columns(raw, NUMERIC_COLUMNS), GAME_MISSING_WORDS)


def clean_games(games: DataFrame) -> DataFrame:
    """Impute missing sales and keep the highest-scoring row for each release.

    Imputation runs before deduplication, so duplicate rows contribute to the group means.
    """
    return _deduplicate_by_score(_impute_sales(_normalize_valid_rows(games)))


def deduplicate_releases(games: DataFrame) -> DataFrame:
    """Return the rows of ``clean_games`` without the imputed columns, saving one scan."""
    return _deduplicate_by_score(
        _normalize_valid_rows(games).drop(*_IMPUTED_SALES_COLUMNS)
    )


def find_duplicate_releases(games: DataFrame) -> DataFrame:
    """Return all valid rows with a duplicate release key, along with the scores that rank them."""
    scores = _normalize_valid_rows(games).select(
        "row_id", *RELEASE_KEYS, "critic_score", "user_score"
    )
    return list_duplicates(scores, RELEASE_KEYS)


def list_imputed_sales(games: DataFrame) -> DataFrame:
    """Return each imputed sales value with its row ID, group keys and column name."""
    null_flags = {f"_{name}_missing": F.isnull(name) for name in _IMPUTED_SALES_COLUMNS}
    imputed = _impute_sales(_normalize_valid_rows(games).withColumns(null_flags))
    imputed_values = {
        name: F.when(F.col(flag), F.col(name))
        for name, flag in zip(_IMPUTED_SALES_COLUMNS, null_flags)
    }
    unpivoted = stack(
        imputed,
        imputed_values,
        "column_name",
        keep=["row_id", "platform", "year_of_release"],
    )
    return unpivoted.filter(F.isnotnull("value"))


def row_loss_report(games: DataFrame) -> DataFrame:
    """Return one row counting the rows ``clean_games`` drops, by reason, without running it."""
    flagged = games.withColumns(
        {"name": F.lower("name"), "usable": all_not_null(_REQUIRED_COLUMNS)}
    )
    is_valid, n = F.col("usable"), F.col("n")
    counts = value_counts(flagged, [*RELEASE_KEYS, "usable"]).agg(
        sum_or_zero(n).alias("rows_before"),
        sum_or_zero(F.when(~is_valid, n)).alias("dropped_incomplete"),
        sum_or_zero(F.when(is_valid, n - 1)).alias("dropped_duplicates"),
        F.count_if(is_valid).alias("rows_after"),
    )
    return with_row_loss(counts)


def _normalize_valid_rows(games: DataFrame) -> DataFrame:
    """Drop rows with a null name or genre and lowercase both columns."""
    valid_games = games.filter(all_not_null(_REQUIRED_COLUMNS))
    return valid_games.withColumns({name: F.lower(name) for name in _REQUIRED_COLUMNS})


def _deduplicate_by_score(games: DataFrame) -> DataFrame:
    order_by = [
        F.desc_nulls_last("critic_score"),
        F.desc_nulls_last("user_score"),
        "row_id",
    ]
    return deduplicate_by_order(games, RELEASE_KEYS, order_by)


def _impute_sales(games: DataFrame) -> DataFrame:
    return impute_group_mean(
        games, _IMPUTED_SALES_COLUMNS, ["platform", "year_of_release"], fallback=0.0
    )
