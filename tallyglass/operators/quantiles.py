"""Exact quantiles and modes for groups of any size, plus approximate percentiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyglass.functions.columns import ColumnOrName, alias_columns, any_of
from tallyglass.functions.numbers import finite_or_null, sum_or_zero
from tallyglass.operators.joins import attach, lookup_join
from tallyglass.operators.ranking import with_running_weight
from tallyglass.operators.staging import is_estimated_small, stage

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Frequency table columns, named to avoid collisions with the group columns.
VALUE, FREQUENCY = "_tallied", "_frequency"

# Buckets are about 0.3% wide, starting below the smallest positive double.
_BUCKETS_PER_DOUBLING = 256
_LOWEST_EXPONENT = -1075


@dataclass(frozen=True)
class FrequencyTable:
    """Per-group value counts, sufficient to compute order statistics.

    ``rows`` has the group columns, ``VALUE`` and ``FREQUENCY``. Null and non-finite values are
    recorded as null and ignored by every statistic, so a group with no finite values still appears
    in a summary.
    """

    rows: DataFrame
    by: Sequence[str]
    is_small: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        value_col: ColumnOrName,
        by: Sequence[str] = (),
        weight: str | None = None,
        *,
        continuous: bool = False,
    ) -> FrequencyTable:
        """Build a frequency table by counting rows, or by summing an integer ``weight`` column.

        The input is scanned once and partially aggregated before the shuffle. This does not help
        with ``continuous`` values, which rarely repeat. Large continuous inputs are left
        unaggregated and rescanned for each statistic, so they should be materialized, and they do
        not support ``mode``.
        """
        if weight and not isinstance(df.schema[weight].dataType, IntegralType):
            raise TypeError(
                f"the weight {weight} counts rows, so it must be an integer"
            )
        values_df = _select_weighted_values(df, value_col, by, weight or F.lit(1))
        if continuous and not is_estimated_small(df):
            return cls(values_df, by, is_small=False)
        staged = stage(_sum_frequencies(values_df))
        return cls(staged.gathered(), by, staged.is_small)

    def regrouped(self, updated_df: DataFrame, by: Sequence[str]) -> FrequencyTable:
        """Reaggregate ``updated_df``, which is this table's ``rows`` with new values or groups."""
        if self.is_small:
            return FrequencyTable(
                _sum_frequencies(
                    _select_weighted_values(updated_df, VALUE, by, FREQUENCY)
                ),
                by,
                is_small=True,
            )
        return FrequencyTable.of(updated_df, VALUE, by, FREQUENCY)

    def summarize(
        self, quantiles: Mapping[str, float], **aggregates: Column
    ) -> DataFrame:
        """Return one row per group with linearly interpolated quantiles and any extra aggregates.

        Spark's ``percentile`` holds all distinct values of a group in one task's memory, so it is
        used only when the table is known to be small. Larger tables use distributed selection.
        """
        grouped = self.rows.groupBy(*self.by)
        if self.is_small:
            percentiles = F.percentile(
                VALUE, list(quantiles.values()), F.col(FREQUENCY)
            )
            quantile_exprs = {
                name: percentiles[index] for index, name in enumerate(quantiles)
            }
            return grouped.agg(
                *alias_columns(aggregates), *alias_columns(quantile_exprs)
            )
        group_stats = grouped.agg(
            F.count("*").alias("_values"), *alias_columns(aggregates)
        ).drop("_values")
        return lookup_join(group_stats, self._selected_quantiles(quantiles), self.by)

    def beside(self, summary: DataFrame) -> DataFrame:
        """Join a per-group summary of this table back onto its ``rows``."""
        return self.attach(self.rows, summary, self.by)

    def attach(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        *,
        nulls_match: bool = True,
    ) -> DataFrame:
        """Join like ``joins.attach``, skipping the size check when this table is small.

        ``lookup_df`` must have no more rows than this table.
        """
        if keys and self.is_small:
            return lookup_join(
                df, F.broadcast(lookup_df), keys, nulls_match=nulls_match
            )
        return attach(df, lookup_df, keys, nulls_match=nulls_match)

    @staticmethod
    def count(where: Column | None = None) -> Column:
        """Return an aggregate counting non-null values, or those matching a ``VALUE`` predicate."""
        condition = F.isnotnull(VALUE) if where is None else where
        return sum_or_zero(F.when(condition, F.col(FREQUENCY)))

    @staticmethod
    def mean() -> Column:
        """Return a mean aggregate, clamped to [min, max] so it is exact for constant values."""
        total = F.sum(F.col(VALUE).cast("double") * F.col(FREQUENCY))
        mean = F.try_divide(total, FrequencyTable.count())
        return F.greatest(F.min(VALUE), F.least(mean, F.max(VALUE)))

    @staticmethod
    def mode() -> Column:
        """Return an aggregate for the most frequent value, choosing the smallest on ties."""
        sort_key = F.struct(F.negative(FREQUENCY), VALUE)
        return F.min(F.when(F.isnotnull(VALUE), sort_key))[VALUE]

    def _selected_quantiles(self, quantiles: Mapping[str, float]) -> DataFrame:
        """Find exact quantiles from narrow bucket counts, sorting only buckets with a target rank."""
        ranks = {
            name: (F.col("_total") - 1) * fraction
            for name, fraction in quantiles.items()
        }
        bucket_keys = [*self.by, "_bucket"]
        offset = F.col("_before")
        running_count = F.col("running_weight")

        bucketed = self.rows.filter(F.isnotnull(VALUE)).withColumn(
            "_bucket", _log_bucket(VALUE)
        )
        bucket_sizes = bucketed.groupBy(*bucket_keys).agg(
            F.sum(FREQUENCY).alias("_size")
        )
        target_buckets = (
            with_running_weight(stage(bucket_sizes), ["_bucket"], "_size", self.by)
            .withColumns(
                {
                    "_before": running_count - F.col("_size"),
                    "_total": F.col("total_weight"),
                }
            )
            .filter(
                any_of(
                    (offset <= F.ceil(r)) & (F.floor(r) < running_count)
                    for r in ranks.values()
                )
            )
            .select(*bucket_keys, "_before", "_total")
        )
        candidates = stage(
            _sum_frequencies(attach(bucketed, target_buckets, bucket_keys, "inner"))
        )
        ranked = with_running_weight(candidates, [VALUE], FREQUENCY, bucket_keys)

        def value_at(rank: Column) -> Column:
            return F.min(
                F.when(offset + running_count > rank, F.col(VALUE).cast("double"))
            )

        def interpolate(rank: Column) -> Column:
            low_rank, high_rank = F.floor(rank), F.ceil(rank)
            low = value_at(low_rank)
            high = value_at(high_rank)
            return F.when(low == high, low).otherwise(
                (high_rank - rank) * low + (rank - low_rank) * high
            )

        quantile_exprs = {name: interpolate(rank) for name, rank in ranks.items()}
        return (
            ranked.groupBy(*self.by, "_total")
            .agg(*alias_columns(quantile_exprs))
            .drop("_total")
        )


def _select_weighted_values(
    df: DataFrame, value_col: ColumnOrName, by: Sequence[str], weight: ColumnOrName
) -> DataFrame:
    values_df = df.select(*by, *alias_columns({VALUE: value_col, FREQUENCY: weight}))
    return values_df.withColumn(VALUE, finite_or_null(VALUE))


def _sum_frequencies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.drop(FREQUENCY).columns).agg(
        F.sum(FREQUENCY).alias(FREQUENCY)
    )


def _log_bucket(value_col: str) -> Column:
    """Return a non-decreasing log-scale bucket index that does not depend on the data's range."""
    value = F.col(value_col).cast("double")
    bucket = F.floor((F.log2(F.abs(value)) - _LOWEST_EXPONENT) * _BUCKETS_PER_DOUBLING)
    return F.when(value > 0, bucket).when(value < 0, -bucket).otherwise(0)


def exact_quantiles(
    df: DataFrame,
    value_col: ColumnOrName,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and one column per named quantile; null if no values are finite."""
    return FrequencyTable.of(df, value_col, by).summarize(quantiles)


def approx_percentiles(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    rank_error: float = 1e-4,
) -> DataFrame:
    """Return one row per group and ``percentile``, with the exact count ``n`` and an ``estimate``.

    Runs in one pass and shuffles only mergeable sketches. An estimate's rank is off by at most
    ``rank_error`` times the group size. Groups with no finite values produce no rows.
    """
    values_df = df.select(
        *by, finite_or_null(value_col).cast("double").alias("_number")
    )
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("_number", fractions, round(1 / rank_error))
    group_stats = values_df.groupBy(*by).agg(
        F.count("_number").alias("n"),
        F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("_estimates"),
    )
    exploded = group_stats.select(
        *by, "n", F.explode("_estimates").alias("percentile", "estimate")
    )
    return exploded.select(*by, "percentile", "n", "estimate")
