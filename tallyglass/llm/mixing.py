"""Mix sources to target weights by upsampling and downsampling their documents.

Uses only DataFrame operations. The documents are scanned twice, once to compute source totals and
once to produce the output, and are not shuffled unless there are too many sources to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName, as_column, unique_column_name
from tallyglass.functions.numbers import sum_or_zero
from tallyglass.operators.joins import attach
from tallyglass.operators.ranking import rank_report
from tallyglass.operators.staging import stage

# Takes one row per ``source`` with its ``source_size`` and adds a non-negative ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

_DRAW_STEPS = 2**53


def word_count(text: ColumnOrName) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(as_column(text), F.lit(r"\S+"))).cast("bigint")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(default))
    )


def repeating_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = rank_report(sources, [F.asc_nulls_last("source")])
        index = (F.col("position") - 1) % len(weights)
        return ranked.withColumn("weight", F.get(F.lit(list(weights)), index)).drop(
            "position"
        )

    return assign_weights


def plan_mix(
    documents: DataFrame,
    size: ColumnOrName,
    weighting: Weighting,
    *,
    budget_ratio: float = 1.0,
    max_rate: float = 4.0,
    source: str = "source",
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target`` size and sampling ``rate`` per ``source``.

    A budget of ``budget_ratio`` times the total size is allocated in proportion to weight. Each
    source's rate is capped at ``max_rate``, and any shortfall is redistributed by weight to the
    remaining sources. If every source hits the cap, the mix is smaller than the budget.

    A null source is treated as a regular source, and null sizes count as 0. A source with zero size
    or weight gets a target and rate of 0.
    """
    totals = documents.groupBy(as_column(source).alias("source")).agg(
        sum_or_zero(as_column(size)).alias("source_size")
    )
    sources = stage(weighting(totals)).gathered()
    cap = max_rate * F.col("source_size").cast("double")
    weight = F.col("weight").cast("double")
    target = F.least(
        _solve_size_per_weight(sources, cap, weight, budget_ratio) * weight, cap
    )
    rate = F.zeroifnull(F.try_divide(target, "source_size"))
    return sources.withColumns({"weight": weight, "target": target, "rate": rate})


def mix_sources(
    documents: DataFrame,
    plan: DataFrame,
    *,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    copy: str = "copy",
    keep_unused: bool = False,
    details: Sequence[str] = (),
) -> DataFrame:
    """Resample each row at its source's planned ``rate``, numbering the copies from 1 in ``copy``.

    Each row is emitted ``floor(rate)`` times, plus once more with probability equal to the
    fractional part. Sampling uses a hash of the seed, source and id, so it is deterministic across
    reruns and retries. With ``keep_unused``, unsampled rows are emitted once with a null ``copy``.
    The plan columns listed in ``details`` are added to the output.

    Input rows are not deduplicated, and rows of a source with the same id (including null) get the
    same sampling decision. Sources missing from the plan are not sampled. Existing columns with the
    same names as the added columns are overwritten.
    """
    rate_col = unique_column_name(documents, "rate")
    rates = plan.select(
        F.col("source").alias(source), F.col("rate").alias(rate_col), *details
    )
    rate = F.zeroifnull(rate_col)
    row_hash = F.pmod(
        F.xxhash64(F.lit(seed), as_column(source), as_column(key)), _DRAW_STEPS
    )
    num_copies = F.floor(rate).cast("int") + (row_hash / _DRAW_STEPS < rate % 1).cast(
        "int"
    )
    copy_numbers = F.when(num_copies > 0, F.sequence(F.lit(1), num_copies))
    explode_fn = F.explode_outer if keep_unused else F.explode
    with_rates = attach(documents.drop(*details), rates, [source])
    return with_rates.withColumn(copy, explode_fn(copy_numbers)).drop(rate_col)


def _solve_size_per_weight(
    sources: DataFrame, cap: Column, weight: Column, ratio: float
) -> float:
    """Solve for the target size per unit of weight, redistributing the shortfall of capped sources.

    Each iteration reallocates the remaining budget assuming no further source hits its cap. The
    result has converged once the number of capped sources stops growing.
    """
    unit_size, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= unit_size * weight)
        total, capped_size, uncapped_weight, num_capped = sources.agg(
            sum_or_zero(F.col("source_size")),
            sum_or_zero(F.when(is_capped, cap)),
            sum_or_zero(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return unit_size
        unit_size = (ratio * total - capped_size) / uncapped_weight
        prev_num_capped = num_capped
