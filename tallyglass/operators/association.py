"""Association between columns of any type: chi-square statistics and the phi-K coefficient.

Columns listed in ``interval`` are split into equal-width bins; all others are categorical, with one
level per distinct value. Each pair is evaluated on the rows where both columns are non-null.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import all_not_null, as_column
from tallyglass.functions.numbers import round_float_noise
from tallyglass.functions.phik import phik
from tallyglass.operators.frequencies import value_counts
from tallyglass.operators.histograms import equal_width_cells
from tallyglass.operators.joins import with_totals
from tallyglass.operators.ranking import top_rows
from tallyglass.operators.reshape import inline_table, stack_pairs

INTERVAL_BINS = 10


def all_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Return all unordered pairs of column names, sorted alphabetically."""
    return list(combinations(sorted(columns), 2))


def chi_square(
    rows: DataFrame,
    pairs: Sequence[tuple[str, str]],
    interval: Sequence[str] = (),
    num_bins: int = INTERVAL_BINS,
) -> DataFrame:
    """Compute ``n``, ``levels_a``, ``levels_b`` and ``chi_square`` per ``col_a``, ``col_b`` pair.

    Pearson's statistic is null if either column has fewer than two levels. One scan computes the
    ranges and another counts the distinct binned rows. Only those rows are expanded into pairs, and
    only non-empty contingency table cells are stored.
    """
    binned_cols = equal_width_cells(rows, interval, num_bins)
    names = sorted({name for pair in pairs for name in pair})
    row_counts = value_counts(rows.withColumns(binned_cols), names, "_rows")
    levels = {name: as_column(name).cast("string") for name in names}
    paired = stack_pairs(row_counts, levels, pairs, ["_rows"]).filter(
        all_not_null(["a", "b"])
    )
    cells = with_totals(
        paired.groupBy("pair", "a", "b").agg(F.sum("_rows").alias("observed")),
        "observed",
        total=["pair"],
        total_a=["pair", "a"],
        total_b=["pair", "b"],
    )
    observed, total, total_a, total_b = (
        F.col(name).cast("double")
        for name in ("observed", "total", "total_a", "total_b")
    )
    # Summing observed * (observed - expected) / expected over non-empty cells is equivalent to
    # summing (observed - expected)^2 / expected over all cells.
    term = observed * (observed * total - total_a * total_b) / (total_a * total_b)
    pair_stats = cells.groupBy("pair").agg(
        F.sum("observed").alias("n"),
        # Each level's cell proportions sum to one, so the overall sum is the number of levels.
        F.rint(F.sum(observed / total_a)).cast("int").alias("levels_a"),
        F.rint(F.sum(observed / total_b)).cast("int").alias("levels_b"),
        F.greatest(F.sum(term), F.lit(0.0)).alias("statistic"),
    )
    pair_lookup = inline_table(
        rows.sparkSession,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "pair int, col_a string, col_b string",
    )
    count_cols = ["n", "levels_a", "levels_b"]
    return (
        pair_lookup.join(pair_stats, "pair", "left")
        .withColumn(
            "chi_square",
            F.when(F.least("levels_a", "levels_b") > 1, F.col("statistic")),
        )
        .fillna(0, count_cols)
        .select("col_a", "col_b", *count_cols, "chi_square")
    )


def phik_pairs(
    rows: DataFrame,
    pairs: Sequence[tuple[str, str]],
    interval: Sequence[str] = (),
    num_bins: int = INTERVAL_BINS,
) -> DataFrame:
    """Return ``chi_square`` results plus ``phik``, from 0 (no association) to 1 (full dependence)."""
    pair_stats = chi_square(rows, pairs, interval, num_bins)
    return pair_stats.withColumn(
        "phik", phik("chi_square", "n", "levels_a", "levels_b")
    )


def rank_associations(
    rows: DataFrame, features: Sequence[str], target: str, interval: Sequence[str] = ()
) -> DataFrame:
    """Rank features by phi-K with the target. Returns ``position``, ``feature``, ``n``, ``phik``."""
    pair_scores = phik_pairs(
        rows, [(feature, target) for feature in features], interval
    )
    feature_scores = pair_scores.select(F.col("col_a").alias("feature"), "n", "phik")
    return top_rows(
        feature_scores,
        [round_float_noise("phik").desc_nulls_last(), "feature"],
        len(features),
    )
