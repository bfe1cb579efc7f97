"""Score band and top platform reports for releases in the study period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.labels import Bands
from tallyglass.functions.numbers import percent
from tallyglass.operators.frequencies import top_values, value_shares
from tallyglass.operators.reshape import stack_labels

# Russian labels for low, medium and high. User scores are out of 10, critic scores out of 100.
_BAND_LABELS = ("Низкая", "Средняя", "Высокая")
SCORE_BANDS = {
    "user_score": Bands((0, 3, 8, 11), _BAND_LABELS),
    "critic_score": Bands((0, 30, 80, 101), _BAND_LABELS),
}


def select_period_releases(
    games: DataFrame, first_year: int = 2000, last_year: int = 2013
) -> DataFrame:
    """Filter releases to the inclusive year range and add a ``_band`` column for each score."""
    releases = games.filter(F.col("year_of_release").between(first_year, last_year))
    labels = {
        f"{score}_band": bands.label(score) for score, bands in SCORE_BANDS.items()
    }
    return releases.withColumns(labels)


def score_bands(releases: DataFrame) -> DataFrame:
    """Count games per ``score`` and ``band``, with their percentage of that score's banded games."""
    band_columns = {score: f"{score}_band" for score in SCORE_BANDS}
    shares = value_shares(
        stack_labels(releases, band_columns, "score", "band"), "band", ["score"]
    )
    return shares.select("score", "band", "n", percent("n", "total").alias("percent"))


def top_platforms(releases: DataFrame, top_n: int = 7) -> DataFrame:
    """Return the ``top_n`` platforms by release count."""
    return top_values(releases, ["platform"], top_n, "games")
