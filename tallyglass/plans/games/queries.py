"""Game sales queries. Each takes a SparkSession and a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyglass.operators import profiling
from tallyglass.plans.games import clean, jobs, reports
from tallyglass.sources.csv_files import export_sources, read_source_csv
from tallyglass.sources.scratch import new_scratch_path
from tallyglass.sources.tables import read_table

_CATEGORICAL_COLUMNS = ["name", "platform", "year_of_release", "genre", "rating"]


def games_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source to CSV, run the study in a scratch directory and return its report."""
    csv_dir = export_sources(spark, data_dir, ["new_games"])
    return jobs.run_study(spark, csv_dir, new_scratch_path(spark, "games-study"))


def games_csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table to CSV with its original headers, then read it back and cast its columns."""
    csv_dir = export_sources(spark, data_dir, ["new_games"])
    return clean.cast_raw_games(read_source_csv(spark, csv_dir, "new_games"))


def games_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed and imputed table with one row per release."""
    return clean.clean_games(_load_typed_games(spark, data_dir))


def games_row_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped during cleaning, by reason."""
    return clean.row_loss_report(_load_typed_games(spark, data_dir))


def list_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid rows with a duplicate release key."""
    return clean.find_duplicate_releases(_load_typed_games(spark, data_dir))


def games_imputed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all imputed sales values for manual review."""
    return clean.list_imputed_sales(_load_typed_games(spark, data_dir))


def games_period_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned releases from 2000 to 2013 with their user and critic score bands."""
    return reports.select_period_releases(games_clean(spark, data_dir))


def games_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games from 2000 to 2013 with low, medium and high user and critic scores."""
    return reports.score_bands(_load_period_releases(spark, data_dir))


def games_top_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven platforms with the most releases from 2000 to 2013."""
    return reports.top_platforms(_load_period_releases(spark, data_dir))


def profile_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw values of the categorical columns to reveal spelling variants."""
    return profiling.profile_domain(
        _load_raw_games(spark, data_dir), _CATEGORICAL_COLUMNS
    )


def profile_numeric_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, central tendency and outlier fences of the numeric string columns."""
    return profiling.profile_numeric_domain(
        _load_raw_games(spark, data_dir), list(clean.NUMERIC_COLUMNS)
    )


def profile_bad_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values in the numeric columns that cannot be parsed as numbers."""
    return profiling.profile_invalid_numbers(
        _load_raw_games(spark, data_dir), list(clean.NUMERIC_COLUMNS)
    )


def _load_raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_games")


def _load_typed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.cast_raw_games(_load_raw_games(spark, data_dir))


def _load_period_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.select_period_releases(
        clean.deduplicate_releases(_load_typed_games(spark, data_dir))
    )
