"""End-to-end game sales job: read the source CSV file and write the result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.functions.numbers import percent
from tallyglass.operators.profiling import profile_missing
from tallyglass.operators.reshape import union_with_labels
from tallyglass.plans.games import clean, reports
from tallyglass.plans.reporting import log_check
from tallyglass.sources.csv_files import read_source_csv
from tallyglass.sources.tables import write_table, write_tables


def run_study(
    spark: SparkSession, input_dir: str, output_dir: str, *, multi_line: bool = True
) -> DataFrame:
    """Clean ``new_games.csv`` and write each stage and quality check, overwriting previous output.

    Returns the saved report: row counts per stage, games per score band, and the top platforms.
    """
    raw = read_source_csv(spark, input_dir, "new_games", multi_line=multi_line)
    typed_games = write_table(clean.cast_raw_games(raw), output_dir, "games_typed")
    cleaned_games = write_table(
        clean.clean_games(typed_games), output_dir, "games_clean"
    )
    period_releases = write_table(
        reports.select_period_releases(cleaned_games), output_dir, "games_period"
    )
    checks = {
        "games_missing_before": lambda: profile_missing(typed_games),
        "games_missing_after": lambda: profile_missing(cleaned_games),
        "games_row_loss_report": lambda: clean.row_loss_report(typed_games),
    }
    tables = checks | {
        "games_report": lambda: _build_report(
            typed_games, cleaned_games, period_releases
        )
    }
    outputs = write_tables(spark, output_dir, tables)
    for name in checks:
        log_check(name, outputs[name])
    return outputs["games_report"]


def _build_report(
    typed_games: DataFrame, cleaned_games: DataFrame, period_releases: DataFrame
) -> DataFrame:
    stages = {"source": typed_games, "clean": cleaned_games, "period": period_releases}
    counts = {label: df.agg(F.count("*").alias("n")) for label, df in stages.items()}
    retained_percent = percent("n", counts["source"].scalar())
    sections = {
        "rows": union_with_labels(counts, "label").withColumn(
            "percent", retained_percent
        ),
        "platform": reports.top_platforms(period_releases)
        .drop("position")
        .toDF("label", "n"),
    }
    bands = reports.score_bands(period_releases).withColumnsRenamed(
        {"score": "section", "band": "label"}
    )
    return union_with_labels(sections, "section").unionByName(bands)
