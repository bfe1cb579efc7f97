"""Maintain a deduplicated venue directory, updated whenever a more complete listing arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyglass.plans.venues.prepare import VENUE_KEYS, normalize_listings
from tallyglass.sources.keyed_table import KeyedTable
from tallyglass.streaming.runner import start_upserts

_SCHEMA = (
    "row_id bigint, id string, name string, address string, category string, hours string, "
    "listings bigint"
)


def directory_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the venue directory table at ``path``."""
    return KeyedTable(spark, path, _SCHEMA, VENUE_KEYS)


def start(
    listings: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Keep the most complete listing per name and address, with a count of its ``listings``.

    The state holds one listing per venue, and partial aggregation deduplicates before the shuffle.
    """
    sort_key = F.struct(F.negative("completeness"), "row_id", "id", "category", "hours")
    per_venue = (
        normalize_listings(listings)
        .groupBy(*VENUE_KEYS)
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("listings"))
    )
    flattened_df = per_venue.select(*VENUE_KEYS, "best.*", "listings")
    return start_upserts(flattened_df, table, interval=interval)
