"""File stream sources and the upsert sink shared by all streaming jobs."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyglass.sources.keyed_table import KeyedTable
from tallyglass.sources.schemas import SCHEMAS
from tallyglass.sources.scratch import new_scratch_path
from tallyglass.sources.tables import read_table, table_path


def read_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    files_per_batch: int | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Stream Parquet files from a table's directory, using its declared schema by default."""
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(base_dir, name))


def replay_table(
    spark: SparkSession, base_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a table as roughly ``num_batches`` micro-batches, even if it is a single file."""
    df = read_table(spark, base_dir, name)
    landing_dir = new_scratch_path(spark, "landing")
    rows_per_file = math.ceil(df.count() / num_batches)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        table_path(landing_dir, name)
    )
    num_files = len(read_table(spark, landing_dir, name).inputFiles())
    return read_stream(spark, landing_dir, name, math.ceil(num_files / num_batches))


def start_upserts(
    stream: DataFrame,
    table: KeyedTable,
    to_changes: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    interval: str | None = None,
    after_merge: Callable[[DataFrame], None] = lambda batch_df: None,
    to_table: Callable[[DataFrame], DataFrame | None] = lambda batch_df: None,
) -> StreamingQuery:
    """Merge each micro-batch into the table, resuming from the last checkpoint.

    With an ``interval`` such as ``'1 minute'``, the query keeps running; otherwise it processes the
    available data and stops. The checkpoint is stored under the table's path to keep them in sync.
    ``after_merge`` is called with each committed batch, and may be called again after a restart.

    When a full rewrite is cheaper than a merge, ``to_table`` should return the entire table with
    the batch applied, evenly partitioned. For all other batches it should return None.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            # Already committed before a restart. It must still run to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
        elif (snapshot_df := to_table(batch_df)) is not None:
            table.replace(snapshot_df, batch_id, rebalance=False)
        else:
            table.merge(to_changes(batch_df), batch_id)
        after_merge(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", posixpath.join(table.path, "_progress"))
        .trigger(**trigger)
        .start()
    )
