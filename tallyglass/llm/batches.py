"""Apply vectorized functions to a DataFrame's text column in chunks of about one megabyte."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName
from tallyglass.llm.arrays import to_lists
from tallyglass.llm.expressions import whole_text

_CHUNK_BYTES = 2**20
_SHARD_SCHEMA = "shard bigint, slots array<int>, counts array<bigint>"


def map_text_batches(
    df: DataFrame,
    text_col: ColumnOrName,
    batch_func: Callable[[pa.StringArray], pa.Array],
    result_type: str,
) -> Column:
    """Return a column for ``df`` with one ``batch_func`` result per ``whole_text`` value.

    ``batch_func`` is broadcast along with the model it references, which must be bounded in size.
    Only the text is sent to Python; the other columns stay in the JVM.
    """
    broadcast_func = df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(batch_func)
    )

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = cloudpickle.loads(broadcast_func.value)
        for texts in batches:
            yield from map(func, _iter_chunks(texts))

    # Mark the UDF nondeterministic so a filter on the result does not make Spark evaluate it twice.
    return process_batches.asNondeterministic()(whole_text(text_col))


def count_over_corpus(
    df: DataFrame,
    text_col: str,
    update_counts: Callable[[pa.StringArray, np.ndarray], None],
    num_slots: int,
) -> np.ndarray:
    """Aggregate all texts in ``df`` into ``num_slots`` counters using ``update_counts``.

    Each task computes its own partial counts. These are sharded and summed incrementally, so only
    the final counts are collected to the driver.
    """
    num_shards = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_slots, np.int64)
        for batch in batches:
            for texts in _iter_chunks(batch[0]):
                update_counts(texts, counts)
        yield _to_shards(counts, num_shards)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_shards(_sum_shards(batches, num_slots), num_shards)

    partial_df = df.select(whole_text(text_col).alias("text")).mapInArrow(
        count_partition, _SHARD_SCHEMA
    )
    merged_df = partial_df.groupBy("shard").applyInArrow(merge_counts, _SHARD_SCHEMA)
    return _sum_shards(merged_df.toArrow().to_batches(), num_slots)


def _iter_chunks(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Yield consecutive chunks of about ``_CHUNK_BYTES`` without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _CHUNK_BYTES
    )
    for start, end in pairwise(
        [*np.unique(chunk_ids, return_index=True)[1], len(texts)]
    ):
        yield texts[start:end].cast(pa.string())


def _to_shards(counts: np.ndarray, num_shards: int) -> pa.RecordBatch:
    used_slots = np.flatnonzero(counts)
    shard_ids, starts = np.unique(
        used_slots * num_shards // len(counts), return_index=True
    )
    offsets = np.append(starts, len(used_slots))
    columns = [
        shard_ids,
        to_lists(used_slots.astype(np.int32), offsets),
        to_lists(counts[used_slots], offsets),
    ]
    return pa.record_batch(columns, ["shard", "slots", "counts"])


def _sum_shards(batches: Iterator[pa.RecordBatch], num_slots: int) -> np.ndarray:
    counts = np.zeros(num_slots, np.int64)
    for batch in batches:
        np.add.at(
            counts,
            batch["slots"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
    return counts
