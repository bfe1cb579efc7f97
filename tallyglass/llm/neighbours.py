"""Approximate nearest neighbour search by cosine similarity on a distributed inverted multi-index.

The inverted lists are concatenated and split into equal-sized *shards*, so a skewed cell simply
spans more shards. Each query is routed to the shards containing its probed cells, along with a
distance threshold that identifies those cells. Each task loads one shard, streams its queries, and
reranks the entries in their cells by exact cosine. Neither side is ever collected or broadcast.

Rows are ignored if the id is null, or if the vector is null or zero, contains a null or non-finite
value, or does not match the index dimensions. Duplicate ids keep the greatest vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.functions.columns import as_column
from tallyglass.functions.numbers import finite_or_null, integer_divide
from tallyglass.llm.arrays import lengths_to_offsets, concat_ranges
from tallyglass.llm.examples import sample_by_hash
from tallyglass.llm.multi_index import MultiIndex, exact_cosines, l2_normalize
from tallyglass.operators.ranking import top_rows_per_group
from tallyglass.operators.staging import checkpoint

_MAX_CENTROIDS = 256
_ENTRIES_PER_CELL = 8
_TRAVERSALS_PER_TASK = 100
_SHARDS_PER_CORE = 4
_MIN_SHARD_ENTRIES = 4096
_MAX_SHARD_ELEMENTS = 2**23
_ENTRIES_PER_BATCH = 2048
_CANDIDATES_PER_RESULT = 4


def fit_multi_index(
    vectors: DataFrame,
    *,
    neighbours: int = 5,
    recall: float = 0.98,
    max_sample: int = 20_000,
    centroids: int | None = None,
    key: str = "vec_id",
    vector: str = "embedding",
) -> MultiIndex:
    """Fit an index on at most ``max_sample`` vectors of the most common length.

    The search depth is tuned to reach ``recall`` on the true top ``neighbours`` in that sample.
    By default, ``centroids`` targets eight entries per cell and is capped at 256 per subspace.
    """
    valid_df = _filter_valid_vectors(vectors, key, vector)
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimensions, num_rows = length_counts.orderBy(F.desc("count"), "length").first() or (
        0,
        0,
    )
    if not num_rows:
        return MultiIndex(np.zeros((1, 0)), np.zeros((1, 0)))
    sample = sample_by_hash(
        _deduplicate_vectors(valid_df, dimensions), max_sample, num_rows
    ).toArrow()
    centroids = centroids or min(
        _MAX_CENTROIDS, math.ceil(math.sqrt(num_rows / _ENTRIES_PER_CELL))
    )
    return MultiIndex.fit(
        _to_matrix(sample["vector"].combine_chunks()), centroids, neighbours, recall
    )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    index: MultiIndex,
    k: int = 5,
    *,
    shard_entries: int | None = None,
    block_queries: int = 512,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``k`` neighbours per ``query_id``: 1-based ``rank``, id, ``score``.

    The score is the exact cosine similarity in double precision, with ties broken by ascending id.
    A query never matches its own id, and returns fewer than ``k`` rows only if there are too few
    vectors. Only the ``key`` and ``vector`` columns are read.

    By default, ``shard_entries`` gives a few shards per core, each with at most 8 million elements.
    Tasks process queries in batches of ``block_queries``. Neither setting affects the result.
    """
    entries = _assign_cells(
        _deduplicate_vectors(
            _filter_valid_vectors(vectors, key, vector), index.dimensions
        ),
        index,
    )
    # Safe to collect: one row per non-empty cell, so the index size bounds the result.
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(index.cells, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    layout = cell_counts.append_column(
        "start", [lengths_to_offsets(cell_sizes)[cell_counts["cell"].to_numpy()]]
    )
    spark = vectors.sparkSession
    num_entries = max(1, int(cell_sizes.sum()))
    shard_entries = shard_entries or _choose_shard_size(
        spark, num_entries, index.dimensions
    )
    position = F.col("start") + F.pmod(F.xxhash64("id"), "count")
    shards = entries.join(F.broadcast(spark.createDataFrame(layout)), "cell").select(
        "id",
        "vector",
        "cell",
        integer_divide(position, shard_entries).cast("int").alias("shard"),
    )

    valid_queries = checkpoint(
        _deduplicate_vectors(
            _filter_valid_vectors(queries, key, vector), index.dimensions
        )
    )
    num_queries = max(1, valid_queries.count())
    # Queries are small but index traversal is expensive, so size partitions by rows, not bytes.
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = valid_queries.repartition(
        min(max_partitions, math.ceil(num_queries / _TRAVERSALS_PER_TASK)), "id"
    )
    probes = _build_probes(repartitioned, index, cell_sizes, shard_entries, k + 1)

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_batches, shard = [], None
        for batch in batches:
            query_offset = len(batch) - batch["cell"].null_count
            if query_offset:
                entry_batches.append(batch[:query_offset])
            # Entries are assigned by hash, so a shard within a large cell can be empty.
            if entry_batches:
                for start in range(query_offset, len(batch), block_queries):
                    shard = shard or _Shard(pa.concat_batches(entry_batches), index)
                    yield shard.nearest(batch.slice(start, block_queries), k)

    # Avoid a join: Spark estimates the probes to be as small as the queries and would broadcast them.
    colocated = (
        shards.unionByName(probes, allowMissingColumns=True)
        .repartitionById(math.ceil(num_entries / shard_entries), "shard")
        .sortWithinPartitions(F.asc_nulls_last("cell"))
    )
    candidates = colocated.mapInArrow(
        rerank, "query_id bigint, id bigint, score double"
    )
    ranked = top_rows_per_group(
        candidates, ["query_id"], [F.desc("score"), "id"], k, "rank"
    )
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    projected = df.select(
        as_column(key).cast("long").alias("id"), as_column(vector).alias("vector")
    )
    all_finite = F.forall("vector", lambda x: F.isnotnull(finite_or_null(x)))
    return projected.filter(
        F.isnotnull("id") & all_finite & F.exists("vector", lambda x: x != 0)
    )


def _deduplicate_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    return (
        df.filter(F.size("vector") == dimensions)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _assign_cells(df: DataFrame, index: MultiIndex) -> DataFrame:
    @F.arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(index.cells_of(_to_matrix(vectors)), pa.int32())

    return checkpoint(df.withColumn("cell", assign_cell("vector")))


def _choose_shard_size(spark: SparkSession, num_entries: int, dimensions: int) -> int:
    """Choose a shard size large enough to limit query replication while still using all cores."""
    target_size = math.ceil(
        num_entries / (_SHARDS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    max_size = math.ceil(_MAX_SHARD_ELEMENTS / max(1, dimensions))
    return min(max(target_size, _MIN_SHARD_ENTRIES), max_size)


def _build_probes(
    queries: DataFrame,
    index: MultiIndex,
    cell_sizes: np.ndarray,
    shard_entries: int,
    min_candidates: int,
) -> DataFrame:
    """Return one row per query and probed ``shard``, with the cell distance threshold in ``reach``."""

    def traverse_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = lengths_to_offsets(cell_sizes)
        start_shard = offsets[:-1] // shard_entries
        end_shard = (offsets[1:] - 1) // shard_entries + 1
        for batch in batches:
            max_distances, shards = [], []
            for query in _to_matrix(batch["vector"]):
                cells, max_distance = index.probe(query, cell_sizes, min_candidates)
                max_distances.append(max_distance)
                shards.append(
                    np.flatnonzero(
                        np.bincount(concat_ranges(start_shard[cells], end_shard[cells]))
                    )
                )
            shard_ids = pa.array(shards, pa.list_(pa.int32()))
            yield batch.append_column("reach", pa.array(max_distances)).append_column(
                "shard", shard_ids
            )

    schema = f"{queries.schema.toDDL()}, reach double, shard array<int>"
    return queries.mapInArrow(traverse_index, schema).withColumn(
        "shard", F.explode("shard")
    )


class _Shard:
    """The in-memory entries of one shard, sorted by cell."""

    def __init__(self, entries: pa.RecordBatch, index: MultiIndex) -> None:
        self.index = index
        self.vectors = _to_matrix(entries["vector"])
        self.ids = entries["id"].to_numpy()
        self.cells = entries["cell"].to_numpy()
        self.steps = _batch_slices(len(entries))
        self.directions = [
            l2_normalize(self.vectors[batch]).astype(np.float32) for batch in self.steps
        ]

    def nearest(self, probes: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return the top ``k`` entries for each query from its probed cells.

        A float32 pass prunes entries that score below the query's current k-th best by more than
        the rounding tolerance. The remaining candidates are reranked by exact cosine similarity.
        """
        query_ids = probes["id"].to_numpy()
        max_distances = probes["reach"].to_numpy()
        queries = _to_matrix(probes["vector"])
        front_dist, back_dist = (
            np.ascontiguousarray(dist.T) for dist in self.index.distances(queries)
        )
        unit_queries = l2_normalize(queries).astype(np.float32).T
        tolerance = 2 * (len(unit_queries) + 2) * np.finfo(np.float32).eps
        kth_scores = np.full(len(queries), -np.inf, np.float32)
        query_idx = np.zeros(0, np.int64)
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        for batch, unit_vectors in zip(self.steps, self.directions):
            cells, cell_idx = np.unique(self.cells[batch], return_inverse=True)
            is_probed = (
                front_dist[cells // len(back_dist)] + back_dist[cells % len(back_dist)]
                <= max_distances
            )
            if not is_probed.any():
                continue
            approx_scores = unit_vectors @ unit_queries
            is_candidate = is_probed[cell_idx] & (
                approx_scores >= kth_scores - tolerance
            )
            if np.count_nonzero(is_candidate) > _CANDIDATES_PER_RESULT * k * len(
                queries
            ):
                # Keep ``k + 1`` candidates, since one may be the query itself.
                partitioned = np.partition(
                    np.where(is_candidate, approx_scores, -np.inf), -k - 1, axis=0
                )
                is_candidate &= approx_scores >= partitioned[-k - 1] - tolerance
            rows, cols = np.divmod(np.flatnonzero(is_candidate), len(queries))
            not_self = self.ids[batch][rows] != query_ids[cols]
            rows, cols = rows[not_self] + batch.start, cols[not_self]
            exact_scores = [
                exact_cosines(queries[cols[s]], self.vectors[rows[s]])
                for s in _batch_slices(len(cols))
            ]

            query_idx = np.append(query_idx, cols)
            ids = np.append(ids, self.ids[rows])
            scores = np.concatenate([scores, *exact_scores])
            order = np.lexsort((ids, -scores, query_idx))
            ranks = (
                np.arange(len(order))
                - np.searchsorted(query_idx[order], query_idx[order])
                + 1
            )
            top_k, kth = order[ranks <= k], order[ranks == k]
            kth_scores[query_idx[kth]] = scores[kth]
            query_idx = query_idx[top_k]
            ids = ids[top_k]
            scores = scores[top_k]
        return pa.record_batch(
            [query_ids[query_idx], ids, scores], ["query_id", "id", "score"]
        )


def _batch_slices(length: int) -> list[slice]:
    return [
        slice(start, start + _ENTRIES_PER_BATCH)
        for start in range(0, length, _ENTRIES_PER_BATCH)
    ]
