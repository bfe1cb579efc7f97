"""Tests for inverted multi-index nearest-neighbour search against brute force."""

from __future__ import annotations

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyglass.llm import corpus, queries
from tallyglass.llm.multi_index import MultiIndex
from tallyglass.llm.neighbours import fit_multi_index, nearest_neighbours
from tests.support import assert_rows_equal, get_physical_plan

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    for query_index in np.flatnonzero(np.isin(ids, query_ids)):
        scores = (vectors * vectors[query_index]).sum(axis=1) / (
            norms * norms[query_index]
        )
        order = [
            candidate
            for candidate in np.lexsort((ids, -scores))
            if candidate != query_index
        ]
        for rank, candidate in enumerate(order[:k], 1):
            yield int(ids[query_index]), rank, int(ids[candidate]), float(
                scores[candidate]
            )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_is_at_least_90_percent_with_exact_scores(spark, data_root, scale):
    rows = corpus.read(spark, str(data_root / scale), "embeddings").collect()
    query_ids = [row.vec_id for row in rows if row.vec_id % 50 == 0]
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(rows, query_ids, 5)
    }
    result = queries.embedding_neighbours(spark, str(data_root / scale)).collect()
    hits = {
        (r.query_id, r.vec_id): r.score
        for r in result
        if (r.query_id, r.vec_id) in expected
    }
    assert len(result) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert hits == pytest.approx({pair: expected[pair] for pair in hits}, abs=1e-14)


def test_traverse_visits_each_cell_once_in_order_of_summed_distance():
    rng = np.random.default_rng(1)
    index = MultiIndex(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.random(5)
    cell_distances = np.add.outer(*index.distances(query)).ravel()
    assert list(index.traverse(query)) == np.argsort(cell_distances).tolist()


def test_clustered_vectors_need_low_probe_depth():
    rng = np.random.default_rng(2)
    sample = (
        rng.normal(size=(30, 16)).repeat(50, axis=0) + rng.normal(size=(1500, 16)) / 20
    )
    index = MultiIndex.fit(rng.permutation(sample), 32, 5, 0.98)
    assert index.depth < index.cells / 20


def test_repeated_vector_spans_shards_and_ties_break_by_smallest_id(table):
    rng = np.random.default_rng(3)
    rows = [
        (i, rng.normal(size=5).tolist() if i % 3 else [1.0] * 5) for i in range(300)
    ]
    vectors = table(VECTOR_SCHEMA, rows)
    index = fit_multi_index(vectors, max_sample=100)
    exhaustive_index = replace(index, depth=index.cells)
    query_vectors = vectors.filter("vec_id % 10 = 0")
    result = nearest_neighbours(
        query_vectors, vectors, exhaustive_index, shard_entries=16, block_queries=7
    )
    assert_rows_equal(result, brute_force_neighbours(rows, range(0, 300, 10), 5))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(table):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [3e38, 3e38]),
        (3, [0.0, 1e-44]),
    ]
    nan, inf = float("nan"), float("inf")
    invalid_rows = enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0] * 3], 4
    )
    vectors = table(
        VECTOR_SCHEMA, [*valid_rows, valid_rows[1], *invalid_rows, (None, [1.0, 1.0])]
    )
    vectors = vectors.withColumns(
        {name: F.lit("x") for name in ("id", "cell", "score", "rank")}
    )
    shallow_index = replace(fit_multi_index(vectors, centroids=3), depth=1)
    assert_rows_equal(
        nearest_neighbours(vectors, vectors, shallow_index),
        brute_force_neighbours(valid_rows, range(4), 5),
    )


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]])
def test_returns_no_rows_without_candidates(table, rows):
    vectors = table(VECTOR_SCHEMA, rows)
    assert (
        nearest_neighbours(vectors, vectors, fit_multi_index(vectors)).collect() == []
    )


def test_only_the_cell_layout_is_broadcast(spark, table, tmp_path):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(200, 4)).tolist()))
    table(VECTOR_SCHEMA, rows).write.parquet(str(tmp_path / "vectors"))
    vectors = spark.read.parquet(str(tmp_path / "vectors"))
    result = nearest_neighbours(
        vectors.filter("vec_id % 10 = 0"), vectors, fit_multi_index(vectors)
    )
    assert len(result.collect()) == 100
    broadcast_inputs = re.findall(
        r"BroadcastExchange.*\n[^A-Z]*(\w+)", get_physical_plan(result)
    )
    assert set(broadcast_inputs) == {"LocalTableScan"}


@pytest.mark.parametrize(
    ("depth", "entries"), [(1, 1), (1, 3000), (2500, 6), (9, 10**6)]
)
def test_probe_radius_covers_exactly_the_probed_cells(depth, entries):
    rng = np.random.default_rng(5)
    index = MultiIndex(rng.normal(size=(70, 3)), rng.normal(size=(90, 3)), depth)
    query = rng.normal(size=6)
    cell_sizes = rng.integers(3, size=index.cells)
    cell_distances = np.add.outer(*index.distances(query)).ravel()
    order = np.argsort(cell_distances)
    assert list(index.traverse(query)) == order.tolist()
    expected_cells = order[
        : max(depth, np.count_nonzero(cell_sizes[order].cumsum() < entries) + 1)
    ]
    cells, radius = index.probe(query, cell_sizes, entries)
    assert cells.tolist() == expected_cells[cell_sizes[expected_cells] > 0].tolist()
    assert set(np.flatnonzero(cell_distances <= radius)) == set(expected_cells)


@pytest.mark.parametrize("shard_entries", [700, 10_000])
def test_vectors_too_close_for_single_precision_are_ranked_exactly(
    spark, shard_entries
):
    rng = np.random.default_rng(6)
    points = (
        rng.normal(size=(3, 8)).repeat(1700, axis=0)
        + rng.normal(size=(5100, 8)) / 10**4
    )
    rows = list(enumerate(points.tolist()))
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA)
    index = fit_multi_index(vectors, max_sample=100)
    exhaustive_index = replace(index, depth=index.cells)
    query_vectors = vectors.filter("vec_id % 100 = 0")
    result = nearest_neighbours(
        query_vectors, vectors, exhaustive_index, shard_entries=shard_entries
    )
    assert_rows_equal(result, brute_force_neighbours(rows, range(0, 5100, 100), 5))
