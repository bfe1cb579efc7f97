"""Tests for near-duplicate detection against brute force. All texts built here are synthetic."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyglass.llm import near_duplicates, queries
from tallyglass.llm.components import connected_components
from tallyglass.llm.minhash import MinHash
from tallyglass.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import TEXT_SCHEMA, generate_text, generate_words
from tests.support import assert_matches_sql, assert_rows_equal


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def brute_force_near_duplicates(rows):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    pairs = combinations((item for item in shingles.items() if item[1]), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= 75 * len(x | y)]
    roots = find_connected_components(shingles, edges)
    return [(i, len(shingles[i]), roots[i], roots[i] == i) for i in shingles]


def replace_random_words(words, num_edits, rng):
    positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"x{rng.random()}" if i in positions else w for i, w in enumerate(words)
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    groups = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups, sample_dir, "near_duplicate_groups")


def test_large_clusters_near_threshold_keep_edges_across_blocks(table, either_size):
    rng = random.Random(0)
    passage = generate_text(60, 1)
    sliding_words = generate_words(400, 2)
    texts = [
        replace_random_words(generate_words(100, 3), rng.randint(1, 4), rng)
        for _ in range(200)
    ]
    texts += [f"{passage} {generate_text(25, 100 + i // 2)} {i}" for i in range(120)]
    texts += [
        " ".join(sliding_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts += texts[:20]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_rows_equal(
        find_near_duplicates(table(TEXT_SCHEMA, rows), block_bytes=20_000),
        brute_force_near_duplicates(rows),
    )


def test_skewed_group_and_shared_passage_take_linear_work_in_small_tasks(
    table, monkeypatch
):
    template = generate_text(100, 1)
    passage = generate_text(60, 2)
    rows = [(i, f"{template} {i}") for i in range(1000)]
    rows += [(i, f"{passage} {generate_text(30, i)}") for i in range(1000, 2000)]
    rows += [(i, generate_text(100, 3)) for i in range(2000, 3000)]
    task_sizes = []
    original_links = near_duplicates._links

    def record_task_sizes(members, method):
        task_sizes.extend(
            row["count"] for row in members.groupBy("home", "task").count().collect()
        )
        return original_links(members, method)

    monkeypatch.setattr(near_duplicates, "_links", record_task_sizes)
    result = find_near_duplicates(table(TEXT_SCHEMA, rows), block_bytes=100_000)
    assert_rows_equal(
        result.filter("kept").select("doc_id"), zip([0, *range(1000, 2001)])
    )
    assert max(task_sizes) < 200 and sum(task_sizes) < 3000


def test_many_short_near_duplicates_resolve_in_one_pass_of_small_blocks(
    table, monkeypatch
):
    template = generate_text(60, 1)
    sizes_by_pass = []
    original_links = near_duplicates._links

    def record_task_sizes(members, method):
        sizes_by_pass.append(
            [row["count"] for row in members.groupBy("home", "task").count().collect()]
        )
        return original_links(members, method)

    monkeypatch.setattr(near_duplicates, "_links", record_task_sizes)
    result = find_near_duplicates(
        table(TEXT_SCHEMA, [(i, f"{template} {i}") for i in range(3000)])
    )
    assert_rows_equal(result.groupBy("component_id").count(), [(0, 3000)])
    (task_sizes,) = sizes_by_pass
    assert max(task_sizes) < 350 and sum(task_sizes) < 3400


def test_jaccard_threshold_is_exact():
    words = generate_words(104, 0)
    for length, expected in [(79, [0, 0]), (78, [0, 1])]:
        texts = pa.array([" ".join(words), " ".join(words[:length])])
        assert MinHash().merge_groups(texts, np.arange(2)).tolist() == expected


def test_pruning_bounds_match_posterior_probability():
    minhash = MinHash(miss_probability=1e-3)
    grid = np.linspace(0, 1, 200_001)[1:-1]

    def compute_edge_probability(num_matches, num_compared):
        density = np.exp(
            num_matches * np.log(grid) + (num_compared - num_matches) * np.log1p(-grid)
        )
        return density[grid >= 0.75].sum() / density.sum()

    for batch, min_matches in minhash.batches:
        assert (
            compute_edge_probability(min_matches - 1, batch.stop)
            < 1e-3
            <= compute_edge_probability(min_matches, batch.stop)
        )


@pytest.mark.parametrize("shared, survives", [(150, True), (100, False)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survives):
    minhash, rng = MinHash(), np.random.default_rng(0)
    for hashes in rng.integers(0, 2**64, (500, 200), np.uint64):
        signatures = minhash.signatures([hashes, hashes[:shared]])
        assert len(minhash.survivors(signatures, 0, np.array([1]))) == survives


def test_short_blank_and_very_long_texts(table):
    long_text = generate_text(400_000, 1)
    texts = [
        None,
        "",
        " \n",
        " \n",
        "a b",
        "A\tB ",
        "b a",
        "a b b",
        "É",
        "é",
        "a\u00a0b",
    ]
    texts += [
        "x " * 5,
        "x " * 50,
        long_text,
        f"{long_text} more",
        long_text[: len(long_text) // 2],
    ]
    rows = list(enumerate(texts))
    conflicting_columns = {name: F.lit("x") for name in ("id", "kept", "home", "group")}
    assert_rows_equal(
        find_near_duplicates(table(TEXT_SCHEMA, rows).withColumns(conflicting_columns)),
        brute_force_near_duplicates(rows),
    )


def test_handles_duplicate_and_null_ids(table):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (None, "a"),
        (None, "a"),
        (3, None),
        (3, None),
    ]
    documents = table(TEXT_SCHEMA, rows).withColumn(
        "_stays", F.create_map(F.lit(1), F.lit(2))
    )
    expected = [(1, "b"), (None, "a"), (None, "a"), (3, None)]
    assert_rows_equal(
        drop_near_duplicates(documents), [(*row, {1: 2}) for row in expected]
    )


def test_empty_input_returns_no_rows(table):
    assert drop_near_duplicates(table(TEXT_SCHEMA, [])).collect() == []


def test_connected_components_handles_chains_stars_and_degenerate_edges(table):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(100, 400)),
        (700, 700),
        (100, 500),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    result = connected_components(table("a long, b long", [*edges, (None, 1)]))
    assert_rows_equal(
        result, [(node, root) for node, root in roots.items() if node != root]
    )
