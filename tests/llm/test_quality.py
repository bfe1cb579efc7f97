"""Tests for quality scoring by k-nearest-neighbour voting. All texts built here are synthetic."""

from __future__ import annotations

import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyglass.llm import corpus, latent_space, queries
from tallyglass.llm.arrays import hash_strings, hash_integers
from tallyglass.llm.batches import count_over_corpus
from tallyglass.llm.quality import fit_quality_model, score_quality
from tests.llm.support import TEXT_SCHEMA, assert_no_shuffle, generate_text
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture(scope="module")
def documents(spark, sample_dir):
    return corpus.read(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def labels(spark, sample_dir):
    return corpus.read(spark, sample_dir, "labels")


@pytest.fixture(scope="module")
def model(documents, labels):
    return fit_quality_model(documents, labels.filter("crc32(string(doc_id)) % 5 <> 0"))


def test_holdout_accuracy_is_high_without_label_leakage(
    spark, sample_dir, documents, labels, model
):
    scores = queries.quality_scores(spark, sample_dir).cache()
    is_correct = (
        scores.filter("held_out")
        .join(labels, "doc_id")
        .selectExpr("int(predicted = quality)")
    )
    assert np.mean(is_correct.collect()) > 0.95
    expected = score_quality(documents, model).selectExpr(
        "doc_id", "crc32(string(doc_id)) % 5 = 0", "score", "int(score >= 0.3)"
    )
    assert_rows_equal(scores, expected.collect())
    scores.unpersist()


def test_score_is_similarity_weighted_vote_of_nearest_neighbours(documents, model):
    sample_texts = [row.text for row in documents.limit(60).collect()]
    texts = pa.array(
        [
            text + " | WOW!!" * (len(text) * i // 300)
            for i, text in enumerate(sample_texts)
        ]
    )
    expected = []
    for similarities in model.embed(texts) @ model.examples.T:
        is_neighbour = similarities >= np.sort(similarities)[-model.neighbours] - 1e-9
        expected.append(
            np.average(model.labels[is_neighbour], weights=similarities[is_neighbour])
        )
    assert any(0.01 < score < 0.99 for score in expected)
    assert model.score(texts).to_pylist() == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize("spread", [0, 1e-8, 1e-7, 1e-2])
def test_large_model_finds_all_neighbours_among_near_identical_examples(
    documents, model, spread
):
    sample_texts = [row.text for row in documents.limit(20).collect()]
    texts = pa.array(["", *sample_texts, " ", sample_texts[0]])
    rng = np.random.default_rng(0)
    examples = model.examples.repeat(20, axis=0)
    examples += spread * rng.standard_normal(examples.shape)
    examples = rng.permutation(
        examples / np.linalg.norm(examples, axis=1, keepdims=True)
    )
    large_model = replace(
        model, examples=examples, labels=rng.integers(0, 2, len(examples))
    )
    expected = []
    for similarities in large_model.embed(texts) @ examples.T:
        is_neighbour = similarities >= max(
            np.sort(similarities)[-large_model.neighbours] - 1e-9, 1e-9
        )
        weights = similarities[is_neighbour]
        expected.append(
            np.average(large_model.labels[is_neighbour], weights=weights)
            if len(weights)
            else 0
        )
    assert large_model.score(texts).to_pylist() == pytest.approx(expected, abs=1e-8)
    assert large_model.score(pa.array(["", " "])).to_pylist() == [0, 0]


def test_large_model_limits_memory_by_ranking_only_closest_examples(documents, model):
    texts = pa.array([row.text[:200] for row in documents.limit(100).collect()] + [""])
    examples = np.random.default_rng(0).standard_normal((10_000, model.axes.shape[1]))
    examples /= np.linalg.norm(examples, axis=1, keepdims=True)
    large_model = replace(model, examples=examples, labels=np.arange(10_000) % 2)
    tracemalloc.start()
    try:
        large_model.score(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # Ranking every example would take 16 bytes per text-example pair: a double and its copy.
    assert peak_bytes < 10 * len(texts) * len(examples)


@pytest.mark.parametrize("repeats", [1, 200])
def test_term_counting_is_consistent_for_short_and_long_texts(repeats):
    texts = [
        "",
        "a A bb a é 7! " * repeats,
        " \n",
        "bb " * repeats + "x" * 40 + " bb",
        "",
    ]
    row_indices, slots, counts = latent_space._count_terms(pa.array(texts))
    for row_index, words in enumerate(map(str.split, texts)):
        expected, last_positions = Counter(), {}
        for position, word in enumerate(words):
            length_slot, first_use_slot, shape_slot, word_slot = (
                latent_space._count_terms(pa.array([word]))[1]
            )
            recency_slot = (
                first_use_slot
                + (position - last_positions.get(word, position)).bit_length()
            )
            expected.update([length_slot, recency_slot, shape_slot, word_slot])
            last_positions[word] = position
        row_mask = row_indices == row_index
        assert list(zip(slots[row_mask], counts[row_mask])) == sorted(expected.items())


@pytest.mark.parametrize("copies", [0, 1, 1000])
def test_string_hash_is_independent_of_other_batch_values(copies):
    words = ["", "a", "", "né", "word", ""]
    indexed_bytes = [
        [offset << 8 | byte for offset, byte in enumerate(word.encode())]
        for word in words
    ]
    expected = hash_integers(
        np.array([hash_integers(np.array(values)).sum() for values in indexed_bytes])
    )
    hashes = hash_strings(pa.array(words * copies, pa.string()))
    assert hashes.tolist() == expected.tolist() * copies


def test_truncated_svd_retains_same_norm_as_exact_svd(documents, model):
    sparse_rows = model.terms.weigh(
        pa.array([row.text for row in documents.limit(200).collect()])
    )
    dense = np.zeros((len(sparse_rows), len(model.axes)))
    for dense_row, row in zip(dense, sparse_rows.to_pylist()):
        dense_row[row["columns"]] = row["weights"]
    projected_norm = np.linalg.norm(
        dense @ latent_space.fit_truncated_svd(sparse_rows, dense.shape[1], 8)
    )
    assert projected_norm == pytest.approx(
        np.linalg.norm(np.linalg.svdvals(dense)[:8]), rel=1e-3
    )


def test_document_frequencies_cover_every_document(documents):
    count_fn = latent_space.tally_document_frequencies
    num_slots = latent_space.TERM_SLOTS
    expected = np.zeros(num_slots, np.int64)
    count_fn(pa.array([row.text for row in documents.collect()]), expected)
    assert expected[0] == documents.count()
    assert (
        count_over_corpus(documents.repartition(3), "text", count_fn, num_slots)
        == expected
    ).all()


def test_edge_case_rows_are_scored_on_full_text(table, documents, labels, model):
    good_text = (
        documents.join(labels, "doc_id")
        .filter("quality = 1 and n_chars > 3000")
        .first()
        .text
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, good_text),
        (4, good_text),
        (4, good_text),
    ]
    rows.append((5, good_text + " BUY!! NOW!!" * 200_000))
    edge_cases = table(TEXT_SCHEMA, rows).withColumn("score", F.lit("x"))
    expected = [(1, 0.0), (2, 0.0), (3, 0.0), (None, 1.0), (4, 1.0), (4, 1.0), (5, 0.0)]
    assert_rows_equal(score_quality(edge_cases, model).drop("text"), expected)


def test_fit_caps_examples_and_skips_invalid_labels(table):
    texts = table(
        TEXT_SCHEMA,
        [(i, generate_text(30, i)) for i in [*range(20), 3, None]] + [(20, None)],
    )
    quality_labels = [(i, i % 2) for i in range(2, 40)] + [
        (0, None),
        (1, 7),
        (2, 1),
        (None, 1),
    ]
    quality_labels = table("doc_id bigint, quality int", quality_labels)
    assert fit_quality_model(texts, quality_labels).labels.tolist() == [1] + [1, 0] * 9
    assert len(fit_quality_model(texts, quality_labels, max_examples=4).examples) == 4


def test_model_without_examples_returns_neutral_score(table, labels):
    empty_df = table(TEXT_SCHEMA, [])
    empty_model = fit_quality_model(empty_df, labels)
    assert score_quality(empty_df, empty_model).collect() == []
    assert (
        score_quality(table(TEXT_SCHEMA, [(1, "a")]), empty_model).first().score == 0.5
    )


def test_filtering_by_score_evaluates_udf_once_without_shuffle(documents, model):
    filtered = score_quality(documents, model).filter("score > 0.5")
    assert get_physical_plan(filtered).count("ArrowEvalPython") == 1
    assert_no_shuffle(filtered)
