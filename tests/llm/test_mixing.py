"""Tests for planning per-source target sizes and resampling documents to meet them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyglass.llm import corpus, queries
from tallyglass.llm.mixing import mix_sources, named_weights, plan_mix, word_count
from tests.llm.support import assert_no_python
from tests.support import assert_rows_equal

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint"


def test_redistributes_shortfall_from_exhausted_sources(table, either_size):
    rows = [(1, "B", 10), (2, "a", 600), (3, "b", 190), (4, "é", None), (5, None, 200)]
    plan = corpus.build_mix_plan(table(SIZED_DOCUMENT_SCHEMA, rows), "size").select(
        "source", "weight", "target"
    )
    # With a budget of 1500, B and é reach their caps first, then b, then the null source.
    expected = [("B", 3, 20), ("a", 1, 700), ("b", 2, 380), ("é", 3, 0), (None, 1, 400)]
    assert_rows_equal(
        plan, [(name, float(weight), float(size)) for name, weight, size in expected]
    )


def test_caps_sampling_rate_and_excludes_unweighted_sources(table):
    documents = table(
        SIZED_DOCUMENT_SCHEMA, [(1, "a", 10), (2, None, 5), (3, "other", 100)]
    )
    plan = plan_mix(documents, "size", named_weights({"a": 1, None: 2}), max_rate=3)
    assert_rows_equal(
        plan.select("source", "rate"), [("a", 3.0), (None, 3.0), ("other", 0.0)]
    )
    mixed = mix_sources(documents, plan).select("doc_id", "copy")
    assert_rows_equal(
        mixed, [(doc_id, copy) for doc_id in (1, 2) for copy in (1, 2, 3)]
    )


def test_copy_count_uses_seeded_stochastic_rounding_of_rate(spark, either_size):
    source = (
        F.when(F.col("id") % 3 == 0, "hot")
        .otherwise(F.hex(F.col("id") % 2))
        .alias("source")
    )
    documents = spark.range(30_000).select(F.col("id").alias("doc_id"), source)
    plan = plan_mix(documents, F.lit(1), named_weights({"hot": 23, "0": 6, "1": 1}))
    mixed = mix_sources(documents, plan, keep_unused=True)
    assert_no_python(mixed)
    copy_counts = (
        mixed.groupBy("source", "doc_id").agg(F.count("copy").alias("n")).toPandas()
    )
    counts_by_source = copy_counts.groupby("source")["n"]
    assert counts_by_source.mean().to_dict() == pytest.approx(
        {"hot": 2.3, "0": 0.6, "1": 0.1}, abs=0.02
    )
    assert counts_by_source.agg(set).to_dict() == {
        "hot": {2, 3},
        "0": {0, 1},
        "1": {0, 1},
    }
    assert (
        mix_sources(documents.repartition(7), plan, keep_unused=True)
        .exceptAll(mixed)
        .isEmpty()
    )
    assert not mix_sources(documents, plan, seed=1).exceptAll(mixed).isEmpty()


def test_handles_edge_case_rows_and_conflicting_column_names(table):
    rows = [
        (1, "s", "a\x0bb\u00a0c"),
        (None, "s", None),
        (2, "s", ""),
        (3, "s", "x " * 300_000),
    ]
    documents = table("doc_id bigint, source string, text string", [*rows, rows[0]])
    documents = documents.withColumns(
        {name: F.lit("x") for name in ("rate", "_rate", "copy")}
    )
    plan = plan_mix(documents, word_count("text"), named_weights({}, 1), budget_ratio=2)
    assert plan.first().source_size == 300_004
    mixed = mix_sources(documents, plan).select("doc_id", "rate", "_rate", "copy")
    assert_rows_equal(
        mixed, [(i, "x", "x", copy) for i in (1, 1, None, 2, 3) for copy in (1, 2)]
    )


def test_empty_input_returns_no_rows(table):
    empty_df = table(SIZED_DOCUMENT_SCHEMA, [])
    assert (
        mix_sources(empty_df, corpus.build_mix_plan(empty_df, "size")).collect() == []
    )


def test_sample_data_source_sizes_are_within_tolerance_of_targets(spark, sample_dir):
    documents = corpus.read(spark, sample_dir, "documents")
    mix = queries.source_mix(spark, sample_dir).join(documents, "doc_id").toPandas()
    assert len(mix) == documents.count()
    assert (
        mix["size"] == mix["text"].map(lambda text: len(text.encode().split()))
    ).all()
    assert (mix["taken"] / mix["size"]).isin([0, 1, 2]).all()
    assert mix.groupby("source")["target"].first().sum() == pytest.approx(
        1.5 * mix["size"].sum()
    )
    for _, source_rows in mix.groupby("source"):
        max_stddev = (source_rows["size"] ** 2 / 4).sum() ** 0.5
        assert (
            abs(source_rows["taken"].sum() - source_rows["target"].max())
            < 4 * max_stddev
        )
