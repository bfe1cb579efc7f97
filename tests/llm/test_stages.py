"""Tests for checkpointing pipeline stages and resuming after a failure."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tallyglass.llm.stages import materialize_stages
from tallyglass.sources.tables import write_table
from tests.support import assert_rows_equal


def make_filter_stage(condition):
    return lambda spark, docs, folder: docs.filter(condition)


def never(spark, docs, folder):
    pytest.fail("a complete stage was computed again")


@pytest.fixture
def run(spark, tmp_path):
    write_table(spark.range(10).toDF("doc_id"), str(tmp_path), "documents")

    def run_stages(**stages):
        return list(
            materialize_stages(
                spark, list(stages.items()), str(tmp_path), str(tmp_path / "out")
            )
        )

    return run_stages


def test_rerun_computes_only_incomplete_stages(spark, run, tmp_path):
    with pytest.raises(PySparkException):
        run(
            even=make_filter_stage("doc_id % 2 = 0"),
            small=make_filter_stage("assert_true(doc_id < 8) is null"),
        )
    failed_attempt_dir = tmp_path / "out" / "small" / "attempt-1"
    failed_attempt_dir.mkdir(parents=True, exist_ok=True)

    even, small = run(even=never, small=make_filter_stage("doc_id < 5"))
    assert (even.rows, even.reused, small.rows, small.reused) == (5, True, 3, False)
    assert_rows_equal(spark.read.parquet(small.path), [(0,), (2,), (4,)])
    assert failed_attempt_dir.exists() and small.path.endswith("attempt-2")
    assert [stage.path for stage in run(even=never, small=never)] == [
        even.path,
        small.path,
    ]


def test_stage_with_empty_output_is_marked_complete(run):
    assert [
        stage.rows
        for stage in run(
            none=make_filter_stage("false"), rest=make_filter_stage("doc_id > 0")
        )
    ] == [0, 0]
    assert all(stage.reused for stage in run(none=never, rest=never))
