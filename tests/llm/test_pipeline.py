"""End-to-end tests for the corpus pipeline on known cases. All texts and addresses are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyglass.llm import corpus
from tallyglass.operators.staging import materialize
from tallyglass.sources.tables import write_table
from tests.llm.support import generate_text

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMN_NAMES = [
    "score",
    "_score",
    "id",
    "kept",
    "count",
    "_lookup_0",
    "spans",
    "rate",
    "a.b",
]

CLEAN, JUNK = range(100), range(100, 130)
BLANK, COPY, NEAR_COPY, LEAK, PRIVATE, LONG = range(200, 206)


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    question = generate_text(30, 999)
    texts = [(i, generate_text(120, i)) for i in [*CLEAN, 5]]
    texts += [(i, generate_text(60, i).upper().replace(" ", "!! ")) for i in JUNK]
    texts += [
        (None, generate_text(120, 998)),
        (BLANK, None),
        (BLANK, ""),
        (COPY, generate_text(120, 1)),
        (NEAR_COPY, generate_text(115, 2)),
        (LEAK, f"{generate_text(100, LEAK)} {question}"),
        (PRIVATE, f"{generate_text(120, PRIVATE)} kim@mail.example"),
        (LONG, generate_text(100_000, LONG)),
    ]
    rows = [
        (i, text, None, ["a", None][n % 2], None) for n, (i, text) in enumerate(texts)
    ]
    labels = [(i, int(i in CLEAN)) for i in [*CLEAN, *JUNK]]
    path = str(tmp_path_factory.mktemp("corpus"))
    documents = table(DOCUMENT_SCHEMA, rows).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )
    write_table(documents, path, "documents")
    write_table(table("doc_id bigint, quality int", labels), path, "labels")
    write_table(
        table("item_id bigint, text string", [(1, question)]), path, "benchmark"
    )
    return path


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = corpus.read(spark, folder, "documents")
    expected_dtypes = docs.dtypes
    expected_ids = [row.doc_id for row in docs.collect()]
    dropped_ids_by_stage = [[*JUNK, BLANK, BLANK], [5, COPY, NEAR_COPY], [LEAK], []]
    for (_, apply_stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage
    ):
        docs = materialize(apply_stage(spark, docs, folder))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        rows = docs.collect()
        assert sorted(str(row.doc_id) for row in rows) == sorted(map(str, expected_ids))
        assert docs.dtypes == expected_dtypes and all(
            list(row[5:]) == CONFLICTING_COLUMN_NAMES for row in rows
        )

    (redacted_row,) = (row for row in rows if row.n_chars is not None)
    assert redacted_row.text == f"{generate_text(120, PRIVATE)} [EMAIL]"
    assert redacted_row.n_chars == len(redacted_row.text)
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {row["copy"] for row in mixed} == {1, 2}
    assert {row[:-1] for row in mixed} <= set(rows)


def test_empty_corpus_returns_no_rows(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        write_table(corpus.read(spark, folder, name).limit(0), str(tmp_path), name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
