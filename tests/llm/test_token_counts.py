"""Tests that token counts match SentencePiece encoding of the full text."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyglass.llm import corpus, queries
from tallyglass.llm.token_counts import SentencePieceEncoder, TokenCounter, count_tokens
from tests.llm.support import TEXT_SCHEMA, assert_no_shuffle
from tests.support import assert_rows_equal

EDGE_CASE_FRAGMENTS = [
    *" \n\r\t▁.;)1é語🙂\0\u00a0\ufeff",
    " " * 17,
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "<unk>",
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], corpus.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def counter(model_file):
    return TokenCounter.from_file(model_file)


@pytest.fixture(scope="module")
def true_count(model_file):
    processor = SentencePieceProcessor(model_file=model_file)
    return lambda text: len(processor.encode(text or ""))


def test_sample_data_counts_match_sentencepiece(spark, sample_dir, true_count):
    expected = [
        (
            row.doc_id,
            len(row.text.encode()),
            num_tokens := true_count(row.text),
            num_tokens > 4096,
        )
        for row in corpus.read(spark, sample_dir, "documents").collect()
    ]
    result = queries.document_tokens(spark, sample_dir)
    assert_no_shuffle(result)
    assert_rows_equal(result, expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_arbitrary_text_counts_match_sentencepiece(counter, true_count, texts):
    assert counter.count(pa.array(texts)).to_pylist() == list(map(true_count, texts))


def test_encodes_only_distinct_out_of_vocabulary_segments(counter, monkeypatch):
    encoded_segments = []
    original_count = SentencePieceEncoder.count
    monkeypatch.setattr(
        SentencePieceEncoder,
        "count",
        lambda self, s: encoded_segments.extend(s) or original_count(self, s),
    )
    counter.count(pa.array(["the house of zorblat and the zorblat"]))
    assert encoded_segments == [" zorblat"]


def test_handles_edge_case_rows_and_empty_input(table, counter, true_count):
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        (3, "a b"),
        (3, "a b"),
        (4, "word, " * 400_000),
    ]
    rows.append((5, "ab" * 50_000))
    edge_cases = table(TEXT_SCHEMA, rows).withColumn("n_tokens", F.lit("x"))
    assert_rows_equal(
        count_tokens(edge_cases, counter).drop("text"),
        [(i, true_count(t)) for i, t in rows],
    )
    assert count_tokens(table(TEXT_SCHEMA, []), counter).collect() == []


def test_invalid_utf8_counts_as_the_replacement_character(spark, counter, true_count):
    # The 0xff byte is deliberately invalid UTF-8.
    malformed_df = spark.range(1).selectExpr("string(x'61ff62') as text")
    assert count_tokens(malformed_df, counter).select("n_tokens").first()[
        0
    ] == true_count("a\ufffdb")
