"""Tests for text deobfuscation and toxicity scoring. All toxic examples are synthetic."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyglass.llm import character_model, corpus, queries
from tallyglass.llm.toxicity import fit_toxicity_model, restore_texts, score_toxicity
from tests.llm.support import TEXT_SCHEMA, assert_no_shuffle, generate_text
from tests.support import assert_rows_equal

INSULTS = ["idiot", "stupid", "loser", "worthless"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(table):
    suffixes = [
        *INSULTS,
        *["you are a good cook", "hello to all", "a looser knot", "café"] * 4,
    ]
    rows = [(i, f"{generate_text(40, i)} {suffixes[i % 20]}.") for i in range(400)]
    labels = [(i, int(i % 20 < len(INSULTS))) for i in range(300)] + [
        (301, None),
        (None, 1),
    ]
    return fit_toxicity_model(
        table(TEXT_SCHEMA, [*rows, rows[0], (7, None)]), table(LABEL_SCHEMA, labels)
    )


@pytest.mark.parametrize(
    "seen, meant",
    [
        ("1D10T!!!", "idiot"),
        ("you are a l o s e r, cook", "you are a loser cook"),
        ("s.t.u.p.i.d", "stupid"),
        ("$tuuuuup1d", "stupid"),
        ("w 0 r t h l 3 $ $", "worthless"),
        ("worthlessssss id\u200biot", "worthless idiot"),
        ("Hello, good cook! A looser knot.", "hello good cook a looser knot"),
        ("Café 1337 (2000)", "café 1337 2000"),
        ("?! ...", ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, seen, meant):
    assert model.deobfuscator.restore(pa.array([seen])).to_pylist() == [meant]


@pytest.mark.parametrize("stretch", ["l0o$3r", "k4.l-1", "a a 1 a", "hee11o!"])
def test_viterbi_finds_minimum_cost_path(model, stretch):
    decoder = model.deobfuscator
    batch = character_model.CharacterBatch.of(pa.array([stretch]))
    lattice = decoder._lattice(batch)

    def compute_path_cost(path):
        state, total = np.zeros(1, np.int64), 0.0
        for costs, symbols, candidate in zip(lattice.costs, lattice.symbols, path):
            total += costs[candidate]
            if symbols[candidate] >= 0:
                total += decoder.model.surprise(state, symbols[[candidate]])[0]
                state = character_model.advance_states(state, symbols[[candidate]])
        return total

    paths = product(*(np.flatnonzero(np.isfinite(costs)) for costs in lattice.costs))
    assert compute_path_cost(decoder._viterbi(lattice, batch.offsets)) == pytest.approx(
        min(map(compute_path_cost, paths))
    )


def test_language_model_probabilities_sum_to_one_per_context(model):
    letters = character_model.encode_symbols(
        np.array([ord(c) for c in "abcdefghijklmnopqrstuvwxyzé"])
    )
    symbols = np.append(letters, character_model.BOUNDARY)
    states = np.zeros(len(symbols), np.int64)
    for letter in "kalomi":
        probabilities = np.exp(-model.deobfuscator.model.surprise(states, symbols))
        # A word cannot end before its first letter, so the initial state skips the boundary symbol.
        assert probabilities[: None if states.any() else -1].sum() == pytest.approx(
            1, abs=0.02
        )
        states = character_model.advance_states(states, letters[ord(letter) - ord("a")])


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text("aoi1$. \n\u2028İ🙂\0", max_size=20) | st.text(), min_size=1))
def test_deobfuscation_is_independent_of_batching(model, texts):
    unbatched = [
        model.deobfuscator.restore(pa.array([text]))[0].as_py() for text in texts
    ]
    assert model.deobfuscator.restore(pa.array(texts)).to_pylist() == unbatched


def test_detects_obfuscated_insults_in_edge_case_rows(table, model):
    long_text = generate_text(400_000, 1)
    toxic_rows = [(1, "such a 1 d 1 0 t"), (1, "such a 1 d 1 0 t"), (None, "l0$3rrrr")]
    toxic_rows.append((2, f"{long_text} 5tup1d"))
    clean_rows = [
        (3, None),
        (4, ""),
        (5, "a looser knot"),
        (6, long_text),
        (7, "a1" * 20_000),
    ]
    documents_df = table(TEXT_SCHEMA, toxic_rows + clean_rows).withColumn(
        "score", F.lit("x")
    )
    scored_df = score_toxicity(documents_df, model)
    assert_no_shuffle(scored_df)
    expected = [(row[0], row in toxic_rows) for row in toxic_rows + clean_rows]
    assert_rows_equal(scored_df.selectExpr("doc_id", "score >= 0.7"), expected)
    restored_df = restore_texts(documents_df.where("doc_id = 3"), model.deobfuscator)
    assert restored_df.first().restored == ""


def test_empty_training_set_yields_neutral_score(table):
    empty_df = table(TEXT_SCHEMA, [])
    empty_model = fit_toxicity_model(empty_df, table(LABEL_SCHEMA, []))
    assert score_toxicity(empty_df, empty_model).collect() == []
    assert (
        score_toxicity(table(TEXT_SCHEMA, [(1, "1d10t")]), empty_model).first().score
        == 0.5
    )


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labeled_pdf = scores_df.join(
        corpus.read(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    positive_rates = labeled_pdf.groupby("toxic")["predicted"].mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02
