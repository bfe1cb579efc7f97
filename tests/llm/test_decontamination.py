"""Tests for benchmark decontamination against brute force. All texts built here are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyglass.llm import queries, window_automaton
from tallyglass.llm.arrays import Tokens
from tallyglass.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import TEXT_SCHEMA, assert_no_shuffle, generate_text
from tests.support import assert_matches_sql, assert_rows_equal

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text, items, window):
    words = text.split()
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(window, len(item := item.split()))
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


def test_sample_data_matches_brute_force(spark, sample_dir):
    result = queries.benchmark_contamination(spark, sample_dir)
    assert_no_shuffle(result)
    assert_matches_sql(result, sample_dir, "benchmark_contamination")


@pytest.mark.parametrize(
    "window, automaton_bytes", [(13, 9000), (13, 700), (8, 9000), (1, 9000)]
)
def test_overlaps_in_two_word_vocabulary_match_brute_force(
    table, window, automaton_bytes
):
    rng = random.Random(window)
    items = [
        (i, " ".join(rng.choices(["a", "aa"], k=rng.randint(7, 45)))) for i in range(30)
    ]
    rows = [
        (i, " ".join(rng.choices(["a", "aa"], k=rng.randint(0, 80))))
        for i in range(200)
    ]
    result = find_contamination(
        table(TEXT_SCHEMA, rows),
        table(ITEM_SCHEMA, items),
        window=window,
        automaton_bytes=automaton_bytes,
    )
    counts = result.select("doc_id", "contamination.*").select(
        "doc_id", "n_words", "n_hit", "items"
    )
    assert_rows_equal(
        counts,
        [(i, *brute_force_contamination(text, items, window)) for i, text in rows],
    )


@pytest.mark.parametrize("window", [1, 2, 5, 13])
def test_symbol_collisions_and_adjacent_texts_cause_no_false_matches(
    window, monkeypatch
):
    monkeypatch.setattr(window_automaton, "_SYMBOLS", 2)
    monkeypatch.setattr(window_automaton, "_MATCHES_PER_STEP", 7)
    rng = random.Random(window)
    words = rng.choices("abcdef", k=600)

    def sample_passages(count):
        starts = rng.choices(range(len(words)), k=count)
        return [" ".join(words[start : start + rng.randint(0, 30)]) for start in starts]

    items = sample_passages(15) * 2
    texts = [
        *(" ".join(words[i : i + 10]) for i in range(0, 600, 10)),
        "",
        "x",
        *sample_passages(100),
    ]
    automaton = window_automaton.WindowAutomaton(Tokens.words(pa.array(items)), window)
    matches = list(automaton.search(Tokens.words(pa.array(texts))))
    for row_index, text in enumerate(texts):
        row_matches = [match[1:] for match in matches if match[0] == row_index]
        matched_positions = {
            position for start, end, _ in row_matches for position in range(start, end)
        }
        matched_ids = sorted(
            set(map(str, automaton.items_of(context for *_, context in row_matches)))
        )
        assert (len(matched_positions), matched_ids) == brute_force_contamination(
            text, enumerate(items), window
        )[1:]


def test_question_and_answer_spans_use_original_text_offsets(table):
    text = (
        "🙂 So...  WHAT is\n2+2?! I say: Vier-Äpfel. Not vier äpfel, somewhat is 2 2."
    )
    items = table(
        "name string, q string, a string", [("sum", "What is 2 + 2?", "vier Äpfel")]
    )
    result = find_contamination(
        table(TEXT_SCHEMA, [(1, text)]), items, item_key="name", item_texts="qa"
    )
    contamination = result.first().contamination
    assert [text[start:end] for start, end in contamination.spans] == [
        "WHAT is\n2+2",
        "Vier-Äpfel",
    ]
    assert (contamination.n_hit, contamination["items"]) == (6, ["sum"])


def test_drops_documents_at_five_percent_overlap_and_keeps_edge_case_rows(table):
    items = table(
        ITEM_SCHEMA,
        [(None, "leak"), (1, None), (2, "?!"), (3, "end it"), (3, "end it")],
    )
    clean_rows = [
        (1, None),
        (None, ""),
        (2, "x " * 20 + "leak"),
        (2, "x " * 20 + "leak"),
    ]
    clean_rows.append((3, generate_text(400_000, 0) + " end it"))
    documents = table(TEXT_SCHEMA, [*clean_rows, (4, "x " * 19 + "leak")])
    documents = documents.withColumns(
        {"_contamination": F.lit(1), "_findings_0": F.lit(2)}
    )
    assert_rows_equal(
        drop_contaminated(documents, items), [(*row, 1, 2) for row in clean_rows]
    )
    result = find_contamination(documents.filter("doc_id > 2"), items)
    assert_rows_equal(
        result.select("doc_id", "contamination.items"), [(3, ["3"]), (4, [])]
    )


def test_handles_empty_documents_or_benchmark(table):
    assert (
        drop_contaminated(
            table(TEXT_SCHEMA, []), table(ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    assert_rows_equal(
        drop_contaminated(table(TEXT_SCHEMA, [(1, "a")]), table(ITEM_SCHEMA, [])),
        [(1, "a")],
    )
