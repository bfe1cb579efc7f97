"""Tests for the corpus jobs CLI. All texts, hosts and turns are synthetic."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from tallyglass.llm import corpus, jobs
from tallyglass.sources.tables import table_path, write_table
from tests.llm.support import generate_text

CLEAN = range(40)
JUNK = range(40, 50)
RUDE = range(50, 70)
COPY, LEAK, PRIVATE = range(100, 103)
ALL_DOC_IDS = {*CLEAN, *JUNK, *RUDE, COPY, LEAK, PRIVATE}


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    answer = generate_text(30, 999)
    texts = {i: generate_text(60, i) for i in ALL_DOC_IDS}
    texts |= {i: texts[i].upper().replace(" ", "!! ") for i in JUNK}
    texts |= {i: f"{texts[i]} nincompoop" for i in RUDE}
    texts |= {COPY: texts[1], LEAK: f"{texts[LEAK]} {answer}"}
    texts[PRIVATE] += " kim@mail.example"
    tables = {
        "documents": table(
            "doc_id long, text string, source string",
            [(i, text, "web" if i else "books") for i, text in texts.items()],
        ),
        "labels": table(
            "doc_id long, quality int, toxic int",
            [(i, int(i not in JUNK), int(i in RUDE)) for i in ALL_DOC_IDS],
        ),
        "benchmark": table(
            "item_id long, question string, answer string", [(1, None, answer)]
        ),
        "pages": table(
            "page_id long, url string, html string",
            [
                (1, "http://bad.example/", None),
                (2, "http://fan.example/", '<a href="http://bad.example/">'),
                (3, "http://fan.example/help/", None),
                (4, "http://other.example/", None),
                (5, "http://fan.example/shop/", None),
            ],
        ),
        "seeds": table("trusted boolean, host string", [(False, "bad.example")]),
        "chat_events": table(
            "conv_id long, turn long, message_id long, seq long, kind string, role string,"
            " text string",
            [(1, 0, 0, 0, "message", "bot", "h"), (1, 0, 0, 1, "delta", None, "i")],
        ),
        "embeddings": table(
            "vec_id long, embedding array<double>",
            [(1, [1.0, 0.0]), (2, [1.0, 0.5]), (3, [0.0, 1.0])],
        ),
    }
    path = str(tmp_path_factory.mktemp("corpus"))
    for name, df in tables.items():
        write_table(df, path, name)
    return path


@pytest.fixture
def run(spark, folder, tmp_path):
    def run_job(job, *options, input_dir=folder, output_table="documents"):
        output_dir = str(tmp_path / job)
        jobs.main([job, "--input", input_dir, "--output", output_dir, *options])
        return corpus.read(spark, output_dir, output_table).collect()

    return run_job


def get_dropped_ids(rows):
    return ALL_DOC_IDS - {row.doc_id for row in rows}


def test_classifiers_drop_low_quality_and_toxic_documents(run, folder):
    label_options = ("--labels", table_path(folder, "labels"))
    assert get_dropped_ids(run("quality", *label_options)) == set(JUNK)
    assert get_dropped_ids(run("toxicity", *label_options)) == set(RUDE)


def test_jobs_can_be_chained(run, folder, tmp_path):
    assert get_dropped_ids(run("deduplicate")) == {COPY}
    options = (
        "--benchmark",
        table_path(folder, "benchmark"),
        "--columns",
        "question",
        "answer",
    )
    clean_rows = run("decontaminate", *options, input_dir=str(tmp_path / "deduplicate"))
    assert get_dropped_ids(clean_rows) == {COPY, LEAK}


def test_redact_masks_email_addresses(run):
    assert [row.doc_id for row in run("redact") if row.text.endswith("[EMAIL]")] == [
        PRIVATE
    ]


def test_mixing_by_token_counts(run, tmp_path):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], corpus.TOKENIZER_FILE)
    assert all(
        row.n_tokens >= 60 for row in run("count-tokens", "--tokenizer", tokenizer_path)
    )
    options = ("--size-column", "n_tokens", "--weight", "web=0", "--epochs", "3")
    mixed = run("mix", *options, input_dir=str(tmp_path / "count-tokens"))
    assert sorted((row.doc_id, row["copy"]) for row in mixed) == [
        (0, 1),
        (0, 2),
        (0, 3),
    ]


def test_filter_urls_drops_pages_by_rule_and_by_link(run):
    rules = ("--block", "BAD.example", "--allow", "fan.example/help/")
    assert {
        row.page_id for row in run("filter-urls", *rules, output_table="pages")
    } == {3, 4}


def test_filter_urls_accepts_seed_table_without_rules(run, folder):
    allowed_pages = run(
        "filter-urls", "--seeds", table_path(folder, "seeds"), output_table="pages"
    )
    assert [row.page_id for row in allowed_pages] == [4]


def test_format_chats_builds_loss_mask_for_trained_role(run):
    (part,) = run("format-chats", "--trained-role", "bot", output_table="chats")
    assert [part.text[start:end] for start, end in part.loss_mask] == ["hi"]


def test_search_returns_nearest_neighbour(run, folder):
    options = ("--queries", table_path(folder, "embeddings"), "--count", "1")
    neighbours = run("search", *options, output_table="neighbours")
    assert {row.query_id: row.vec_id for row in neighbours} == {1: 2, 2: 1, 3: 2}


def test_job_does_not_overwrite_input(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        jobs.main(["mix", "--input", folder, "--output", folder])
    assert corpus.read(spark, folder, "documents").count() == len(ALL_DOC_IDS)
