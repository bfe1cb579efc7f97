"""Queries that run each corpus operator on its full table, given a session and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.llm import corpus
from tallyglass.llm.decontamination import find_contamination
from tallyglass.llm.examples import Fold
from tallyglass.llm.link_graph import propagate_trust
from tallyglass.llm.mixing import mix_sources, word_count
from tallyglass.llm.near_duplicates import find_near_duplicates
from tallyglass.llm.neighbours import fit_multi_index, nearest_neighbours
from tallyglass.llm.pii import find_pii, fit_pii_model
from tallyglass.llm.pii_examples import generate_synthetic_examples
from tallyglass.llm.quality import fit_quality_model, score_quality
from tallyglass.llm.token_counts import TokenCounter, count_tokens
from tallyglass.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyglass.llm.url_filter import host_links, classify_urls, seed_hosts
from tallyglass.operators.staging import checkpoint


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score and predicted label for each document."""
    documents = corpus.read(spark, data_dir, "documents")
    labels = corpus.load_training_labels(spark, data_dir, corpus.QUALITY_HOLDOUT)
    scored = score_quality(documents, fit_quality_model(documents, labels))
    return _select_predictions(scored, corpus.QUALITY_HOLDOUT, corpus.MIN_QUALITY)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    embeddings = corpus.read(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 50 == 0)
    return nearest_neighbours(
        queries, embeddings, fit_multi_index(embeddings, neighbours=5), 5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's size and target."""
    documents = corpus.read(spark, data_dir, "documents")
    row_id = F.monotonically_increasing_id().alias("row")
    size = word_count("text").alias("size")
    doc_sizes = checkpoint(documents.select(row_id, "doc_id", "source", size))
    plan = corpus.build_mix_plan(doc_sizes, "size")
    mixed = mix_sources(
        doc_sizes, plan, keep_unused=True, details=["source_size", "target"]
    )
    per_document = mixed.groupBy("row", "doc_id", "size", "source_size", "target")
    return per_document.agg((F.count("copy") * F.col("size")).alias("taken")).drop(
        "row"
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return byte and token counts per document. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    model_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], corpus.TOKENIZER_FILE
    )
    documents = corpus.read(spark, data_dir, "documents")
    return count_tokens(documents, TokenCounter.from_file(model_file)).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > corpus.CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicates(corpus.read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matched items."""
    documents, benchmark = (
        corpus.read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = find_contamination(documents, benchmark).select(
        "doc_id", "contamination.*"
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity score and predicted label for each document."""
    documents = corpus.read(spark, data_dir, "documents")
    labels = corpus.load_training_labels(spark, data_dir, corpus.TOXICITY_HOLDOUT)
    scored = score_toxicity(documents, fit_toxicity_model(documents, labels))
    return _select_predictions(scored, corpus.TOXICITY_HOLDOUT, corpus.MIN_TOXICITY)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the matching rule, if any."""
    pages = corpus.read(spark, data_dir, "pages")
    seeds = seed_hosts(pages, corpus.URL_RULES, corpus.BLOCKED_HOST_WORDS)
    classified = classify_urls(
        pages, corpus.URL_RULES, propagate_trust(host_links(pages), seeds)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the format-validated ones."""
    model = fit_pii_model(generate_synthetic_examples(spark))
    detections = find_pii(corpus.read(spark, data_dir, "documents"), model)
    validated_spans = F.filter("spans", lambda span: span["proven"])

    def count_validated(kind: str) -> Column:
        return F.size(
            F.filter(validated_spans, lambda span: span["kind"] == kind)
        ).cast("bigint")

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(
            count_validated(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(serialize_spans(validated_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def _select_predictions(
    scored: DataFrame, holdout: Fold, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", holdout.holds().alias("held_out"), "score", predicted
    )
