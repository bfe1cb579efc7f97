"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Every stage takes the session, the previous stage's output, and the directory of the corpus tables.
All stages except the last return exactly their input columns, including any extra ones, and all
stages accept an empty DataFrame.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.functions.columns import unique_column_name
from tallyglass.llm import corpus
from tallyglass.llm.decontamination import drop_contaminated
from tallyglass.llm.mixing import mix_sources, word_count
from tallyglass.llm.near_duplicates import drop_near_duplicates
from tallyglass.llm.pii import find_pii, fit_pii_model, redact_spans
from tallyglass.llm.pii_examples import generate_synthetic_examples
from tallyglass.llm.quality import fit_quality_model, score_quality
from tallyglass.llm.stages import materialize_stages
from tallyglass.operators.staging import materialize
from tallyglass.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    If no document has a training label, all documents are kept.
    """
    model = fit_quality_model(
        docs, corpus.load_training_labels(spark, sf_dir, corpus.QUALITY_HOLDOUT)
    )
    score_col = unique_column_name(docs, "score")
    scored_df = score_quality(docs, model, score=score_col)
    return scored_df.filter(F.col(score_col) >= corpus.MIN_QUALITY).drop(score_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping a single row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are 5% or more benchmark text. Documents with no words are kept."""
    return drop_contaminated(docs, corpus.read(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and update ``n_chars``. Rows without PII are unchanged."""
    spans_col = unique_column_name(docs, "spans")
    annotated_df = find_pii(
        docs, fit_pii_model(generate_synthetic_examples(spark)), spans=spans_col
    )
    n_chars = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    redacted_df = annotated_df.withColumn("text", redact_spans("text", spans_col))
    return redacted_df.withColumn("n_chars", n_chars).drop(spans_col)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents according to the mix plan, numbering copies in the ``copy`` column."""
    return mix_sources(docs, corpus.build_mix_plan(docs, word_count("text")))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``.

    Each stage is stored as Parquet under ``spark.checkpoint.dir`` before the next one reads it.
    """
    docs = corpus.read(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write every stage's result under ``--output``. Rerun to resume after a failure."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "--input", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        "corpus pipeline", args.master
    )
    for result in materialize_stages(spark, STAGES, args.input, args.output):
        status = "found at" if result.reused else "written to"
        print(f"{result.name}: {result.rows} rows {status} {result.path}", flush=True)


if __name__ == "__main__":
    main()
