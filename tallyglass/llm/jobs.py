"""Run one corpus operator on an input table and write the result: ``python -m tallyglass.llm``.

While ``queries`` report scores and digests, these jobs write the processed data. Jobs that filter
or rewrite a table keep its name, so one job's output can be the next job's input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.functions.columns import unique_column_name
from tallyglass.llm import chat, corpus, mixing, pii, quality, toxicity, url_filter
from tallyglass.llm.decontamination import drop_contaminated
from tallyglass.llm.link_graph import propagate_trust
from tallyglass.llm.minhash import MinHash
from tallyglass.llm.near_duplicates import drop_near_duplicates
from tallyglass.llm.neighbours import fit_multi_index, nearest_neighbours
from tallyglass.llm.pii_examples import generate_synthetic_examples
from tallyglass.llm.token_counts import TokenCounter, count_tokens
from tallyglass.session import build_session
from tallyglass.sources.tables import table_path

Job = Callable[[DataFrame, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line. Existing tables are never overwritten."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"tallyglass {args.job}", args.master
    )
    df = corpus.read(spark, args.input, args.reads)
    path = table_path(args.output, args.writes)
    args.run(df, args).write.parquet(path)
    print(
        f"{df.count()} rows read, {spark.read.parquet(path).count()} written to {path}"
    )


def keep_good(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep documents whose quality classifier score meets the threshold."""
    model = quality.fit_quality_model(
        documents, documents.sparkSession.read.parquet(args.labels)
    )
    score_col = unique_column_name(documents, "score")
    scored = quality.score_quality(documents, model, score=score_col)
    return scored.filter(F.col(score_col) >= args.threshold).drop(score_col)


def drop_toxic(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop toxic documents, including those with obfuscated words."""
    model = toxicity.fit_toxicity_model(
        documents, documents.sparkSession.read.parquet(args.labels)
    )
    score_col = unique_column_name(documents, "score")
    scored = toxicity.score_toxicity(documents, model, score=score_col)
    return scored.filter(F.col(score_col) < args.threshold).drop(score_col)


def deduplicate(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(documents, MinHash(shingle_words=args.shingle_words))


def decontaminate(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop documents that overlap with a benchmark."""
    benchmark = documents.sparkSession.read.parquet(args.benchmark)
    return drop_contaminated(documents, benchmark, item_texts=args.columns)


def redact(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace PII in each text with placeholder tags."""
    spark = documents.sparkSession
    spans_col = unique_column_name(documents, "spans")
    examples = (
        spark.read.parquet(args.examples)
        if args.examples
        else generate_synthetic_examples(spark)
    )
    annotated = pii.find_pii(documents, pii.fit_pii_model(examples), spans=spans_col)
    return annotated.withColumn("text", pii.redact_spans("text", spans_col)).drop(
        spans_col
    )


def mix(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Upsample or downsample each source to match its target weight."""
    size = args.size_column or mixing.word_count("text")
    weights = mixing.named_weights(dict(args.weight), default=1.0)
    plan = mixing.plan_mix(
        documents, size, weights, budget_ratio=args.budget, max_rate=args.epochs
    )
    return mixing.mix_sources(documents, plan)


def add_token_counts(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each document's exact token count as n_tokens."""
    return count_tokens(documents, TokenCounter.from_file(args.tokenizer))


def keep_allowed_pages(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Filter pages by URL rules and link-based host trust."""
    rules = [
        url_filter.Rule.parse(action, pattern)
        for action, patterns in (("allow", args.allow), ("block", args.block))
        for pattern in patterns
    ]
    seeds = url_filter.seed_hosts(pages, rules)
    if args.seeds:
        seeds = seeds.union(
            pages.sparkSession.read.parquet(args.seeds).select(seeds.columns)
        )
    host_trust = propagate_trust(url_filter.host_links(pages), seeds)
    return (
        url_filter.classify_urls(pages, rules, host_trust)
        .filter("verdict = 'allow'")
        .drop("verdict")
    )


def format_chats(events: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Convert a chat event log to training texts with a loss mask."""
    return chat.render_parts(chat.replay_events(events), args.trained_role)


def search(embeddings: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find the nearest neighbours of each query embedding."""
    index = fit_multi_index(embeddings, neighbours=args.count)
    queries = embeddings.sparkSession.read.parquet(args.queries)
    return nearest_neighbours(queries, embeddings, index, args.count)


def _parse_source_weight(option: str) -> tuple[str, float]:
    source, weight = option.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyglass.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_job(
        name: str, run: Job, input_table: str = "documents", output_table: str = ""
    ) -> Callable:
        output_table = output_table or input_table
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run, reads=input_table, writes=output_table)
        subparser.add_argument(
            "--input", required=True, help=f"folder that holds {input_table}.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help=f"folder for a new {output_table}.parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        return subparser.add_argument

    add_option = add_job("quality", keep_good)
    add_option("--labels", required=True, help="Parquet path of doc_id and quality")
    add_option(
        "--threshold",
        type=float,
        default=corpus.MIN_QUALITY,
        help="lowest score that stays",
    )

    add_option = add_job("toxicity", drop_toxic)
    add_option("--labels", required=True, help="Parquet path of doc_id and toxic")
    add_option(
        "--threshold",
        type=float,
        default=corpus.MIN_TOXICITY,
        help="lowest score that goes",
    )

    add_option = add_job("deduplicate", deduplicate)
    add_option(
        "--shingle-words",
        type=int,
        default=MinHash.shingle_words,
        help="words per shingle",
    )

    add_option = add_job("decontaminate", decontaminate)
    add_option(
        "--benchmark",
        required=True,
        help="Parquet path of item_id and the items' texts",
    )
    add_option(
        "--columns",
        nargs="+",
        default=["text"],
        help="text columns, e.g. question answer",
    )

    add_option = add_job("redact", redact)
    add_option(
        "--examples",
        help="Parquet path of annotated texts; default: built-in templates",
    )

    add_option = add_job("count-tokens", add_token_counts)
    add_option("--tokenizer", required=True, help="SentencePiece model file")

    add_option = add_job("mix", mix)
    add_option(
        "--weight",
        type=_parse_source_weight,
        nargs="+",
        default=[],
        help="e.g. books=5; others: 1",
    )
    add_option("--size-column", help="e.g. n_tokens; default: count words")
    add_option(
        "--budget",
        type=float,
        default=1.0,
        help="size of the mix, in sizes of the corpus",
    )
    add_option(
        "--epochs", type=float, default=4.0, help="most times that a source is read"
    )

    add_option = add_job("filter-urls", keep_allowed_pages, "pages")
    add_option(
        "--allow",
        nargs="+",
        default=[],
        help="hosts with optional paths, e.g. example.org/en/",
    )
    add_option(
        "--block",
        nargs="+",
        default=[],
        help="likewise; the longest fitting rule decides",
    )
    add_option(
        "--seeds", help="Parquet path of host and trusted, for host lists of any length"
    )

    add_option = add_job("format-chats", format_chats, "chat_events", "chats")
    add_option(
        "--trained-role", default="assistant", help="whose texts the loss mask covers"
    )

    add_option = add_job("search", search, "embeddings", "neighbours")
    add_option("--queries", required=True, help="Parquet path of vec_id and embedding")
    add_option("--count", type=int, default=5, help="neighbours per query")
    return parser
