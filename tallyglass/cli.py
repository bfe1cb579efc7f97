"""Run a job or a single query from an input folder to an output folder."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyglass.catalog import QUERIES
from tallyglass.plans.churn import jobs as churn
from tallyglass.plans.games import jobs as games
from tallyglass.plans.intake import jobs as intake
from tallyglass.plans.marketplace import jobs as marketplace
from tallyglass.plans.marketplace.refresh import open_mart_table
from tallyglass.plans.marketplace.tables import Marketplace
from tallyglass.plans.venues import jobs as venues
from tallyglass.session import build_session
from tallyglass.sources.csv_files import csv_path
from tallyglass.sources.tables import read_table, write_table
from tallyglass.streaming import (
    customer_activity,
    order_status,
    unpaid_orders,
    venue_directory,
)
from tallyglass.streaming.runner import read_stream

TABLE_JOBS = {
    "marketplace-reports": marketplace.run_reports,
    "marketplace-audit": marketplace.run_audit,
}
CSV_JOBS = {
    "profile": intake.run_profile,
    "games-study": games.run_study,
    "venues-study": venues.run_study,
    "repair-study": venues.run_repair_study,
    "churn-study": churn.run_study,
    "churn-risk": churn.run_risk,
}
STREAMS = {
    "customer-activity": customer_activity,
    "order-status": order_status,
    "unpaid-orders": unpaid_orders,
    "venue-directory": venue_directory,
}

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and print its summary."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyglass").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"tallyglass {args.job}", args.master
    )
    if args.job in STREAMS:
        _start_stream(spark, args).awaitTermination()
    else:
        _run_batch(spark, args).show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.job == "query":
        return write_table(
            QUERIES[args.name](spark, args.input), args.output, args.name
        )
    if args.job == "mart-refresh":
        return marketplace.run_refresh(spark, args.input, args.output, args.arrived)
    if args.job == "profile-tables":
        paths = {name: csv_path(args.input, name) for name in args.names}
        return intake.run_profiles(
            spark, paths, args.output, multi_line=args.multi_line
        )
    if args.job in CSV_JOBS:
        return CSV_JOBS[args.job](
            spark, args.input, args.output, multi_line=args.multi_line
        )
    return TABLE_JOBS[args.job](spark, args.input, args.output)


def _start_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    def read_input_stream(name: str, schema: str | None = None) -> DataFrame:
        return read_stream(spark, args.input, name, args.files_per_batch, schema)

    if args.job == "customer-activity":
        table = customer_activity.activity_table(spark, args.output)
        users = read_table(spark, args.input, "shop_users")
        return customer_activity.start(
            read_input_stream("shop_orders"), users, table, args.interval
        )
    if args.job == "order-status":
        order_versions = read_input_stream(order_status.FEED, order_status.FEED_SCHEMA)
        source_tables = Marketplace.from_folder(spark, args.input)
        mart = open_mart_table(spark, args.output)
        return order_status.start(order_versions, source_tables, mart, args.interval)
    if args.job == "unpaid-orders":
        table = unpaid_orders.unpaid_table(spark, args.output)
        orders = read_input_stream("shop_orders")
        payments = read_input_stream("order_payments")
        return unpaid_orders.start(orders, payments, table, args.interval)
    table = venue_directory.directory_table(spark, args.output)
    return venue_directory.start(read_input_stream("rest_info"), table, args.interval)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyglass", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_job(name: str, summary: str) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(name, help=summary, description=summary)
        job_parser.add_argument(
            "--input", required=True, help="where the source tables or files are"
        )
        job_parser.add_argument(
            "--output", required=True, help="folder for the results"
        )
        job_parser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        return job_parser

    def add_csv_job(name: str, summary: str) -> argparse.ArgumentParser:
        job_parser = add_job(name, summary)
        job_parser.add_argument(
            "--no-line-breaks",
            dest="multi_line",
            action="store_false",
            help="no cell holds a line break, so many tasks can read each file",
        )
        return job_parser

    for name, func in TABLE_JOBS.items():
        add_job(name, _get_doc_summary(func))
    for name, func in CSV_JOBS.items():
        add_csv_job(name, _get_doc_summary(func))
    profiles_parser = add_csv_job(
        "profile-tables", _get_doc_summary(intake.run_profiles)
    )
    profiles_parser.add_argument(
        "names", nargs="+", metavar="NAME", help="read NAME.csv from the input"
    )
    refresh_parser = add_job("mart-refresh", _get_doc_summary(marketplace.run_refresh))
    refresh_parser.add_argument(
        "--arrived", required=True, help="Parquet path of the new orders"
    )
    for name, module in STREAMS.items():
        job_parser = add_job(name, _get_doc_summary(module))
        job_parser.add_argument(
            "--interval", help="keep running, e.g. '1 minute'; default: catch up, end"
        )
        job_parser.add_argument(
            "--files-per-batch", type=int, help="most files in one micro-batch"
        )
    query_parser = add_job(
        "query", "Store the result of one query on the Parquet source tables."
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:28} {_get_doc_summary(func)}" for name, func in QUERIES.items()
    )
    return parser


def _get_doc_summary(obj: object) -> str:
    return obj.__doc__.splitlines()[0]
