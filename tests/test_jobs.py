"""End-to-end CLI job tests, including reruns over partial output from an interrupted run."""

from __future__ import annotations

import pandas as pd
import pytest

from tallyglass.catalog import QUERIES
from tallyglass.cli import main
from tallyglass.plans.churn import jobs as churn_jobs
from tallyglass.plans.churn.queries import churn_study_job
from tallyglass.plans.marketplace.refresh import open_mart_table
from tallyglass.plans.sql_statements import has_sql
from tallyglass.plans.venues import jobs as venue_jobs
from tallyglass.plans.venues.queries import venues_study_job
from tallyglass.sources.csv_files import export_sources
from tallyglass.sources.tables import table_path
from tallyglass.streaming.customer_activity import activity_table
from tallyglass.streaming.unpaid_orders import unpaid_table
from tallyglass.streaming.venue_directory import directory_table
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_named_sql_as_pandas,
    write_rows,
)


@pytest.fixture(scope="module")
def csv_dir(spark, awkward_dir):
    table_names = ["new_games", *venue_jobs.SOURCES, *churn_jobs.SOURCES]
    return export_sources(spark, awkward_dir, table_names)


@pytest.fixture
def run_job(spark, awkward_dir, tmp_path):
    """Run a job over partial output, check its tables against any SQL, and return them by name."""

    def run(job, input_dir, partial_table_name):
        partial_file = tmp_path / f"{partial_table_name}.parquet" / "part-00000.parquet"
        partial_file.parent.mkdir()
        # Simulate a truncated Parquet file.
        partial_file.write_bytes(b"PAR1")
        main([*job.split(), "--input", input_dir, "--output", str(tmp_path)])
        outputs = {
            path.stem: spark.read.parquet(str(path)) for path in tmp_path.iterdir()
        }
        for name in filter(has_sql, outputs):
            assert_matches_sql(outputs[name], awkward_dir, name)
        return outputs

    return run


def get_top_entry(values: pd.Series) -> tuple[str, float]:
    label = min(values.dropna().index, key=lambda key: (-round(values[key], 9), key))
    return label, float(values[label])


def get_feature_at(ranking_df, position):
    return ranking_df.where(ranking_df.position == position).first().feature


def test_single_query(run_job, awkward_dir):
    assert list(run_job("query pivot_counts", awkward_dir, "pivot_counts")) == [
        "pivot_counts"
    ]


def test_profile_handles_conflicting_column_names(spark, tmp_path):
    lines = ["Unit.Price,value,n,Column Name", "1.5,a,1,x", "1.5,a,1,x", "NA, A ,3,"]
    (tmp_path / "unknown.csv").write_text("\n".join(lines))
    main(
        ["profile", "--input", str(tmp_path / "unknown.csv"), "--output", str(tmp_path)]
    )

    def read_output(name):
        return spark.read.parquet(table_path(str(tmp_path), name))

    assert_rows_equal(read_output("repeated_rows"), [(1, 1, False)])
    expected_missing = [("column_name", 1, 1, 33.33), ("unit.price", 2, 1, 33.33)]
    assert_rows_equal(read_output("missing_values"), expected_missing)
    assert_rows_equal(
        read_output("spellings"), [("value", 2, 1, 1), ("column_name", 1, 1, 0)]
    )
    medians_df = read_output("numeric_summary").select("column_name", "median")
    assert_rows_equal(medians_df, [("unit.price", 1.5), ("n", 1.0)])
    assert read_output("histograms").count() == 20


def test_marketplace_reports(run_job, awkward_dir):
    assert (
        len(run_job("marketplace-reports", awkward_dir, "customer_feature_mart")) == 5
    )


def test_marketplace_audit(run_job, awkward_dir, capsys):
    outputs = run_job("marketplace-audit", awkward_dir, "audit_unpaid_orders")
    assert set(outputs) == {name for name in QUERIES if name.startswith("audit_")}
    assert "off_scale_scores" in capsys.readouterr().out


def test_games_study(run_job, awkward_dir, csv_dir, caplog):
    outputs = run_job("games-study", csv_dir, "games_clean")
    assert_matches_sql(outputs["games_report"], awkward_dir, "games_study_job")
    assert_matches_sql(outputs["games_period"], awkward_dir, "games_period_slice")
    missing = {
        stage: outputs[f"games_missing_{stage}"].toPandas()
        for stage in ("before", "after")
    }
    assert set(missing["before"].column_name) - set(missing["after"].column_name) == {
        "name",
        "genre",
        "eu_sales",
        "jp_sales",
    }
    assert "percent_lost" in caplog.text


def test_venues_study(run_job, awkward_dir, csv_dir):
    outputs = run_job("venues-study", csv_dir, "venues_prepare")
    report_names = {name for name in QUERIES if name.startswith("venues_")} - {
        "venues_study_job"
    }
    assert set(outputs) >= report_names
    assert [row.is_unique for row in outputs["venues_id_uniqueness"].collect()] == [
        False,
        False,
    ]
    venues = run_named_sql_as_pandas(awkward_dir, "venues_prepare")
    assert_rows_equal(
        outputs["venues_findings"],
        [
            ("venues", None, float(len(venues))),
            ("chain_share", None, (venues.chain.dropna() == 1).mean()),
            ("median_seats", None, venues.seats.median()),
            ("largest_category", *get_top_entry(venues.category.value_counts())),
            ("largest_district", *get_top_entry(venues.district.value_counts())),
            (
                "best_rated_category",
                *get_top_entry(venues.groupby("category").rating.mean()),
            ),
            ("best_rated_price", *get_top_entry(venues.groupby("price").rating.mean())),
            (
                "dearest_district",
                *get_top_entry(venues.groupby("district").middle_avg_bill.median()),
            ),
            (
                "strongest_driver",
                get_feature_at(outputs["venues_rating_drivers"], 1),
                None,
            ),
        ],
    )


def test_repair_study(run_job, awkward_dir, csv_dir, caplog):
    outputs = run_job("repair-study", csv_dir, "repaired_venues")
    assert len(outputs) == 7
    assert_matches_sql(outputs["repair_ledger"], awkward_dir, "repair_study_job")
    repaired_df = outputs["repaired_venues"]
    assert_matches_sql(
        repaired_df.select(repaired_df.columns[:6]), awkward_dir, "venues_repair"
    )
    assert {"original_seats", "original_price", "avg_bill", "parsed_bill"} < set(
        repaired_df.columns
    )
    assert "before_repair" in caplog.text


def test_profile_multiple_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("value,n\nx,2006\nx,2006.0\nX,-0.0\nNA,0")
    (tmp_path / "b.csv").write_text("only.header")
    path_args = ["--input", str(tmp_path), "--output", str(tmp_path)]
    main(["profile-tables", "a", "b", "--no-line-breaks", *path_args])

    def read_output(name):
        return spark.read.parquet(table_path(str(tmp_path), name))

    assert_rows_equal(
        read_output("column_profile").drop("std", "min_value", "q1", "q3", "max_value"),
        [
            ("a", "value", "text", 4, 1, 2, "x", 2, None, None),
            ("a", "n", "float", 4, 0, 2, None, 2, 1003.0, 1003.0),
            ("b", "only.header", "text", 0, 0, 0, None, 0, None, None),
        ],
    )
    frequencies_df = read_output("text_values").select("value", "n", "percent")
    assert_rows_equal(frequencies_df, [("x", 2, 50.0), ("X", 1, 25.0), (None, 1, 25.0)])
    assert_rows_equal(
        read_output("repeated_rows"), [("a", 1, 1, False), ("b", 0, 0, True)]
    )
    assert read_output("typed_a").dtypes == [("value", "string"), ("n", "double")]


def test_churn_study(run_job, awkward_dir, csv_dir):
    outputs = run_job("churn-study", csv_dir, "churn_histograms")
    assert set(outputs) >= {"churn_prepare", "churn_repeats", *churn_jobs.REPORTS}
    customers = run_named_sql_as_pandas(awkward_dir, "churn_prepare")
    age_stats = customers.groupby("churn").age.agg(["mean", "median"])
    products = customers.products.astype("Int64").astype("string")
    assert_rows_equal(
        outputs["churn_findings"],
        [
            ("customers", None, float(len(customers))),
            ("churn_rate", None, customers.churn.mean()),
            ("balance_share", None, customers.balance.notna().mean()),
            *((f"{stat}_age_stayed", None, age_stats[stat][0]) for stat in age_stats),
            *((f"{stat}_age_left", None, age_stats[stat][1]) for stat in age_stats),
            ("riskiest_city", *get_top_entry(customers.groupby("city").churn.mean())),
            (
                "riskiest_products",
                *get_top_entry(customers.groupby(products).churn.mean()),
            ),
            *(
                (f"driver_{k}", get_feature_at(outputs["churn_drivers"], k), None)
                for k in (1, 2, 3)
            ),
        ],
    )


def test_churn_risk(run_job, awkward_dir, csv_dir):
    outputs = run_job("churn-risk", csv_dir, "churn_risk")
    customers = run_named_sql_as_pandas(awkward_dir, "churn_prepare")
    assert outputs["churn_risk"].count() == len(customers)
    assert (
        outputs["churn_risk_quality"].first().labelled
        == customers.churn.isin([0, 1]).sum()
    )


@pytest.mark.parametrize(
    ("study", "row_count", "findings"),
    [(venues_study_job, "venues", 9), (churn_study_job, "customers", 12)],
)
def test_study_returns_null_findings_for_empty_input(
    spark, empty_dir, study, row_count, findings
):
    actual = {
        row.finding: (row.label, row.value) for row in study(spark, empty_dir).collect()
    }
    assert len(actual) == findings
    assert actual.pop(row_count) == (None, 0.0)
    assert set(actual.values()) == {(None, None)}


def test_initial_refresh_builds_full_mart(spark, awkward_dir, empty_dir, tmp_path):
    empty_orders_path = table_path(empty_dir, "shop_orders")
    output = str(tmp_path)
    main(
        [
            "mart-refresh",
            "--input",
            awkward_dir,
            "--output",
            output,
            "--arrived",
            empty_orders_path,
        ]
    )
    assert_matches_sql(
        open_mart_table(spark, output).read(), awkward_dir, "customer_feature_mart"
    )
    regions_df = spark.read.parquet(table_path(output, "region_summary"))
    assert_matches_sql(regions_df, awkward_dir, "region_summary")


@pytest.mark.parametrize(
    ("job", "open_table", "result"),
    [
        ("customer-activity", activity_table, "stream_customer_activity"),
        ("unpaid-orders", unpaid_table, "stream_unpaid_orders"),
        ("venue-directory", directory_table, "stream_venues_dedup"),
    ],
)
def test_stream_processes_one_file_per_batch(
    spark, awkward_dir, tmp_path, job, open_table, result
):
    for name in ("shop_users", "shop_orders", "order_payments", "rest_info"):
        for part in range(2):
            rows = EDGE_CASE_TABLES[name][part::2]
            write_rows(tmp_path / f"{name}.parquet" / f"{part}.parquet", name, rows)
    output = str(tmp_path / "table")
    main([job, "--input", str(tmp_path), "--output", output, "--files-per-batch", "1"])
    table = open_table(spark, output)
    assert table.next_version() == 2
    assert_matches_sql(table.read(), awkward_dir, result)
