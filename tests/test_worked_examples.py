"""Test the analysis queries on small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import numpy as np
import pytest

from tallyglass.catalog import QUERIES
from tallyglass.operators.association import rank_associations
from tallyglass.plans.churn import queries as churn
from tallyglass.plans.games import queries as games
from tallyglass.plans.marketplace.audit import cost_distribution
from tallyglass.plans.reporting import ranked_feature_finding
from tallyglass.plans.sql_statements import has_sql
from tallyglass.plans.venues import queries as venues
from tests.support import (
    assert_rows_equal,
    load_result_types,
    compute_exact_kde,
    write_sources,
)

CENTRE = "центральный"
OUTSKIRTS = "юго-западный"
LOW, HIGH = "низкие", "высокие"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("worked"),
        rest_info=[
            (1, "a", "Bean", "cafe", "1 st", CENTRE, None, 4.0, 1, 10),
            (2, "b", "bean", "cafe", "2 st", CENTRE, None, 4.0, 1, 15),
            (3, "c", "bean ", "cafe", "3 st", CENTRE, None, 4.6, 1, None),
            (4, "d", "tap", "bar", "4 st", OUTSKIRTS, None, 2.0, 1, None),
            (5, "e", "solo", "cafe", "5 st", OUTSKIRTS, None, None, 0, 100),
            (6, "e", "SOLO", "cafe", "5  st", OUTSKIRTS, None, 5.0, 0, 1),
        ],
        rest_price=[
            (1, "a", LOW, "bill: 100-300", 200, None),
            (2, "b", LOW, "cup: 400", None, 400),
            (3, "c", LOW, None, None, None),
            (4, "d", HIGH, "bill: 2000", 2000, None),
            (5, "e", None, "glass: 1200", None, None),
        ],
        new_games=[
            (
                1,
                "Maze",
                "PC",
                "2001.0",
                "Puzzle",
                "1",
                "1.0",
                "0",
                "0",
                "70",
                "tbd",
                None,
            ),
            (2, "MAZE", "PC", "2001", "Puzzle", "1", "4.0", "0", "0", "80", "7.5", "E"),
            (
                3,
                "Race",
                "PC",
                "2001",
                "RACING",
                "1",
                "unknown",
                "0",
                "0",
                "81d",
                None,
                None,
            ),
            (4, "Solo", "DS", None, "Misc", "1", None, "0", "0", None, None, None),
            (5, None, "PC", "2001", "Misc", "1", "99", "0", "0", None, None, None),
        ],
        bank_information=[
            (n // 2, 700 + n, 1, None, 1, 0, 1, 9.0, n % 2) for n in range(1, 9)
        ],
        clients_information=[(n, "x", "y", "z", "М", 30 + n) for n in (0, 1, 2, 3, 3)],
    )


@pytest.fixture
def logged(caplog):
    """Return a function that retrieves the rows logged so far for a given check name."""
    caplog.set_level(logging.INFO, "tallyglass")
    return lambda check_name: [
        record.args[1] for record in caplog.records if record.args[:1] == (check_name,)
    ]


def test_repair_imputes_seats_then_bills_then_prices(spark, folder):
    # Central cafes have a median of 12.5 seats. Median bills are 300 (low price) and 2000 (high).
    assert_rows_equal(
        venues.venues_repair(spark, folder),
        [
            (1, 10, 1, "Высокая", 200, LOW),
            (2, 15, 1, "Высокая", 400, LOW),
            (3, 12, 1, "Очень высокая", 300, LOW),
            (4, 0, 0, "Низкая", 2000, HIGH),
            (5, 100, 2, None, 1200, HIGH),
        ],
    )


def test_top_chains(spark, folder):
    expected = [
        (1, "bean", "cafe", 3, 4.2, 4.0, LOW, 200.0),
        (2, "tap", "bar", 1, 2.0, 2.0, HIGH, 2000.0),
    ]
    assert_rows_equal(venues.venues_top_chains(spark, folder), expected)


def test_rating_mean_and_distribution_by_group(spark, folder):
    means_df = venues.venues_rating_by_group(spark, folder).where(
        "dimension <> 'district'"
    )
    expected_by_price = [
        (LOW, 1, 3, 4.2),
        (HIGH, 2, 1, 2.0),
        ("не указано", 3, 1, None),
    ]
    assert_rows_equal(
        means_df.drop("dimension"),
        [*expected_by_price, ("cafe", 1, 4, 4.2), ("bar", 2, 1, 2.0)],
    )
    distribution_df = venues.rating_spread_by_group(spark, folder).where(
        "dimension = 'price'"
    )
    assert_rows_equal(
        distribution_df.drop("dimension"),
        [(LOW, 1, 4.0, 2), (LOW, 1, 4.6, 1), (HIGH, 2, 2.0, 1)],
    )


def test_scatter_points(spark, folder):
    bills = [("middle_avg_bill", 200.0, 4.0, 1), ("middle_avg_bill", 2000.0, 2.0, 1)]
    distances = [
        ("distance", 0.0, 4.0, 2),
        ("distance", 0.0, 4.6, 1),
        ("distance", 2.0, 2.0, 1),
    ]
    assert_rows_equal(venues.rating_scatter_points(spark, folder), bills + distances)


def test_bill_statistics_before_and_after_imputation(spark, folder):
    assert_rows_equal(
        venues.bill_repair_effect(spark, folder),
        [
            (0, "middle_avg_bill", 3, 1, *[200.0] * 6),
            (0, "corrected_avg_bill", 3, 3, 300.0, 250.0, 300.0, 350.0, 200.0, 400.0),
            (2, "middle_avg_bill", 2, 1, *[2000.0] * 6),
            (
                2,
                "corrected_avg_bill",
                2,
                2,
                1600.0,
                1400.0,
                1600.0,
                1800.0,
                1200.0,
                2000.0,
            ),
        ],
    )


def test_bill_densities_exclude_imputed_bills_and_single_value_groups(spark, folder):
    grid = np.linspace(200, 400, 200)
    curve = enumerate(
        zip(grid.tolist(), compute_exact_kde(np.array([200.0, 400.0]), grid).tolist())
    )
    expected = [(LOW, point, x, y, y * 2 * 200 / 60) for point, (x, y) in curve]
    assert_rows_equal(venues.bill_density_by_price(spark, folder), expected)


def test_games_clean_imputes_before_deduplicating(spark, folder):
    clean_df = games.games_clean(spark, folder)
    assert_rows_equal(
        clean_df.select("row_id", "name", "genre", "eu_sales", "critic_score"),
        [
            (2, "maze", "puzzle", 4.0, 80),
            (3, "race", "racing", 2.5, None),
            (4, "solo", "misc", 0.0, None),
        ],
    )


def test_cost_distribution_bucket_boundaries(table):
    edges = [Decimal(edge) for edge in ("699.99", "1500", "5522", "15000", "100000")]
    # Each cost occurs twice as often as the previous one, so swapped buckets change the counts.
    costs = [cost for edge in edges for cost in (edge, edge + Decimal("0.01"))]
    rows = [(cost,) for i, cost in enumerate(costs) for _ in range(2**i)]
    counts = cost_distribution(table("cost decimal(28,2)", rows)).first()[4:]
    assert counts == (512, 128 + 256 + 512, 32 + 64, 8 + 16, 2 + 4, 1)


def test_venues_prepare_logs_id_uniqueness_and_row_loss(spark, folder, logged):
    venues.venues_prepare(spark, folder)
    uniqueness = {
        row["table_name"]: row["is_unique"] for row in logged("venues_id_uniqueness")
    }
    assert uniqueness == {"rest_info": False, "rest_price": True}
    assert [list(row.values()) for row in logged("venues_row_loss")] == [
        [6, 5, 1, 16.67]
    ]


def test_churn_prepare_logs_duplicate_counts(spark, folder, logged):
    churn.churn_prepare(spark, folder)
    duplicate_report = logged("churn_repeats")
    duplicate_counts = {
        (row["table_name"], row["basis"]): row["surplus_rows"]
        for row in duplicate_report
    }
    assert [duplicate_counts[key] for key in sorted(duplicate_counts)] == [3, 0, 1, 1]


def test_churn_risk_model_logs_auc(spark, folder, logged):
    scored_pdf = churn.churn_risk_model(spark, folder).toPandas()
    churned_risk, retained_risk = (
        scored_pdf.risk[scored_pdf.churn == label].to_numpy() for label in (1, 0)
    )
    expected_auc = (np.sign(churned_risk[:, None] - retained_risk).mean() + 1) / 2
    assert [row["auc"] for row in logged("churn_risk_quality")] == [
        pytest.approx(expected_auc)
    ]


def test_downcast_integer_types_are_preserved_on_write(spark, folder, tmp_path):
    churn.downcast_integers(spark, folder, str(tmp_path))
    account_dtypes, client_dtypes = (
        dict(
            spark.read.parquet(
                str(tmp_path / f"{name}_information_narrow.parquet")
            ).dtypes
        )
        for name in ("bank", "clients")
    )
    assert (account_dtypes["userid"], account_dtypes["score"]) == ("bigint", "smallint")
    assert account_dtypes["churn"] == client_dtypes["age"] == "tinyint"


def test_constant_target_has_no_associated_feature(table):
    df = table(
        "x int, varies int, constant int", [(n % 2, n % 2, 0) for n in range(20)]
    )
    for target, expected_feature in [("varies", "x"), ("constant", None)]:
        assert_rows_equal(
            ranked_feature_finding(rank_associations(df, ["x"], target), 1),
            [(expected_feature, None)],
        )


def test_queries_without_sql_return_expected_column_types(spark, folder):
    query_names = [name for name in QUERIES if not has_sql(name)]
    with ThreadPoolExecutor(8) as pool:
        actual = pool.map(lambda name: QUERIES[name](spark, folder).dtypes, query_names)
    assert {
        name: [dtype for _, dtype in dtypes]
        for name, dtypes in zip(query_names, actual)
    } == {name: load_result_types()[name] for name in query_names}
