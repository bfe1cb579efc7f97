"""Tests for estimation and sampling queries against exact results and error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tallyglass.operators.staging import stage
from tallyglass.plans.churn import queries as churn
from tallyglass.plans.churn import risk
from tallyglass.plans.intake import queries as intake
from tallyglass.plans.marketplace import queries as marketplace
from tallyglass.plans.sql_statements import load_sql
from tallyglass.plans.venues import queries as venues
from tests.support import (
    assert_rows_equal,
    run_sql,
    run_named_sql_as_pandas,
    compute_exact_kde,
)


def test_approx_cost_quantiles_are_within_rank_error(spark, data_dir):
    _, region_rows = run_sql(
        data_dir,
        f"""SELECT region, list(cost::DOUBLE) FROM ({load_sql("audit_order_costs")})
        JOIN shop_orders USING (order_id) JOIN shop_users USING (buyer_id)
        WHERE region IS NOT NULL AND cost IS NOT NULL GROUP BY region""",
    )
    costs = dict(region_rows)
    rows = marketplace.approx_cost_quantiles(spark, data_dir).collect()
    expected_keys = [
        (region, p, len(costs[region])) for region in costs for p in (25, 50, 75, 99)
    ]
    assert_rows_equal([row[:3] for row in rows], expected_keys)
    for region, percentile, n, estimate in rows:
        rank_bounds = np.clip(
            percentile / 100 + np.array([-1, 1]) * (0.001 + 2 / n), 0, 1
        )
        low, high = np.quantile(costs[region], rank_bounds)
        assert low <= estimate <= high


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows = intake.approx_column_cardinality(spark, data_dir).collect()
    assert len(rows) == 6
    for table, column, non_null, estimate in rows:
        count_sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        _, [(expected_non_null, expected_distinct)] = run_sql(data_dir, count_sql)
        assert non_null == expected_non_null
        assert abs(estimate - expected_distinct) <= 0.02 * expected_distinct


def test_sampled_listings_match_source_rows(spark, data_dir):
    sample_df = venues.sample_rows(spark, data_dir)
    rows = sample_df.collect()
    _, listings = run_sql(
        data_dir, f"SELECT {', '.join(sample_df.columns)} FROM rest_info"
    )
    sampled_ids = {row.row_id for row in rows}
    assert len(sampled_ids) == min(30, len(listings))
    assert_rows_equal(
        rows, [listing for listing in listings if listing[0] in sampled_ids]
    )


def test_churn_density_curves_approximate_exact_kde(spark, data_dir):
    values_pdf = run_named_sql_as_pandas(data_dir, "continuous_feature_values").dropna()
    groups = {
        key: x
        for key, x in values_pdf.groupby(["series", "churn"]).x
        if x.nunique() > 1
    }
    curves_pdf = churn.churn_density_curves(spark, data_dir).toPandas()
    assert len(curves_pdf) == 1000 * len(groups)
    for key, curve in curves_pdf.sort_values("point").groupby(["feature", "churn"]):
        x = groups[key].to_numpy()
        grid = np.linspace(x.min() - np.ptp(x) / 2, x.max() + np.ptp(x) / 2, 1000)
        expected = compute_exact_kde(x, grid)
        assert curve.x.to_numpy() == pytest.approx(grid)
        assert np.abs(curve.density - expected).max() <= 0.002 * expected.max()


def compute_pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive_scores = scores[labels == 1].to_numpy()
    negative_scores = scores[labels == 0].to_numpy()
    return float((np.sign(positive_scores[:, None] - negative_scores) + 1).mean() / 2)


def test_held_out_risk_beats_age_baseline_and_mean_matches_churn_rate(
    spark, sample_dir
):
    customers_pdf = run_named_sql_as_pandas(sample_dir, "churn_prepare")
    scored_pdf = churn.churn_risk_model(spark, sample_dir).toPandas()
    assert sorted(scored_pdf.userid) == sorted(customers_pdf.userid)
    assert scored_pdf.risk.between(0, 1).all()
    auc = compute_pairwise_auc(scored_pdf.churn, scored_pdf.risk)
    assert (
        auc
        > compute_pairwise_auc(customers_pdf.churn, customers_pdf.age.fillna(-1)) + 0.05
    )
    metrics = churn.churn_risk_quality(spark, sample_dir).first()
    assert metrics.auc == pytest.approx(auc, abs=1e-4)
    assert metrics.mean_risk == pytest.approx(customers_pdf.churn.mean(), abs=0.01)


def test_auc_counts_ties_as_half(table, either_size):
    rows = [(0, 0.1), (0, 0.4), (1, 0.4), (0, 0.8), (1, 0.9), (None, 0.0), (2, 1.0)]
    assert_rows_equal(
        risk.evaluate_risk_scores(table("churn long, risk double", rows)),
        [(5, 0.4, 0.52, 0.75)],
    )


def test_out_of_sample_scoring_has_no_label_leakage(spark, awkward_dir):
    customers_df = churn.churn_prepare(spark, awkward_dir)
    is_hot_key = F.col("userid") == 0

    def score_with_hot_key_label(label):
        relabelled = F.when(is_hot_key, label).otherwise(F.col("churn"))
        scored_df = risk.score_out_of_sample(
            customers_df.withColumn("churn", relabelled), folds=2
        )
        assert scored_df.where("risk between 0 and 1").count() == customers_df.count()
        return dict(scored_df.groupBy(is_hot_key).avg("risk").collect())

    risk_if_retained = score_with_hot_key_label(0)
    risk_if_churned = score_with_hot_key_label(1)
    assert risk_if_churned[True] == pytest.approx(risk_if_retained[True])
    assert risk_if_churned[False] > risk_if_retained[False]


@pytest.mark.parametrize(("outcome", "expected"), [(None, 0.5), (0, 0.0), (1, 1.0)])
def test_risk_is_constant_with_fewer_than_two_classes(
    spark, awkward_dir, outcome, expected
):
    customers_df = churn.churn_prepare(spark, awkward_dir)
    scored_df = risk.score_out_of_sample(
        customers_df.withColumn("churn", F.lit(outcome).cast("long")), 2
    )
    assert_rows_equal(scored_df.select("risk").distinct(), [(expected,)])


def test_staging_does_not_break_spark_ml_models(spark):
    staged_df = stage(spark.range(20).withColumn("label", F.col("id") % 2)).rows
    train_df = VectorAssembler(inputCols=["id"], outputCol="features").transform(
        staged_df
    )
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 20
    )


def test_risk_model_returns_no_rows_for_empty_input(spark, empty_dir):
    assert churn.churn_risk_model(spark, empty_dir).isEmpty()
