"""Scalability tests for query plans and partitioning, with a third of the rows on one hot key."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallyglass.operators import association, duplicates, joins, ranking, skew
from tallyglass.operators.histograms import histogram
from tallyglass.operators.imputation import impute_group_mean
from tallyglass.operators.quantiles import FrequencyTable, exact_quantiles
from tallyglass.operators.staging import is_estimated_small, materialize
from tallyglass.plans.marketplace import queries as marketplace
from tallyglass.plans.marketplace import reports
from tallyglass.plans.venues import queries as venues
from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows_equal,
    get_physical_plan,
    settings,
)

NUM_ROWS = 60_000


@pytest.fixture
def large(spark):
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": 24}):
        yield


@pytest.fixture
def skewed(spark):
    """Key 0 holds a third of the rows, the null key about 5%, and all other keys one row each."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 13 > 0, F.col("id"))
    return spark.range(0, NUM_ROWS, numPartitions=24).withColumn("key", key)


def get_max_partition_share(df):
    sizes = (
        df.withColumn("task", F.spark_partition_id()).groupBy("task").count().toPandas()
    )
    return sizes["count"].max() / sizes["count"].sum()


def test_detects_only_hot_keys(skewed, large):
    hot_hashes_df = (
        skewed.where("key = 0 or key is null").select(F.hash("key")).distinct()
    )
    assert_rows_equal(
        zip(skew.detect_hot_keys(skewed, ["key"])), hot_hashes_df.collect()
    )
    assert skew.detect_hot_keys(skewed, ["id"]) == []
    detected = skew.detect_hot_keys_from_counts(
        skewed.groupBy("key").count(), ["key"], "count"
    )
    assert_rows_equal(zip(detected), hot_hashes_df.collect())


def test_non_broadcast_lookup_distributes_hot_keys(spark, skewed, large):
    lookup_df = spark.range(NUM_ROWS).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    assert get_max_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    joined_df = joins.attach(skewed, lookup_df, ["key"])
    assert get_max_partition_share(joined_df) < 0.12
    assert joined_df.where("name <=> hex(key)").count() == NUM_ROWS


def test_content_salted_lookup_splits_single_partition_and_keeps_pushdown(
    spark, skewed, large
):
    df = materialize(skewed.coalesce(1))
    lookup_df = spark.range(NUM_ROWS).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    joined_df = joins.lookup_join(
        df, lookup_df, ["key"], hot=skew.detect_hot_keys(df, ["key"]), spread_by=["id"]
    )
    assert get_max_partition_share(joined_df) < 0.15
    assert joined_df.where("name <=> hex(key)").count() == joined_df.count() == NUM_ROWS
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "GreaterThanOrEqual(id,840)" in get_physical_plan(
            joined_df.where("id >= 840")
        )


def test_join_with_skew_on_both_sides_returns_each_match_once(skewed, large):
    left = skewed.where("id % 100 = 0")
    right = skewed.where("id % 101 = 0").toDF("other", "key")
    joined_df = joins.join_many_to_many(left, right, ["key"])
    assert get_max_partition_share(joined_df) < 0.12
    assert_rows_equal(joined_df, left.join(right, "key").collect())


@pytest.mark.parametrize(
    ("is_heavy", "content"),
    [("id < 600", "id"), ("id % 250 = 0", "id"), ("id % 250 = 0", "0")],
    ids=["in one partition", "a small share", "identical rows"],
)
def test_high_fanout_join_key_is_distributed_across_partitions(
    spark, is_heavy, content
):
    left = spark.range(0, NUM_ROWS, numPartitions=16).selectExpr(
        f"if({is_heavy}, -1, id)", content
    )
    left, right = left.toDF("key", "a"), left.toDF("key", "b")
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        joined_df = joins.join_many_to_many(left, right, ["key"])
        assert get_max_partition_share(joined_df) < 0.15
        checksum = F.count("*"), F.sum(F.hash("key", "a", "b"))
        assert (
            joined_df.agg(*checksum).first()
            == left.join(right, "key").agg(*checksum).first()
        )


def test_many_to_many_join_preserves_duplicates_and_predicate_pushdown(spark, skewed):
    left = materialize(skewed.selectExpr("key", "if(key = 0, 850, id % 900) as score"))
    joined_df = joins.join_many_to_many(left, spark.range(2).toDF("key"), ["key"])
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        scans = re.findall(
            "FileScan.*", get_physical_plan(joined_df.where("score >= 840"))
        )
    assert len(scans) == 2 and all(
        "GreaterThanOrEqual(score,840)" in scan for scan in scans
    )
    assert_rows_equal(
        joined_df.groupBy("key", "score").count(), [(0, 850, NUM_ROWS // 3), (1, 1, 1)]
    )


def test_skewed_joins_handle_mismatched_key_types(spark, skewed, either_size):
    lookup_df = spark.range(-5, 5).selectExpr("int(id) as key", "hex(id) as name")
    shifted_df = skewed.withColumn("key", F.col("key") - 1)
    expected_count = shifted_df.join(lookup_df, "key").count()
    assert skew.detect_hot_keys(shifted_df, ["key"], lookup_df)
    assert (
        joins.join_many_to_many(shifted_df, lookup_df, ["key"]).count()
        == expected_count
    )
    assert (
        joins.attach(shifted_df, lookup_df, ["key"], "inner").count() == expected_count
    )


def test_continuous_column_avoids_full_shuffle(spark, skewed, large):
    freq_table = FrequencyTable.of(skewed, F.col("id") / 7, continuous=True)
    assert "Exchange" not in get_physical_plan(
        freq_table.rows
    ) and "Range" in get_physical_plan(freq_table.rows)
    summary_df = freq_table.summarize({"q1": 0.25}, n=FrequencyTable.count())
    assert_rows_equal(summary_df, [(NUM_ROWS, (NUM_ROWS - 1) / 4 / 7)])


def test_chi_square_aggregates_before_expanding_pairs(skewed, monkeypatch):
    input_counts = []
    stack_pairs = association.stack_pairs

    def spy_stack_pairs(df, *args):
        input_counts.append(df.count())
        return stack_pairs(df, *args)

    monkeypatch.setattr(association, "stack_pairs", spy_stack_pairs)
    association.chi_square(
        skewed.withColumn("odd", F.col("id") % 2), [("id", "odd")], ["id"]
    )
    assert input_counts == [20]


def test_venues_repair_job_count_is_bounded(spark, sample_dir):
    context = spark.sparkContext
    context.setJobGroup("repair", "venues_repair")
    try:
        venues.venues_repair(spark, sample_dir).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("repair")) <= 17


def test_list_duplicates_distributes_hot_group_across_partitions(skewed, large):
    assert get_max_partition_share(duplicates.list_duplicates(skewed, ["key"])) < 0.25


def test_aqe_splits_skewed_lookup_join_on_aggregate(spark, skewed, large):
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    with settings(spark, thresholds):
        joined_df = joins.lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == NUM_ROWS
        assert "skew=true" in get_physical_plan(joined_df)


def test_deduplication_reduces_each_group_before_shuffle(skewed):
    plan = get_physical_plan(duplicates.keep_first(skewed, ["key"], "id"))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*, 1, Partial", plan
    )


def test_row_numbering_distributes_hot_group_across_partitions(skewed, large):
    ranked_df = ranking.with_row_number(skewed, ["id"], ["key"])
    assert get_max_partition_share(ranked_df) < 0.2
    assert ranked_df.where("key = 0 and position = id / 3 + 1").count() == NUM_ROWS // 3


def test_results_are_deterministic_after_shuffle_output_loss(spark, skewed, large):
    ranked_df = ranking.with_row_number(
        duplicates.list_duplicates(skewed, ["key"]), ["id"], ["key"]
    )
    expected_rows = ranked_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(ranked_df, expected_rows)


def test_large_groups_avoid_in_memory_percentile(skewed, large):
    median_df = exact_quantiles(skewed, "id", {"median": 0.5})
    assert "percentile(" not in get_physical_plan(median_df)
    assert_rows_equal(median_df, [((NUM_ROWS - 1) / 2,)])


def test_size_estimation_handles_long_operator_chain(spark):
    df = spark.range(100).withColumn("g", F.col("id") % 3)
    for _ in range(14):
        df = impute_group_mean(df, ["id"], ["g"])
    assert not is_estimated_small(df)
    assert df.count() == 100


def test_histogram_bins_rows_before_shuffle(spark, skewed):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(
            histogram(skewed.withColumn("g", F.col("id") % 2), "id", 10, ["g"])
        )
    map_side_plan = plan[plan.index("partial_count") : plan.index("Range (0")]
    assert "Exchange" not in map_side_plan


def test_mart_preaggregates_order_counts_before_shuffling_by_account(
    spark, sample_dir, large
):
    plan = get_physical_plan(marketplace.region_summary(spark, sample_dir))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(buyer_id.*\n(.*)", plan)
    order_inputs = [
        line for line in shuffle_inputs if "region" not in line and "Filter" not in line
    ]
    assert len(order_inputs) == 2
    assert all("partial_count" in line for line in order_inputs)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        payments_df = marketplace.order_payment_lookup(spark, sample_dir, ["a", "b"])
        assert "PushedFilters: [In(order_id, [a,b])]" in get_physical_plan(payments_df)
        segments_plan = get_physical_plan(
            marketplace.order_count_segments(spark, sample_dir)
        )
        assert (
            "In(order_status" in segments_plan and "order_reviews" not in segments_plan
        )
        cohorts_df = reports.first_order_cohorts(
            marketplace.customer_feature_mart(spark, sample_dir)
        )
        assert "GreaterThanOrEqual(first_order_ts" in get_physical_plan(cohorts_df)
        flags_plan = get_physical_plan(venues.validate_flag(spark, sample_dir))
        assert "district" not in flags_plan and "rest_price" not in flags_plan
