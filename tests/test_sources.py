"""Tests for CSV round trips, table storage and the shared scratch directory."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyglass.sources import csv_files
from tallyglass.sources.keyed_table import DELETED, KeyedTable
from tallyglass.sources.scratch import CHECKPOINT_DIR, get_scratch_dir
from tallyglass.sources.tables import read_table, write_table, write_tables
from tests.support import LARGE_TABLE_CONF, assert_rows_equal, settings

CSV_TABLES = [
    "new_games",
    "rest_info",
    "rest_price",
    "bank_information",
    "clients_information",
]


def test_csv_round_trip_preserves_values_and_types(spark, awkward_dir):
    csv_dir = csv_files.export_sources(spark, awkward_dir, CSV_TABLES)
    for name in CSV_TABLES:
        expected_df = read_table(spark, awkward_dir, name)
        actual_df = csv_files.read_source_csv(spark, csv_dir, name)
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows_equal(actual_df, expected_df.collect())


def test_csv_preserves_control_characters_in_first_and_last_columns(
    spark, table, tmp_path
):
    # Synthetic values that CSV parsers often mishandle.
    cells = [
        None,
        "",
        '""',
        "\r",
        "\n",
        "a\r",
        "\0",
        "\N{BYTE ORDER MARK}x",
        "#",
        '\\"',
        ' "a" ',
    ]
    rows = [(cell, number, cell) for number, cell in enumerate(cells)]
    schema = "first string, number int, last string"
    path = str(tmp_path / "cells")
    csv_files.write_csv(table(schema, rows), path)
    assert_rows_equal(csv_files.read_csv(spark, path, schema), rows)


def test_read_source_csv_assigns_row_ids_and_casts_integers(spark, tmp_path):
    header = "price,id,Unused,AvgBill,middle_avg_bill,middle_coffee_cup\n"
    csv_dir = tmp_path / "rest_price.csv"
    csv_dir.mkdir()
    (csv_dir / "1.csv").write_text(header + "low,z,,,80.0,\n")
    (csv_dir / "2.csv").write_text(
        header + 'high,y,,"two\nlines", 1250,80.5\n,x,,,,60\n'
    )
    assert_rows_equal(
        csv_files.read_source_csv(spark, str(tmp_path), "rest_price"),
        [
            (1, "z", "low", None, 80, None),
            (2, "y", "high", "two\nlines", 1250, None),
            (3, "x", None, None, None, 60),
        ],
    )


def test_non_multiline_csv_is_read_in_parallel(spark, tmp_path):
    header = "id,price,avg_bill,middle_avg_bill,middle_coffee_cup,"
    lines = "".join(f"\nv{number},low,,1,2,{number}" for number in range(1, 3001))
    expected = [(number, f"v{number}", "low", None, 1, 2) for number in range(1, 3001)]
    for last_column in ("row_id", "unused"):
        (tmp_path / "rest_price.csv").write_text(header + last_column + lines)
        with settings(spark, {"spark.sql.files.maxPartitionBytes": 9000}):
            df = csv_files.read_source_csv(
                spark, str(tmp_path), "rest_price", multi_line=False
            )
            assert_rows_equal(df, expected)
            assert last_column == "unused" or df.rdd.getNumPartitions() > 5


def test_unsplittable_csv_is_repartitioned_for_type_inference(spark, tmp_path):
    (tmp_path / "numbers.csv").write_text("\n".join(["number", *map(str, range(100))]))
    with settings(spark, LARGE_TABLE_CONF):
        df = csv_files.read_csv_inferred(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() == 3
        assert_rows_equal(df, zip(range(100)))


def test_rejects_csv_missing_schema_column(spark, tmp_path):
    (tmp_path / "clients_information.csv").write_text(
        "userid,LastName,FirstName,City,Age\n1"
    )
    with pytest.raises(ValueError, match="gender"):
        csv_files.read_source_csv(spark, str(tmp_path), "clients_information")


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    csv_dir = tmp_path / "clients_information.csv"
    csv_dir.mkdir()
    (csv_dir / "1.csv").write_text("userid,LastName,FirstName,City,Gender,Age\n1")
    (csv_dir / "2.csv").write_text("userid,FirstName,LastName,City,Gender,Age\n2")
    with pytest.raises(Exception, match="FAILED_READ_FILE|header does not conform"):
        csv_files.read_source_csv(spark, str(tmp_path), "clients_information").collect()


@pytest.mark.parametrize("multi_line", [True, False])
def test_schema_inference_checks_all_values(spark, tmp_path, multi_line):
    lines = [
        "id,unit.price,code,huge,blank",
        "1, 2.5,80,1,",
        "+2,N/A,81d,9223372036854775808,nan",
        ' NULL,1e3,"a, b",3, ',
    ]
    (tmp_path / "unknown.csv").write_bytes("\r\n".join(lines).encode())
    df = csv_files.read_csv_inferred(spark, str(tmp_path), multi_line=multi_line)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
        "string",
    ]
    assert_rows_equal(
        df,
        [
            (1, 2.5, "80", 1.0, None),
            (2, None, "81d", 2.0**63, None),
            (None, 1e3, "a, b", 3.0, None),
        ],
    )


def test_write_table_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    other_df = write_table(spark.range(2), str(tmp_path), "other")
    write_table(spark.range(5), str(tmp_path), "numbers")
    assert write_table(spark.range(3), str(tmp_path), "numbers").count() == 3
    assert other_df.count() == 2
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_concurrent_write_failure_is_propagated(spark, tmp_path):
    builders = {
        "good": lambda: spark.range(1),
        "bad": lambda: spark.range(1).select("absent"),
    }
    with pytest.raises(PySparkException, match="absent"):
        write_tables(spark, str(tmp_path), builders)


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a stub SparkSession whose context has no checkpoint directory set."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_checkpoint_dir_is_required_outside_local_mode():
    assert (
        get_scratch_dir(make_stub_session("yarn", {CHECKPOINT_DIR: "hdfs:///work"}))
        == "hdfs:///work"
    )
    assert Path(get_scratch_dir(make_stub_session("local[4]", {}))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
            get_scratch_dir(make_stub_session(master, {}))


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "keyed"), "key string, value int", ["key"])


@pytest.mark.parametrize("merges_per_snapshot", [2, 10])
def test_keyed_table_applies_upserts_and_deletes(table, keyed, merges_per_snapshot):
    keyed = replace(keyed, merges_per_snapshot=merges_per_snapshot)
    assert keyed.read().isEmpty()
    expected = {}
    for changes in [
        [
            ("a", 1, False),
            ("b", 2, False),
            (None, 3, False),
            ("never there", None, True),
        ],
        [("a", None, False), ("b", None, True)],
        [],
        [("b", 4, False), (None, 5, False)],
        [(None, None, True), ("", 6, False)],
    ]:
        keyed.merge(table(f"key string, value int, {DELETED} boolean", changes))
        expected |= {key: (value, deleted) for key, value, deleted in changes}
        active_rows = [
            (key, value) for key, (value, deleted) in expected.items() if not deleted
        ]
        assert_rows_equal(keyed.read(), active_rows)


def test_versioned_merge_is_idempotent(table, keyed):
    for version, value in [(0, 1), (1, 2), (0, 1), (1, 99)]:
        keyed.merge(table(keyed.schema, [("a", value)]), version)
    assert_rows_equal(keyed.read(), [("a", 2)])


def test_failed_merge_leaves_table_unchanged(table, keyed):
    keyed.replace(table(keyed.schema, [("a", 1)]))
    snapshot_df = keyed.read()
    changes_df = table(keyed.schema, [("a", 2), ("b", 0)]).repartition(2)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        keyed.merge(changes_df.withColumn("value", (4 / F.col("value")).cast("int")))
    assert_rows_equal(keyed.read(), [("a", 1)])
    keyed.merge(changes_df)
    assert_rows_equal(keyed.read(), [("a", 2), ("b", 0)])
    assert_rows_equal(snapshot_df, [("a", 1)])


def test_single_key_lookup_and_compaction_touch_one_partition(spark, table, keyed):
    keyed = replace(keyed, merges_per_snapshot=2, parts=16)
    keyed.replace(spark.range(1600).selectExpr("string(id) as key", "0 as value"))
    files_before = set(keyed.read().inputFiles())
    for value in (1, 2):
        keyed.merge(table(keyed.schema, [("7", value)]))
    result_df = replace(keyed, parts=None).read_keys(table("key string", [("7",)]))
    assert_rows_equal(result_df, [("7", 2)])
    files_after = set(keyed.read().inputFiles())
    assert len(files_before & files_after) == 15 and files_after - files_before == set(
        result_df.inputFiles()
    )
    assert len(files_after) == 16 and keyed.read().count() == 1600
