"""Tests that CSV profiling avoids redundant file scans. All input files are synthetic."""

from __future__ import annotations

from tallyglass.operators.duplicates import count_duplicates
from tallyglass.plans.intake import jobs
from tallyglass.sources import csv_files
from tallyglass.sources.tables import table_path
from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows_equal,
    get_physical_plan,
    settings,
)


def test_unsplittable_file_is_parsed_and_shuffled_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'n,text\n1,"two\nlines"\n1,"two\nlines"\nNA, x\n,\n'
    )
    with settings(spark, LARGE_TABLE_CONF):
        df = csv_files.read_csv_inferred(spark, str(tmp_path))
        assert "FileScan" not in get_physical_plan(
            df
        ) and "Exchange" not in get_physical_plan(df)
    assert df.dtypes == [("n", "bigint"), ("text", "string")]
    assert_rows_equal(
        df, [(1, "two\nlines"), (1, "two\nlines"), (None, "x"), (None, None)]
    )


def test_duplicate_scan_runs_only_on_tables_without_unique_column(
    spark, tmp_path, monkeypatch
):
    csv_contents = {
        "unique": "1,x\n2,x\nNA,x",
        "null_ids": "1,x\nNA,x\n,x",
        "respelled": "1,x\n1.0,x\n2,y",
        "composite": "1,x\n1,y\n2,x",
        "empty": "",
    }
    for name, lines in csv_contents.items():
        (tmp_path / f"{name}.csv").write_text(f"{name},text\n{lines}")
    scanned_tables = []

    def count_duplicates_spy(df, keys):
        if "FileScan" in get_physical_plan(df):
            scanned_tables.append(keys[0])
        return count_duplicates(df, keys)

    monkeypatch.setattr(jobs, "count_duplicates", count_duplicates_spy)
    data_dir = str(tmp_path)
    jobs.run_profiles(
        spark,
        {name: csv_files.csv_path(data_dir, name) for name in csv_contents},
        data_dir,
    )
    assert_rows_equal(
        spark.read.parquet(table_path(data_dir, "repeated_rows")),
        [
            ("unique", 0, 0, True),
            ("null_ids", 1, 1, False),
            ("respelled", 1, 1, False),
            ("composite", 0, 0, True),
            ("empty", 0, 0, True),
        ],
    )
    assert scanned_tables == ["null_ids", "respelled", "composite"]
