"""Reshape to long format so that one aggregation covers many columns or groupings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyglass.functions.columns import ColumnOrName, alias_columns, as_column
from tallyglass.functions.grids import grid_indexes

ColumnSelection = Sequence[str] | Mapping[str, ColumnOrName]


def stack(
    rows: DataFrame,
    columns: ColumnSelection,
    names_to: str,
    values_to: str = "value",
    *,
    cast: str = "double",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into name/value rows, retaining the ``keep`` columns.

    ``columns`` lists column names, or maps names to expressions.
    """
    column_map = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    value_cols = [
        as_column(column).cast(cast).alias(name) for name, column in column_map.items()
    ]
    return rows.unpivot(list(keep), value_cols, names_to, values_to)


def stack_labels(
    rows: DataFrame,
    columns: ColumnSelection,
    names_to: str,
    values_to: str = "value",
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot grouping columns with ``stack``, casting values to strings and dropping nulls."""
    labels_df = stack(rows, columns, names_to, values_to, cast="string", keep=keep)
    return labels_df.where(F.isnotnull(values_to))


def stack_pairs(
    rows: DataFrame,
    columns: Mapping[str, Column],
    pairs: Sequence[tuple[str, str]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per input row and column pair, with index ``pair`` and values ``a``, ``b``.

    The columns must share a type. Each is evaluated once, even if it appears in several pairs.
    """
    names = sorted(columns)
    values_df = rows.select(
        F.array(*(columns[name] for name in names)).alias("values"), *keep
    )

    def get_pair_value(side: int) -> Column:
        indexes = F.lit([names.index(pair[side]) for pair in pairs])
        return F.get("values", F.get(indexes, F.col("pair")))

    pairs_df = values_df.withColumn("pair", grid_indexes(len(pairs)))
    return pairs_df.select(
        "pair", get_pair_value(0).alias("a"), get_pair_value(1).alias("b"), *keep
    )


def with_overall_scope(rows: DataFrame, group_col: str) -> DataFrame:
    """Emit each row with ``scope`` 'all' and a null group, and again with its group if non-null."""
    other_cols = [name for name in rows.columns if name != group_col]
    group_type = rows.schema[group_col].dataType.simpleString()
    scopes = {"all": F.lit(None), group_col: group_col}
    scoped_df = stack(
        rows, scopes, "scope", group_col, cast=group_type, keep=other_cols
    )
    return scoped_df.where((F.col("scope") == "all") | F.isnotnull(group_col))


def inline_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small literal table (e.g. of parameters) embedded in the plan with its exact size.

    Uses Arrow because ``createDataFrame`` on a Python list would start Python workers to read it.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def with_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that null-skipping statistics list each column of empty input."""
    null_row_df = rows.sparkSession.range(0, 1, numPartitions=1).select()
    return rows.unionByName(null_row_df, allowMissingColumns=True)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by name, prepending a source label column. Missing columns become null."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def aggregate_to_rows(
    rows: DataFrame, aggregations: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per mapping of column names to aggregate expressions, in a single scan."""
    records = F.array(
        *(F.struct(*alias_columns(agg_exprs)) for agg_exprs in aggregations)
    )
    return rows.agg(records.alias("records")).select(F.inline("records"))
