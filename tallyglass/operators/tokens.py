"""Tokenize free text into words and numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import parse_integer
from tallyglass.functions.text import split_words, squeeze_spaces
from tallyglass.operators.joins import attach
from tallyglass.operators.reshape import union_with_labels, stack
from tallyglass.operators.staging import checkpoint


def compare_vocabularies(
    first_df: DataFrame, second_df: DataFrame, text_col: str
) -> DataFrame:
    """Return each lowercased ``word`` once per set ``operation`` whose result contains it.

    'intersect' has the words in both tables, 'union' those in either, and 'except' those in the
    first only. All three are computed with a single shuffle of distinct words.
    """
    texts_df = union_with_labels(
        {"first": first_df.select(text_col), "second": second_df.select(text_col)},
        "side",
    )
    words_df = texts_df.select(
        "side", F.explode(split_words(F.lower(text_col))).alias("word")
    )
    membership_df = words_df.groupBy("word").agg(
        F.bool_or(F.col("side") == "first").alias("in_first"),
        F.bool_or(F.col("side") == "second").alias("in_second"),
    )
    in_first = F.col("in_first")
    in_second = F.col("in_second")
    operations = {
        "intersect": in_first & in_second,
        "union": in_first | in_second,
        "except": in_first & ~in_second,
    }
    unpivoted_df = stack(
        membership_df, operations, "operation", "member", cast="boolean", keep=["word"]
    )
    return unpivoted_df.filter("member").select("operation", "word")


def split_words_numbers(df: DataFrame, text_col: str) -> DataFrame:
    """Add arrays ``numbers`` (tokens that parse as unsigned bigints) and ``words`` (the rest)."""

    def parse_number(token: Column) -> Column:
        return F.when(token.rlike(r"\A[0-9]++\z"), token.try_cast("bigint"))

    array_cols = {
        "words": F.filter("_pieces", lambda token: F.isnull(parse_number(token))),
        "numbers": F.array_compact(F.transform("_pieces", parse_number)),
    }
    return (
        df.withColumn("_pieces", split_words(text_col))
        .withColumns(array_cols)
        .drop("_pieces")
    )


def distinct_until_sentinel(
    df: DataFrame, text_col: str, position_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Collect each group's distinct integers before the first negative value into ``numbers``.

    The array is sorted in descending order, with 0 prepended. Non-integer entries are skipped. No
    sequential scan is needed: a number is included if its first position precedes that of the
    first negative value, and both positions are simple ``min`` aggregates.
    """
    parsed_df = df.select(
        *group_cols,
        position_col,
        parse_integer(squeeze_spaces(text_col)).alias("_number"),
    )
    number = F.col("_number")
    first_seen_df = checkpoint(
        parsed_df.groupBy(*group_cols, number).agg(F.min(position_col).alias("_first"))
    )
    sentinels_df = (
        first_seen_df.filter(number < 0)
        .groupBy(*group_cols)
        .agg(F.min("_first").alias("_stop"))
    )
    is_before_sentinel = F.isnull("_stop") | (F.col("_first") < F.col("_stop"))
    sorted_numbers = F.sort_array(
        F.collect_list(F.when(is_before_sentinel, number)), asc=False
    )
    joined_df = attach(first_seen_df, sentinels_df, group_cols)
    return joined_df.groupBy(*group_cols).agg(
        F.array_prepend(sorted_numbers, 0).alias("numbers")
    )
