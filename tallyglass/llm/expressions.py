"""Per-row string and array column expressions, all subquadratic in the input length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName, as_column

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def whole_text(text: ColumnOrName) -> Column:
    """Sanitize text for the operators: convert null to an empty string and replace invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array, scan_step)

    return let(values, scan)


def merge_ranges(ranges: Column) -> Column:
    """Sort and merge overlapping ranges, given as structs with ``start`` first and an ``end``.

    A merged range keeps the other fields of its first member.
    """

    def merge(ordered: Column, max_ends: Column) -> Column:
        def mark_group_start(span: Column, index: Column) -> Column:
            return F.when(
                (index == 0) | (span["start"] >= F.get(max_ends, index - 1)), index
            )

        def merge_groups(group_starts: Column) -> Column:
            def extend_range(first: Column, index: Column) -> Column:
                last = F.coalesce(F.get(group_starts, index + 1), F.size(ordered)) - 1
                return F.get(ordered, first).withField("end", F.get(max_ends, last))

            return F.transform(group_starts, extend_range)

        return let(
            F.filter(F.transform(ordered, mark_group_start), F.isnotnull), merge_groups
        )

    return let(
        F.sort_array(ranges),
        lambda ordered: let(
            prefix_scan(ordered["end"], F.greatest),
            lambda max_ends: merge(ordered, max_ends),
        ),
    )


def total_length(ranges: Column) -> Column:
    """Sum ``end - start`` over an array of structs."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        ranges, zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def extract_substrings(text: Column, ranges: Column) -> Column:
    """Extract the substring for each zero-based code point range.

    ``substring`` scans UTF-8 from the start on every call; UTF-32 allows random access.
    """

    def extract(utf32: Column, span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        span_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(ranges, lambda r: extract(utf32, r)),
    )
