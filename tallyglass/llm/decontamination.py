"""Detect benchmark questions and answers in training documents with an Aho-Corasick automaton.

Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case. A
*window* is a word n-gram of a benchmark item, or the whole item if it is shorter. Each task searches
its texts for all windows at once and maps the matches back to offsets in the original text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import as_column, unique_column_name
from tallyglass.functions.numbers import sum_or_zero
from tallyglass.llm import arrays
from tallyglass.llm.batches import map_text_batches
from tallyglass.llm.expressions import merge_ranges, total_length, whole_text
from tallyglass.llm.window_automaton import WindowAutomaton
from tallyglass.operators.staging import checkpoint

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZED_BYTES = bytes(
    byte if _WORD.match(chr(byte)) else 32 for byte in range(256)
).lower()

_RANGES = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_FINDINGS = pa.struct(
    {
        "n_words": pa.int64(),
        "words": _RANGES,
        "spans": _RANGES,
        "items": pa.list_(pa.string()),
    }
)
_FINDINGS_TYPE = (
    "struct<n_words: bigint, words: array<struct<start: bigint, end: bigint>>,"
    " spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"
)


@dataclass(frozen=True)
class _BenchmarkScanner:
    """Scanner for benchmark ``item`` and ``text`` rows. Builds its automaton once per task."""

    items: pa.Table
    window: int

    @cached_property
    def automaton(self) -> WindowAutomaton:
        texts = self.items["text"].combine_chunks().cast(pa.string())
        return WindowAutomaton(_tokenize(texts), self.window)

    @cached_property
    def names(self) -> pa.Array:
        return self.items["item"].combine_chunks()

    def scan(self, texts: pa.StringArray) -> pa.StructArray:
        words = _tokenize(texts)
        word_ranges = defaultdict(set)
        match_ids = defaultdict(set)
        for row, start, end, match_id in self.automaton.search(words):
            word_ranges[row].add((start, end))
            match_ids[row].add(match_id)
        findings = [(count, [], [], []) for count in np.diff(words.offsets).tolist()]
        for row, ranges in word_ranges.items():
            word_spans = [word.span() for word in _WORD.finditer(texts[row].as_py())]
            spans = [
                (word_spans[start][0], word_spans[end - 1][1]) for start, end in ranges
            ]
            item_ids = (
                self.names.take(self.automaton.items_of(match_ids[row]))
                .unique()
                .drop_null()
            )
            findings[row] = (len(word_spans), list(ranges), spans, item_ids.to_pylist())
        return pa.array(findings, _FINDINGS)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_hit_percent: int = 5,
    automaton_bytes: int = 24 * 2**20,
    text: str = "text",
    item_key: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    result: str = "contamination",
) -> DataFrame:
    """Add a ``result`` struct of benchmark matches, scanning each full text without a shuffle.

    The fields are ``n_words``; ``n_hit``, the number of words covered by a matching window;
    ``spans``, their merged code point ranges in the original text; ``items``, the matched item ids
    as sorted strings; and ``contaminated``, whether hits make up at least ``min_hit_percent`` of
    the words. Each column in ``item_texts``, such as a question or an answer, is matched separately.

    The benchmark's size is checked before it is broadcast. If it exceeds ``automaton_bytes``, it is
    split into shards of about that size, each of which costs another pass over the corpus.

    Null and blank texts have no words and never match. Items that share an id count as one; items
    with a null id count towards hits but are not listed. Duplicate documents are each evaluated,
    and an existing column named ``result`` is replaced.
    """
    items = benchmark.select(
        as_column(item_key).cast("string").alias("item"),
        F.explode(F.array(*map(whole_text, item_texts))).alias("text"),
    )
    (n_bytes,) = items.agg(
        sum_or_zero(F.octet_length(F.concat_ws(" ", "item", "text")))
    ).first()
    n_shards = max(1, math.ceil(n_bytes / automaton_bytes))
    shard_cols = [
        unique_column_name(documents, f"findings_{shard}") for shard in range(n_shards)
    ]
    scanned = documents
    for shard, name in enumerate(shard_cols):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item", "text"), n_shards) == shard
        )
        scanner = _BenchmarkScanner(shard_items.toArrow(), window)
        # Checkpoint between passes so only one automaton is in memory at a time.
        scanned = checkpoint(scanned) if shard else scanned
        scanned = scanned.withColumn(
            name, map_text_batches(scanned, text, scanner.scan, _FINDINGS_TYPE)
        )
    return scanned.withColumn(
        result, _summarize_findings(F.array(*shard_cols), min_hit_percent)
    ).drop(*shard_cols)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Drop rows flagged by ``find_contamination`` with these options; leave the rest unchanged."""
    result_col = unique_column_name(documents, "contamination")
    scanned = find_contamination(documents, benchmark, result=result_col, **options)
    return scanned.filter(~F.col(result_col)["contaminated"]).drop(result_col)


def _summarize_findings(findings: Column, min_hit_percent: int) -> Column:
    n_words = findings[0]["n_words"]
    n_hit = total_length(merge_ranges(F.flatten(findings["words"])))
    return F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        merge_ranges(F.flatten(findings["spans"])).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(findings["items"]))).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)).alias(
            "contaminated"
        ),
    )


def _tokenize(texts: pa.StringArray) -> arrays.Tokens:
    data, offsets = arrays.to_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZED_BYTES), np.uint8)
    return arrays.Tokens.words(arrays.from_bytes(normalized, offsets))
