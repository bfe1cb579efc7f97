"""PII detection and redaction using only column expressions, with no shuffle.

High-recall patterns generate candidate spans, which may overlap. Email addresses, IP addresses,
card numbers and phone numbers are accepted if they pass format validation. Other kinds are scored
by boosted trees on format and context features, then filtered by a calibrated per-kind threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import as_column
from tallyglass.llm.boosting import BoostedTrees
from tallyglass.llm.expressions import (
    extract_substrings,
    let,
    merge_ranges,
    prefix_scan,
    whole_text,
)
from tallyglass.llm.pii_candidates import (
    PII_KINDS,
    needs_scoring,
    propose_spans,
    span_features,
)

_CALIBRATION_STRIDE = 3
_MIN_CANDIDATES = 30


@dataclass(frozen=True)
class PiiModel:
    """A boosted-tree span classifier and the minimum probability to accept each kind of PII."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_pii_model(
    annotated: DataFrame,
    *,
    precision: float = 0.98,
    max_candidates: int = 20_000,
    trees: int = 40,
    depth: int = 5,
) -> PiiModel:
    """Fit a model on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Samples at most ``max_candidates`` candidate spans by hash and trains the trees on two thirds.
    The rest are held out to calibrate probabilities and to find each kind's lowest threshold, at
    least 0.5, that achieves ``precision``. Raises ``ValueError`` if there are too few candidates.
    """
    text, span = whole_text("text"), F.col("span")
    exploded_span = F.explode_outer(propose_spans(text)).alias("span")
    proposed = annotated.select(
        F.xxhash64(text).alias("source"), "spans", exploded_span
    )

    def matches_candidate(expected: Column) -> Column:
        return (
            (expected.kind == span.kind)
            & (expected.start == span.start)
            & (expected.end == span.end)
        )

    candidates = proposed.filter(needs_scoring(span)).select(
        F.xxhash64("source", "span").alias("draw"),
        span["kind"].alias("kind"),
        F.coalesce(F.exists("spans", matches_candidate), F.lit(False)).alias("label"),
        span_features(span).alias("features"),
    )
    sample = (
        candidates.orderBy("draw", "label").limit(max_candidates).drop("draw").collect()
    )
    if len(sample) < _MIN_CANDIDATES:
        raise ValueError(f"{len(sample)} candidate spans are too few to learn from")
    kinds, labels, features = map(np.array, zip(*sample))
    is_holdout = np.arange(len(features)) % _CALIBRATION_STRIDE == 0
    classifier = BoostedTrees.fit(
        features[~is_holdout], labels[~is_holdout], trees, depth
    )
    classifier = classifier.calibrated(features[is_holdout], labels[is_holdout])
    probs = classifier.probabilities(features)
    thresholds = {
        kind: _lowest_threshold(probs[mask], labels[mask], precision)
        for kind, mask in ((kind, is_holdout & (kinds == kind)) for kind in PII_KINDS)
    }
    return PiiModel(classifier, thresholds)


def find_pii(
    documents: DataFrame, model: PiiModel, text: str = "text", spans: str = "spans"
) -> DataFrame:
    """Add a ``spans`` array column of the PII detected in the full text, sorted by start and kind.

    Each span has ``start`` and ``end`` offsets in code points, a ``kind``, a ``probability`` and a
    ``proven`` flag for passing format validation. Validated spans are always kept. Any other span
    is dropped if it is nested in a selected span or covers the same range as a higher-scoring one.

    Null or empty text yields no spans. Duplicate rows are processed independently, and an existing
    ``spans`` column is overwritten.
    """
    thresholds = F.map_from_arrays(
        F.lit(PII_KINDS), F.lit([model.thresholds[k] for k in PII_KINDS])
    )

    def score_span(span: Column) -> Column:
        probability = F.when(
            needs_scoring(span), model.trees.probability(span_features(span))
        )
        return F.struct(
            *(span[field].alias(field) for field in ("start", "end", "kind")),
            F.when(span["proven"], 1.0).otherwise(probability).alias("probability"),
            span["proven"].alias("proven"),
        )

    candidates = F.transform(let(whole_text(text), propose_spans), score_span)
    accepted = F.filter(
        candidates, lambda span: span["probability"] >= thresholds[span["kind"]]
    )
    widest_first = _sort_spans(
        accepted, lambda s: [s.start, -s.end, ~s.proven, -s.probability]
    )
    outermost = let(widest_first, _drop_nested_spans)
    ordered = _sort_spans(
        outermost, lambda s: [s.start, F.array_position(F.lit(PII_KINDS), s.kind)]
    )
    return documents.withColumn(spans, ordered)


def redact_spans(text: str, spans: str) -> Column:
    """Replace each span in the text with a tag such as ``[EMAIL]``. Null text stays null.

    Overlapping spans are merged and use the tag of the first span.
    """
    original = whole_text(text)

    def replace_with_tags(merged_spans: Column) -> Column:
        starts = F.array_prepend(merged_spans["end"], 0)
        ends = F.array_append(merged_spans["start"], F.length(original))
        gaps = F.zip_with(
            starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
        )
        tags = F.transform(
            merged_spans, lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        )
        segments = F.zip_with(
            extract_substrings(original, gaps), tags, lambda a, b: F.concat_ws("", a, b)
        )
        return F.array_join(segments, "")

    redacted = let(merge_ranges(as_column(spans)), replace_with_tags)
    return F.when(F.size(as_column(spans)) > 0, redacted).otherwise(as_column(text))


def _lowest_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    thresholds = np.unique(np.append(probs[probs > 0.5], 0.5))
    valid_thresholds = (
        t
        for t in thresholds
        if labels[probs >= t].sum() >= precision * (probs >= t).sum()
    )
    return float(next(valid_thresholds, 1.0))


def _sort_spans(spans: Column, sort_keys: Callable[[Column], list[Column]]) -> Column:
    keyed = F.transform(
        spans, lambda span: F.struct(*sort_keys(span), span.alias("span"))
    )
    return F.sort_array(keyed)["span"]


def _drop_nested_spans(spans: Column) -> Column:
    """Keep spans that passed format validation or that end after all preceding spans."""

    def filter_outermost(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda s, i: s.proven | (i == 0) | (s.end > F.get(max_ends, i - 1))
        )

    return let(prefix_scan(spans["end"], F.greatest), filter_outermost)
