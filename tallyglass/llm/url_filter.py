"""Rule-based URL filtering that falls back to link-graph host reputation when no rule matches.

Uses DataFrame operations only. The HTML is scanned once and never shuffled; only distinct host
pairs are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    unique_column_name,
)
from tallyglass.functions.numbers import round_float_noise
from tallyglass.operators.joins import attach

_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
# Captures the host of an absolute hyperlink or email address.
_LINKED_HOST = r"""(?i)(?:href\s*+=\s*+["']?(?:https?:)?//|@(?<=\w@))([a-z0-9-]++(?:\.[a-z0-9-]++)++)"""


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, scoped to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @classmethod
    def parse(cls, verdict: Literal["allow", "block"], name: str) -> Rule:
        """Parse a rule from its ``name``, lowercasing the host."""
        host, slash, path = name.partition("/")
        return cls(verdict, host.lower(), slash + path)

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.net/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def host_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Extract ``source`` to ``target`` host edges from each page's links and email addresses."""
    targets = F.array_distinct(
        F.regexp_extract_all(as_column(html_col), F.lit(_LINKED_HOST), 1)
    )
    edges = pages.select(
        _machine(_extract_host(url_col)).alias("source"),
        F.explode(targets).alias("target"),
    )
    return edges.withColumn("target", F.lower("target"))


def seed_hosts(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = (),
    url_col: str = "url",
) -> DataFrame:
    """Return seeds for ``propagate_trust``: each classifiable ``host`` with a ``trusted`` flag.

    A host is blocked if the rules block most of its pages or its name contains one of
    ``blocked_words`` as a whole word. Otherwise it is trusted if the rules allow most of its pages.
    """
    pages_with_rule = _with_matching_rule(
        pages.select(as_column(url_col).alias("url")), rules, "url"
    )
    has_majority = {
        verdict: 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")
        for verdict in ("allow", "block")
    }
    hosts = pages_with_rule.groupBy(_machine(F.col("host")).alias("host")).agg(
        has_majority["allow"].alias("allowed"), has_majority["block"].alias("blocked")
    )
    word_matches = (
        F.col("host").rlike(f"(?<![a-z]){re.escape(w)}(?![a-z])") for w in blocked_words
    )
    trusted = F.when(F.col("blocked") | any_of(word_matches), False).when(
        F.col("allowed"), True
    )
    return hosts.select("host", trusted.alias("trusted")).dropna()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    trust_scores: DataFrame,
    min_distrust: float = 0.1,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and a ``verdict`` to each row.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page
    is blocked when its host's distrust in ``trust_scores`` (from ``propagate_trust``) is at least
    ``min_distrust`` and exceeds its trust. Unknown hosts are allowed.

    A URL that is null or lacks '://' gets an empty host and path and is allowed. Duplicate rows are
    each classified, and existing columns with any of the four output names are replaced.
    """
    join_key = unique_column_name(pages, "machine")
    fallback_col = unique_column_name(pages, "suspect")
    distrust = round_float_noise("distrust")
    distrusted_hosts = trust_scores.filter(
        (distrust >= min_distrust) & (distrust > round_float_noise("trust"))
    ).select(F.col("host").alias(join_key), F.lit("block").alias(fallback_col))
    pages_with_rule = _with_matching_rule(pages, rules, url_col).withColumn(
        join_key, _machine(F.col("host"))
    )
    verdict = F.coalesce("verdict", fallback_col, F.lit("allow"))
    return (
        attach(pages_with_rule, distrusted_hosts, [join_key])
        .withColumn("verdict", verdict)
        .drop(join_key, fallback_col)
    )


def _with_matching_rule(
    pages: DataFrame, rules: Sequence[Rule], url_col: str
) -> DataFrame:
    def match_rule(rule: Rule) -> Column:
        result = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(rule.fits(F.col("host"), F.col("path")), result)

    rules_by_priority = sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
    )
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    best_match = F.coalesce(*map(match_rule, rules_by_priority), no_match)
    parsed = pages.withColumns(
        {"host": _extract_host(url_col), "path": _extract_url_part(url_col, 2)}
    )
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(as_column(url), F.lit("")), _HOST_AND_PATH, group
    )


def _extract_host(url: ColumnOrName) -> Column:
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def _machine(host: Column) -> Column:
    """Strip user info and port to match link-graph hosts. Return null if the result is empty."""
    return F.nullif(
        F.regexp_replace(F.substring_index(host, "@", -1), r":\d*+\z", ""), F.lit("")
    )
