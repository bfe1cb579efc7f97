"""Propagate trust and distrust over the host link graph using only DataFrame operations.

Trust is personalized PageRank from trusted seeds, since good hosts rarely link to bad ones.
Distrust runs from blocked seeds on the reversed graph, since hosts linking to bad ones are suspect
(Gyöngyi et al., "Combating Web Spam with TrustRank", 2004; Krishnan and Raj, "Web Spam Detection
with Anti-Trust Rank", 2006).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import sum_or_zero
from tallyglass.operators.joins import attach
from tallyglass.operators.staging import checkpoint, stage


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    max_hops: int = 20,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` scores for each ``host`` reachable from a seed.

    ``links`` has ``source`` and ``target`` host columns. ``seeds`` has a ``host`` and a ``trusted``
    flag (false for blocked hosts). Each seed starts with a mass of 1, so scores do not shrink as
    the graph grows. At each hop, a host scales the mass it just received by ``damping`` and splits
    it evenly among its neighbours. Iteration stops after ``max_hops``, or when no host receives
    more than ``tolerance``.

    Links and seeds are deduplicated. Self-loops and rows containing nulls are ignored.
    """
    valid_links = links.filter("source <> target").select("source", "target").distinct()
    forward = F.struct(F.lit(True).alias("trusted"), "source", "target")
    backward = F.struct(F.lit(False), "target", "source").cast(
        "struct<trusted: boolean, source: string, target: string>"
    )
    keys = ["trusted", "host"]
    edges = checkpoint(
        valid_links.select(F.inline(F.array(forward, backward))).toDF(*keys, "next")
    )
    edges = checkpoint(
        attach(edges, edges.groupBy(*keys).agg(F.count("*").alias("degree")), keys)
    )

    frontiers = [
        stage(seeds.select(*keys).dropna().distinct().withColumn("mass", F.lit(1.0)))
    ]
    mass = F.sum(damping * F.col("mass") / F.col("degree")).alias("mass")
    while (
        len(frontiers) <= max_hops
        and not frontiers[-1].rows.filter(F.col("mass") > tolerance).isEmpty()
    ):
        messages = attach(edges, frontiers[-1], keys, "inner")
        frontiers.append(
            stage(messages.groupBy("trusted", F.col("next").alias("host")).agg(mass))
        )

    contributions = reduce(
        DataFrame.union, (frontier.gathered() for frontier in frontiers)
    )
    return contributions.groupBy("host").agg(
        sum_or_zero(F.when(F.col("trusted"), F.col("mass"))).alias("trust"),
        sum_or_zero(F.when(~F.col("trusted"), F.col("mass"))).alias("distrust"),
    )
