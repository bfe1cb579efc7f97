"""Distributed connected components, computed without collecting the graph to the driver.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). Neighbourhoods are reduced to their minimum before each shuffle and never collected
into adjacency lists, so even a node with a third of all edges does not create a skewed group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.joins import attach
from tallyglass.operators.staging import checkpoint, stage


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``raw_edges`` has two columns. Duplicates, self-loops and edges with a null endpoint are ignored.
    """
    edges = _canonicalize_edges(raw_edges)
    while True:
        both_directions = F.array(F.struct("node", "root"), _edge("root", "node"))
        neighbours = edges.select(F.inline(both_directions)).groupBy("node")
        # At convergence, any node with a smaller neighbour has degree 1.
        unconverged = stage(
            neighbours.agg(F.min("root").alias("least"), F.count("*").alias("degree"))
            .filter((F.col("least") < F.col("node")) & (F.col("degree") > 1))
            .select(F.col("node").alias("root"), "least")
        )
        if unconverged.is_empty:
            return edges
        joined = attach(edges, unconverged, ["root"])
        edges = _small_star(
            joined.select("node", F.coalesce("least", "root").alias("root"))
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    bounds = edges.groupBy("node").agg(
        F.min("root").alias("least"), F.max("root").alias("most")
    )
    joined = attach(edges, bounds.filter("least < most").drop("most"), ["node"])
    min_root = F.coalesce("least", "root")
    return _canonicalize_edges(
        joined.select(min_root, F.explode(F.array("node", "root")))
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger endpoint (``node``) to the smaller (``root``) and deduplicate."""
    valid_edges = edges.toDF("a", "b").filter("a <> b")
    oriented = valid_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    return checkpoint(oriented.distinct())


def _edge(node: str, root: str) -> Column:
    return F.struct(F.col(node).alias("node"), F.col(root).alias("root"))
