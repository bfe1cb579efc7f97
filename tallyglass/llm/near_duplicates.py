"""Group near-duplicate documents without materializing candidate pairs as rows.

1. Deduplicate documents that have identical shingle sets.
2. Merge overlapping LSH buckets into a *neighbourhood* (the ``home`` column), so that a text is
   shuffled once per neighbourhood, not once per band. Texts that share no bucket are not shuffled.
3. Partition each neighbourhood into *blocks* of bounded size and run the ``minhash`` filters on
   each. A few pivots are replicated to every block, which connects a large cluster of near
   duplicates in linear time.
4. Compare blocks pairwise where a neighbourhood still has multiple blocks and groups. This skips
   documents with too many unique shingles to match, and pairs within the largest group.

Bucket sizes are not capped. The last step is quadratic in the number of documents whose pairwise
similarity is just below the threshold, but its tasks stay as small as those of the other steps.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import as_column, unique_column_name
from tallyglass.llm.batches import map_text_batches
from tallyglass.llm.components import connected_components
from tallyglass.llm.expressions import whole_text
from tallyglass.llm.minhash import SKETCH_TYPE, MinHash
from tallyglass.operators.joins import attach, lookup_join
from tallyglass.operators.skew import detect_hot_keys_from_counts
from tallyglass.operators.staging import StagedTable, checkpoint, materialize, stage

_NUM_PIVOTS = 16
# Every pair of near duplicates is a candidate, so the work per block is quadratic in its size.
_MEMBERS_PER_BLOCK = 256
# Per-document overhead on top of the text size. This also bounds the number of rows per block.
_BYTES_PER_MEMBER = 512


def find_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    *,
    block_bytes: int = 4 * 2**20,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    is the row's own id. Null and blank texts have no shingles and never match. Rows that share an
    id are treated as one document, with the matches of all its texts. Rows with a null id never
    match, have a null component and are kept. Only the ``key`` and ``text`` columns are read.
    """
    texts = documents.select(
        as_column(key).cast("bigint").alias("id"), whole_text(text).alias("text")
    )
    sketched = texts.select(
        "id",
        map_text_batches(texts, "text", method.sketch, SKETCH_TYPE).alias("sketch"),
    )
    sketches = materialize(sketched.select("id", "sketch.*"))
    valid_sketches = sketches.filter(F.isnotnull("id") & (F.col("n_shingles") > 0))
    with_canonical_id = _with_first_copy(valid_sketches)
    deduplicated = with_canonical_id.filter("id = first_copy")
    exact_match_edges = with_canonical_id.select("id", "first_copy")

    neighbourhoods = _assign_neighbourhoods(deduplicated, method)
    members = materialize(attach(texts, neighbourhoods, ["id"], "inner").distinct())
    oversized = _find_oversized_neighbourhoods(members, block_bytes)
    within_block_edges = _links(_assign_blocks(members, oversized), method)
    roots = connected_components(exact_match_edges.union(within_block_edges))
    unresolved = _find_unresolved_neighbourhoods(members, oversized, roots)
    if not unresolved.is_empty:
        candidates = _filter_by_shingle_overlap(
            attach(members, unresolved, ["home"], "inner"), roots, method
        )
        cross_block_edges = stage(
            _links(_assign_block_pairs(candidates, block_bytes), method)
        )
        if not cross_block_edges.is_empty:
            roots = connected_components(roots.union(cross_block_edges.rows))

    return _with_group(sketches.select("id", "n_shingles"), roots).select(
        F.col("id").alias(key),
        "n_shingles",
        F.col("group").alias("component_id"),
        F.equal_null("id", "group").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the row with the smallest id from each ``find_near_duplicates`` group, unchanged.

    If several rows share that id, keeps one whose text sorts last. Rows with a null id are all kept.
    """
    keep_col = unique_column_name(documents, "stays")
    components = find_near_duplicates(documents, method, key=key, text=text)
    counts = (
        components.filter(F.isnotnull(as_column(key)))
        .groupBy(as_column(key), "kept")
        .count()
    )
    duplicate_ids = stage(
        counts.filter("not kept or count > 1").select(
            as_column(key), F.col("kept").alias(keep_col)
        )
    )
    flagged = attach(documents, duplicate_ids, [key])
    unique_rows = flagged.filter(F.isnull(keep_col)).drop(keep_col)
    if duplicate_ids.rows.filter(keep_col).isEmpty():
        return unique_rows
    row_struct = F.struct(*map(as_column, documents.columns))
    max_row = F.max_by(
        row_struct, F.struct(as_column(text), F.to_json(row_struct))
    ).alias(keep_col)
    deduplicated = flagged.filter(keep_col).groupBy(as_column(key)).agg(max_row)
    return unique_rows.union(deduplicated.select(f"{keep_col}.*"))


def _with_first_copy(sketches: DataFrame) -> DataFrame:
    """Add ``first_copy``, the smallest id that has the same shingle set."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    joined = attach(sketches, id_ranges.filter("first < last").drop("last"), ["digest"])
    return joined.withColumn("first_copy", F.coalesce("first", "id"))


def _assign_neighbourhoods(sketches: DataFrame, method: MinHash) -> DataFrame:
    """Return (``id``, ``home``) pairs such that ids sharing a band also share a neighbourhood.

    Each bucket is identified by its smallest id. Its neighbourhood is the smallest id that shares a
    bucket with any of its members, which is the same for nearly all buckets of a duplicate group.
    """
    band_size = method.band_size
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_size + 1, band_size)
        )
        for band in range(method.bands)
    ]
    entries = sketches.select("id", F.explode(F.array(*band_hashes)).alias("bucket"))
    sizes = entries.groupBy("bucket").agg(
        F.min("id").alias("head"), F.count("*").alias("size")
    )
    buckets = stage(sizes.filter("size > 1"))
    hot_keys = (
        []
        if buckets.is_small
        else detect_hot_keys_from_counts(buckets.rows, ["bucket"], "size")
    )
    collisions = lookup_join(
        entries,
        buckets.for_lookup(),
        ["bucket"],
        "inner",
        hot=hot_keys,
        spread_by=["id"],
    )
    edges = checkpoint(collisions.select("id", "head").distinct())
    min_heads = edges.groupBy("id").agg(F.min("head").alias("lowest"))
    neighbourhoods = (
        attach(edges, min_heads, ["id"])
        .groupBy("head")
        .agg(F.min("lowest").alias("home"))
    )
    return attach(edges, neighbourhoods, ["head"]).select("id", "home").distinct()


def _find_oversized_neighbourhoods(members: DataFrame, block_bytes: int) -> StagedTable:
    """Return the neighbourhoods that need multiple blocks, with their block and member counts."""
    num_blocks = _required_blocks(
        F.sum(_estimate_member_bytes()), F.count("*"), block_bytes
    )
    sizes = members.groupBy("home").agg(
        num_blocks.alias("blocks"), F.count("*").alias("population")
    )
    return stage(sizes.filter("blocks > 1"))


def _assign_blocks(members: DataFrame, oversized: StagedTable) -> DataFrame:
    """Hash-partition each neighbourhood into blocks, replicating pivots to every block.

    Each member starts in its own group.
    """
    num_blocks = F.coalesce("blocks", F.lit(1))
    num_members = F.col("population")
    num_pivots = F.least(F.lit(_NUM_PIVOTS), num_members / num_blocks)
    is_pivot = F.pmod(F.xxhash64("id", "home"), num_members) < num_pivots
    block_id = F.pmod(F.hash("id", "text"), num_blocks)
    block_ids = F.when(is_pivot, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(block_id)
    )
    return attach(members, oversized, ["home"]).select(
        "home", F.explode(block_ids).alias("task"), F.col("id").alias("group"), "text"
    )


def _find_unresolved_neighbourhoods(
    members: DataFrame, oversized: StagedTable, roots: DataFrame
) -> StagedTable:
    """Return oversized neighbourhoods that still have multiple groups, without reading the text."""
    if oversized.is_empty:
        return oversized
    grouped = _with_group(
        attach(members.select("home", "id"), oversized, ["home"], "inner"), roots
    )
    neighbourhoods = grouped.groupBy("home").agg(
        (F.min("group") < F.max("group")).alias("divided")
    )
    return stage(neighbourhoods.filter("divided").select("home"))


def _filter_by_shingle_overlap(
    members: DataFrame, roots: DataFrame, method: MinHash
) -> DataFrame:
    """Keep members that share enough shingles with their neighbourhood to possibly match.

    A shingle unique to one member cannot be in any intersection, which gives an upper bound on
    Jaccard similarity. This filters out the many documents that only quote the same passage.
    """
    hashes = map_text_batches(members, "text", method.shingle_hashes, "array<bigint>")
    sets = materialize(members.select("home", "id", "text", hashes.alias("shingles")))
    sets = sets.withColumns(
        {"member": F.xxhash64("id", "text"), "size": F.size("shingles")}
    )
    occurrences = sets.select("home", "member", F.explode("shingles").alias("shingle"))
    doc_freqs = occurrences.groupBy("home", "shingle").agg(
        F.min("member").alias("member"), F.count("*").alias("users")
    )
    unique_counts = (
        doc_freqs.filter("users = 1")
        .groupBy("home", "member")
        .agg(F.count("*").alias("own"))
    )
    min_sizes = sets.groupBy("home").agg(F.min("size").alias("smallest"))
    with_stats = attach(
        attach(sets.drop("shingles"), unique_counts, ["home", "member"]),
        min_sizes,
        ["home"],
    )
    max_overlap = F.col("size") - F.zeroifnull("own")
    min_union = F.zeroifnull("own") + F.greatest("smallest", max_overlap)
    candidates = with_stats.filter(
        100 * max_overlap >= method.threshold_percent * min_union
    )
    return checkpoint(_with_group(candidates.select("home", "id", "text"), roots))


def _assign_block_pairs(members: DataFrame, block_bytes: int) -> DataFrame:
    """Replicate each member once for every other block its block must be compared with.

    A neighbourhood's largest group occupies the last blocks, which are not compared with each
    other. Each block of the remaining members adds one more copy of every member, so they are split
    further than ``block_bytes`` requires only until there is one block pair per shuffle partition.
    """
    group_sizes = members.groupBy("home", "group").agg(
        F.sum(_estimate_member_bytes()).alias("load"), F.count("*").alias("population")
    )
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count_cap = F.lit(math.isqrt(2 * num_partitions) * _MEMBERS_PER_BLOCK)
    largest = F.max(F.struct("load", "group", "population"))
    rest_bytes, rest_count = (
        F.sum(name) - largest[name] for name in ("load", "population")
    )
    block_counts = group_sizes.groupBy("home").agg(
        largest["group"].alias("largest"),
        _required_blocks(largest["load"], largest["population"], block_bytes).alias(
            "settled"
        ),
        _required_blocks(rest_bytes, F.least(rest_count, count_cap), block_bytes).alias(
            "loose"
        ),
    )
    in_largest = F.col("group") == F.col("largest")
    rest_blocks = F.col("loose")
    row_hash = F.hash("id", "text")
    block_id = F.when(in_largest, rest_blocks + F.pmod(row_hash, "settled")).otherwise(
        F.pmod(row_hash, rest_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0), rest_blocks + F.when(in_largest, 0).otherwise(F.col("settled")) - 1
    )
    return (
        attach(members, block_counts.filter(rest_blocks > 0), ["home"], "inner")
        .withColumn("other", F.explode(F.array_remove(paired_blocks, block_id)))
        .select(
            "home",
            F.sort_array(F.array(block_id, "other")).alias("task"),
            "group",
            "text",
        )
    )


def _links(members: DataFrame, method: MinHash) -> DataFrame:
    """Return edges spanning the duplicate groups found in each task, at most one per member."""

    def find_edges(rows: pa.Table) -> pa.Table:
        old_groups = rows["group"].to_numpy()
        new_groups = method.merge_groups(
            rows["text"].combine_chunks().cast(pa.string()), old_groups
        )
        changed = np.flatnonzero(old_groups != new_groups)
        return pa.table({"node": old_groups[changed], "root": new_groups[changed]})

    return members.groupBy("home", "task").applyInArrow(
        find_edges, "node bigint, root bigint"
    )


def _with_group(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = attach(rows, roots.withColumnRenamed("node", "id"), ["id"])
    return joined.withColumn("group", F.coalesce("root", "id")).drop("root")


def _required_blocks(
    num_bytes: Column, num_members: Column, block_bytes: int
) -> Column:
    return F.ceil(
        F.greatest(num_bytes / block_bytes, num_members / _MEMBERS_PER_BLOCK)
    ).cast("int")


def _estimate_member_bytes() -> Column:
    return F.octet_length("text").cast("bigint") + _BYTES_PER_MEMBER
