"""Upserts and deletes on plain Parquet, for incrementally maintained tables.

Rows are hash-partitioned by key. A merge writes only the changed rows, and each partition is
compacted independently after enough merges, so cost scales with the changes. Each write commits a
numbered manifest listing every partition's directories. Files are never modified or deleted, so an
uncommitted merge leaves the table unchanged and readers get snapshot isolation. A single writer is
assumed. Directories not referenced by the latest manifest can be left to a retention policy.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import chain

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyglass.functions.columns import as_column
from tallyglass.operators.duplicates import keep_last
from tallyglass.operators.joins import lookup_join

# Optional boolean tombstone column in a change set; true marks the key for deletion.
DELETED = "_deleted"

_PARTITION_COLUMN = "key_part"
_TASKS_PER_PARTITION = 16
_MIN_PARTITIONS = 4


@dataclass
class _Manifest:
    """Each partition's snapshot directory, if any, and the directories of subsequent merges."""

    number: int
    next_version: int
    snapshots: list[list[str]]
    merges: list[list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A persisted, initially empty table with one row per key. Key comparison is null-safe.

    The first write fixes the partition count (``parts``). It defaults to one per 16 of the
    session's shuffle partitions, with a minimum of four.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    merges_per_snapshot: int = 10
    parts: int | None = None

    def read(self) -> DataFrame:
        """Return the current rows. Later merges are not visible in the returned DataFrame."""
        manifest = self._manifest()
        return self._read_parts(manifest, range(len(manifest.merges)))

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose keys appear in ``lookup_df``, pruning all other partitions.

        ``lookup_df`` is scanned twice.
        """
        manifest = self._manifest()
        keys_df = lookup_df.select(*map(as_column, self.keys))
        if not manifest.next_version:
            return self._read_parts(manifest, [])
        (partitions,) = keys_df.agg(F.collect_set(self._part(manifest))).first()
        return lookup_join(
            self._read_parts(manifest, partitions), keys_df, self.keys, "left_semi"
        )

    def next_version(self) -> int:
        """Return the version of the next write, or 0 if the table has never been written."""
        return self._manifest().next_version

    def stored_rows(self) -> int:
        """Count the rows a full read scans, including superseded ones, without shuffling them."""
        manifest = self._manifest()
        subdirs = chain(*manifest.snapshots, *manifest.merges)
        paths = [posixpath.join(self.path, subdir) for subdir in subdirs]
        return self.spark.read.schema(self.schema).parquet(*paths).count()

    def replace(
        self, df: DataFrame, version: int | None = None, *, rebalance: bool = True
    ) -> None:
        """Overwrite the table with ``df``. ``version`` works the same way as in ``merge``.

        If the rows are already evenly distributed, pass ``rebalance=False`` to avoid a shuffle.
        Each task then writes a file to every partition.
        """
        manifest = self._manifest()
        version = manifest.next_version if version is None else version
        if version < manifest.next_version:
            return
        manifest.next_version = version + 1
        self._snapshot(manifest, df, range(len(manifest.merges)), rebalance)

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert or delete one row per key, writing only the changed rows.

        To make retries idempotent, pass a ``version`` such as the micro-batch ID. A version that
        the table has already reached is ignored, so each merge is applied exactly once.
        """
        manifest = self._manifest()
        version = manifest.next_version if version is None else version
        if version < manifest.next_version:
            return
        is_deleted = F.col(DELETED) if DELETED in changes.columns else F.lit(False)
        versioned_df = changes.withColumns(
            {DELETED: is_deleted, "_version": F.lit(version)}
        )
        for partition, subdir in self._write(
            manifest, versioned_df.to(self._change_schema), "changes"
        ):
            manifest.merges[partition].append(subdir)
        manifest.next_version = version + 1
        self._commit(manifest)
        merge_counts = enumerate(map(len, manifest.merges))
        to_compact = [
            partition
            for partition, count in merge_counts
            if count >= self.merges_per_snapshot
        ]
        if to_compact:
            self._snapshot(manifest, self._read_parts(manifest, to_compact), to_compact)

    @property
    def _change_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, {DELETED} boolean, _version bigint")

    def _part(self, manifest: _Manifest) -> Column:
        schema = StructType.fromDDL(self.schema)
        typed_keys = (as_column(key).cast(schema[key].dataType) for key in self.keys)
        return F.pmod(F.xxhash64(*typed_keys), len(manifest.merges))

    def _read_parts(self, manifest: _Manifest, partitions: Sequence[int]) -> DataFrame:
        snapshot_paths, merge_paths = (
            [
                posixpath.join(self.path, subdir)
                for partition in partitions
                for subdir in subdirs[partition]
            ]
            for subdirs in (manifest.snapshots, manifest.merges)
        )
        snapshot_df = self.spark.read.schema(self.schema).parquet(*snapshot_paths)
        if not merge_paths:
            return snapshot_df
        changes = self.spark.read.schema(self._change_schema).parquet(*merge_paths)
        needs_dedup = any(
            len(manifest.merges[partition]) > 1 for partition in partitions
        )
        latest_changes = (
            keep_last(changes, self.keys, "_version") if needs_dedup else changes
        )
        upserts = latest_changes.filter(~F.col(DELETED)).drop(DELETED, "_version")
        if not snapshot_paths:
            return upserts
        changed_keys = changes.select(*map(as_column, self.keys))
        return lookup_join(
            snapshot_df, changed_keys, self.keys, "left_anti"
        ).unionByName(upserts)

    def _snapshot(
        self,
        manifest: _Manifest,
        df: DataFrame,
        partitions: Iterable[int],
        rebalance: bool = True,
    ) -> None:
        typed_df = df.to(StructType.fromDDL(self.schema))
        subdirs = dict(self._write(manifest, typed_df, "snapshot", rebalance))
        for partition in partitions:
            manifest.snapshots[partition] = (
                [subdirs[partition]] if partition in subdirs else []
            )
            manifest.merges[partition] = []
        self._commit(manifest)

    def _write(
        self, manifest: _Manifest, df: DataFrame, prefix: str, rebalance: bool = True
    ) -> list[tuple[int, str]]:
        """Write partitioned rows and return the ID and directory of each non-empty partition."""
        # A unique directory isolates each attempt from zombie tasks left by a failed one.
        subdir = f"{prefix}-{manifest.number + 1:010d}-{uuid.uuid4().hex}"
        output_df = df.withColumn(_PARTITION_COLUMN, self._part(manifest))
        if rebalance:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            posixpath.join(self.path, subdir)
        )
        statuses = self._file_system().globStatus(
            self._within(f"{subdir}/{_PARTITION_COLUMN}=*")
        )
        names = [status.getPath().getName() for status in statuses]
        return [(int(name.partition("=")[2]), f"{subdir}/{name}") for name in names]

    def _manifest(self) -> _Manifest:
        """Load the latest manifest. Numbers are contiguous, so binary search avoids a listing."""
        fs = self._file_system()

        def is_unused(number: int) -> bool:
            return not fs.exists(self._within(f"manifests/{number}.json"))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        latest = bisect_left(range(1, upper_bound), True, key=is_unused)
        if not latest:
            num_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            partitions = range(
                self.parts or max(_MIN_PARTITIONS, num_tasks // _TASKS_PER_PARTITION)
            )
            return _Manifest(0, 0, [[] for _ in partitions], [[] for _ in partitions])
        stream = fs.open(self._within(f"manifests/{latest}.json"))
        try:
            return _Manifest(**json.loads(stream.readAllBytes()))
        finally:
            stream.close()

    def _commit(self, manifest: _Manifest) -> None:
        manifest.number += 1
        fs = self._file_system()
        temp_path = self._within(f"manifests/draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(manifest)).encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, self._within(f"manifests/{manifest.number}.json")):
            raise OSError(f"another writer has changed {self.path}")

    def _within(self, relative_path: str) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(
            posixpath.join(self.path, relative_path)
        )

    def _file_system(self) -> JavaObject:
        return self._within("manifests").getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )
