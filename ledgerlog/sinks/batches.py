"""Parquet tables with exactly-once writes, keyed by batch ID.

Each batch is a directory and is committed only once Spark writes its ``_SUCCESS`` marker. Partial
writes are therefore invisible to readers, and a failed job can be retried safely. Each table
supports one writer at a time.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlog import filesystem
from ledgerlog.sources import keyed_scan
from ledgerlog.sources.tables import create_empty_table


@dataclass(frozen=True)
class AppendTable:
    """A table of appended batches, with a manifest that tracks the last ``recent`` batch IDs."""

    spark: SparkSession
    path: str
    schema: str
    recent: int = 1
    parquet_options: Mapping[str, str] = field(default_factory=dict)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return filesystem.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def batch_ids(self) -> list[int]:
        """Return all committed batch IDs in ascending order. Requires a full table listing."""
        batch_dirs = filesystem.folders_holding(self.spark, self.path, "_SUCCESS")
        return sorted(int(name.removeprefix("batch=")) for name in batch_dirs)

    def recent_ids(self) -> list[int]:
        """Return the last ``recent`` committed batch IDs.

        Falls back to a full table listing only if the manifest is missing.
        """
        manifest = filesystem.read_text_file(self.spark, f"{self.path}/_recent")
        ids = (
            self.batch_ids()
            if manifest is None
            else filter(self.has, map(int, manifest.split()))
        )
        return sorted(ids)[-self.recent :]

    def write(self, rows: DataFrame, batch_id: int) -> bool:
        """Append a batch. Return False without evaluating ``rows`` if it is already committed."""
        if self.has(batch_id):
            return False
        self.overwrite(rows, batch_id)
        return True

    def overwrite(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any output from a previous attempt."""
        # Write the manifest first: it may list an uncommitted batch but never omits a committed one.
        manifest = " ".join(map(str, {*self.recent_ids(), batch_id}))
        filesystem.write_text_file(self.spark, f"{self.path}/_recent", manifest)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**self.parquet_options).parquet(
            self._folder(batch_id), mode="overwrite"
        )

    def size_of(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            filesystem.size_of(self.spark, self._folder(batch_id))
            for batch_id in batch_ids
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        return self.read_numbered(selected_ids).drop("batch")

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return create_empty_table(self.spark, schema)
        batch_dirs = [
            filesystem.escape_glob(self._folder(batch_id)) for batch_id in batch_ids
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*batch_dirs)
        )


class UpsertTable:
    """A merge-on-read table with one row per key, where later batches take precedence.

    Each batch contains only changed rows, sorted by key. Every ``compact_after`` batches are
    compacted into one segment at the next level, and segments are compacted the same way. Both the
    segment count and write amplification therefore grow logarithmically with the batch count.
    Superseded directories are retained for active readers and may be expired once they finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 8,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._compact_after = compact_after

    def _level(self, level: int) -> AppendTable:
        path = f"{self._path}/level-{level}"
        return AppendTable(
            self._spark,
            path,
            self._schema,
            self._compact_after,
            keyed_scan.PAGE_WRITE_OPTIONS,
        )

    def _parts(self, level: int = 0) -> list[list[int]]:
        """Return the batch IDs not yet compacted to a higher level, per level from ``level`` up."""
        if not (ids := self._level(level).recent_ids()):
            return []
        higher_levels = self._parts(level + 1)
        last_compacted_id = max(chain(*higher_levels), default=-1)
        return [
            [batch_id for batch_id in ids if batch_id > last_compacted_id],
            *higher_levels,
        ]

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return self._level(0).has(batch_id)

    def last_id(self) -> int:
        """Return the last committed batch ID, or -1 if there is none."""
        return max(self._level(0).recent_ids(), default=-1)

    def write(self, rows: DataFrame, batch_id: int) -> bool:
        """Upsert rows with unique keys. Return False if the batch is already committed.

        Raises:
            ValueError: If the batch is new but a later batch is already committed.
        """
        if self.has(batch_id):
            return False
        ids_by_level = self._parts()
        if batch_id < (last_batch_id := max(chain(*ids_by_level), default=-1)):
            raise ValueError(f"Batch {batch_id} cannot follow batch {last_batch_id}")
        # Compact top-down so every level stays within its limit even if the run is interrupted.
        for level, ids in reversed(list(enumerate(ids_by_level))):
            if len(ids) == self._compact_after:
                compacted = self._latest(self._level(level).read_numbered(ids))
                self._level(level + 1).write(compacted.orderBy(*self._keys), ids[-1])
        return self._level(0).write(rows.sortWithinPartitions(*self._keys), batch_id)

    def _latest(self, rows: DataFrame) -> DataFrame:
        # Each key has at most one row per segment, which bounds the window partition size.
        last_batch = F.max("batch").over(Window.partitionBy(*self._keys))
        latest = rows.withColumn("last_batch", last_batch).filter("batch = last_batch")
        return latest.drop("batch", "last_batch")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in ``only``.

        ``only`` is evaluated up to three times.
        """
        ids_by_level = self._parts()
        level_dfs = [
            self._level(level).read_numbered(ids)
            for level, ids in enumerate(ids_by_level)
        ]
        if not level_dfs:
            return create_empty_table(self._spark, self._schema)
        rows = reduce(DataFrame.union, level_dfs)
        columns, (oldest_id, *newer_ids) = rows.drop("batch").columns, sorted(
            chain(*ids_by_level)
        )
        if only is not None:
            size = sum(
                self._level(level).size_of(ids)
                for level, ids in enumerate(ids_by_level)
            )
            return self._latest(
                keyed_scan.filter_by_keys(rows, size, only, self._keys)
            ).select(*columns)
        if not newer_ids:
            return rows.select(*columns)
        # The oldest segment is the largest; the anti join avoids shuffling it when changes are few.
        base = rows.filter(f"batch = {oldest_id}")
        changes = rows.filter(f"batch > {oldest_id}")
        unchanged = base.join(changes, self._keys, "anti")
        return self._latest(changes).union(unchanged.select(*columns))
