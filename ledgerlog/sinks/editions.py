"""Snapshots of tables that must be replaced atomically, such as an index and its data.

Each run writes a snapshot to its own directory and commits it by writing a manifest last. Readers
use the latest snapshot with a manifest, so an interrupted run is invisible to them. Older
snapshots are retained for active readers and may be expired once they finish.
"""

import hashlib
import json
import uuid
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledgerlog import filesystem

_MANIFEST_NAME = "_edition"

# Unless this option is disabled, Spark treats brackets and braces in a table location as globs.
_GLOB_PATHS_OPTION = "__globPaths__"


@dataclass(frozen=True)
class Snapshot:
    """A set of Parquet tables in ``folder``, with metadata for readers in ``facts``."""

    spark: SparkSession
    folder: str
    facts: dict = field(default_factory=dict)
    _layouts: dict = field(default_factory=dict, repr=False)

    @classmethod
    def begin(cls, spark: SparkSession, store_dir: str) -> Self:
        """Create an empty snapshot that is invisible to readers until published."""
        names = filesystem.folders_holding(spark, store_dir, _MANIFEST_NAME)
        version = max((int(name.partition("-")[0]) for name in names), default=0) + 1
        return cls(spark, f"{store_dir}/{version:08}-{uuid.uuid4().hex}")

    @classmethod
    def current(cls, spark: SparkSession, store_dir: str) -> Self:
        """Load the latest published snapshot.

        Raises:
            FileNotFoundError: If no snapshot has been published.
        """
        for name in sorted(
            filesystem.folders_holding(spark, store_dir, _MANIFEST_NAME), reverse=True
        ):
            if manifest := filesystem.read_text_file(
                spark, f"{store_dir}/{name}/{_MANIFEST_NAME}"
            ):
                return cls(spark, f"{store_dir}/{name}", *json.loads(manifest))
        raise FileNotFoundError(f"Nothing has been stored in {store_dir}")

    def publish(self, **metadata) -> Self:
        """Write the manifest, making this the current snapshot."""
        self.facts.update(metadata)
        manifest = json.dumps([self.facts, self._layouts])
        filesystem.write_text_file(
            self.spark, f"{self.folder}/{_MANIFEST_NAME}", manifest
        )
        return self

    def path(self, name: str) -> str:
        """Return a table's fully qualified path, including the file system scheme."""
        file_system, location = filesystem.locate(self.spark, f"{self.folder}/{name}")
        return file_system.makeQualified(location).toString()

    def write(self, name: str, rows: DataFrame, **options) -> DataFrame:
        """Write an unbucketed table and read it back."""
        rows.write.options(**options).parquet(self.path(name))
        self._layouts[name] = {"columns": _get_schema_ddl(rows)}
        return self.read(name)

    def write_bucketed(
        self, name: str, rows: DataFrame, key: str, num_buckets: int
    ) -> DataFrame:
        """Write a table bucketed and sorted by ``key``, one file per bucket, and read it back.

        Joins and aggregations on the key then avoid a shuffle, and filters on it prune buckets.
        """
        writer = (
            rows.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer = writer.option("path", self.path(name)).option(
            _GLOB_PATHS_OPTION, False
        )
        writer.saveAsTable(self._catalog_name(name), "parquet")
        self._layouts[name] = {
            "columns": _get_schema_ddl(rows),
            "key": key,
            "buckets": num_buckets,
        }
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a table. Bucketed tables are registered in the session catalog if missing."""
        layout = self._layouts[name]
        if "buckets" not in layout:
            reader = self.spark.read.schema(layout["columns"])
            return reader.parquet(filesystem.escape_glob(self.path(name)))
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self._catalog_name(name)} ({layout["columns"]})
            USING parquet OPTIONS ('{_GLOB_PATHS_OPTION}' 'false')
            CLUSTERED BY (`{layout["key"]}`) SORTED BY (`{layout["key"]}`)
            INTO {layout["buckets"]} BUCKETS
            LOCATION :location
            """,
            {"location": self.path(name)},
        )
        return self.spark.table(self._catalog_name(name))

    def _catalog_name(self, name: str) -> str:
        return f"ledgerlog_{name}_{hashlib.sha256(self.path(name).encode()).hexdigest()[:16]}"


def _get_schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)
