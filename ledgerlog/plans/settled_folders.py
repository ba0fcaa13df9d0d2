"""Detect changed folders in a growing log directory tree without per-file lookups.

Late-arriving files can land anywhere, so every run lists the whole tree. A folder whose listing
digest matches that of a fully processed listing has no new files. Only files in the remaining
folders are checked against the list of all processed files.

Each log has its own folder inside its export's folder, so files are grouped by their grandparent
folder, unless that is the root.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_replace, xxhash64

from ledgerlog.operators.lookup import broadcast_if_small
from ledgerlog.sinks.batches import UpsertTable

_SCHEMA = "folder string, files bigint, digest decimal(38,0)"


def _folder() -> Column:
    return regexp_replace("source_file", r"(/[^/]*){1,2}\z|\A[^/]*\z", "").alias(
        "folder"
    )


class FolderChanges(NamedTuple):
    """The ``folders`` that may contain new files, with their digests, and all ``files`` in them."""

    folders: DataFrame
    files: DataFrame


class ProcessedFolders:
    """Track the digest of each folder's last fully processed listing.

    This table is only an optimization. If it is lost, or a run stops before ``settle``, the next
    run checks more files but detects the same new ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, _SCHEMA, ["folder"])

    def changes(self, listing_df: DataFrame) -> FolderChanges:
        """Find new or changed folders in a ``list_files`` result. Only digests are shuffled."""
        digest = F.sum(xxhash64("source_file").cast("decimal(28,0)"))
        digests_df = listing_df.groupBy(_folder()).agg(
            count("*").alias("files"), digest.alias("digest")
        )
        folders_df = broadcast_if_small(
            digests_df.join(self._table.read(), digests_df.columns, "anti")
        )
        files_df = listing_df.select("*", _folder()).join(folders_df, "folder", "semi")
        return FolderChanges(folders_df, files_df.drop("folder"))

    def settle(self, changes: FolderChanges, pending: DataFrame | None = None) -> None:
        """Mark the changed folders as processed, except those containing a ``pending`` file."""
        folders_df = changes.folders
        if pending is not None:
            folders_df = folders_df.join(
                pending.select(_folder()).distinct(), "folder", "anti"
            )
        if not folders_df.isEmpty():
            self._table.write(folders_df, self._table.last_id() + 1)
