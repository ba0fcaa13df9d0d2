"""Catalogue of each record's byte range in its raw log file, for retrieving the original bytes.

Offsets refer to a file's uncompressed data (for gzip, all members concatenated), before line
endings are normalised. Each record ends where the next starts, so a file's ranges are contiguous.
"""

import sys
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from ledgerlog import filesystem
from ledgerlog.evidence.originals import (
    LOCATION_FIELDS,
    RECORD_KEY_FIELDS,
    read_originals,
)
from ledgerlog.functions import utc
from ledgerlog.session import run_concurrently
from ledgerlog.sinks.editions import Snapshot
from ledgerlog.sources.log_files import ALL_FILES, list_files
from ledgerlog.sources.part_reader import PartReader, RecordStart
from ledgerlog.sources.parts import Splitter
from ledgerlog.sources.storage import Storage
from ledgerlog.workspace import checkpoint

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_BYTES = ALL_FILES.large_file_bytes

_LOCATION_SCHEMA = pa.schema(
    RECORD_KEY_FIELDS | LOCATION_FIELDS | {"time": pa.string()}
)


def _scan_record_metadata(reader: PartReader) -> Iterator[tuple[RecordStart, int, int]]:
    """Yield each record's start, length and CRC-32 without buffering whole records."""
    record, checksum, end = None, 0, 0
    for data, end, starts in reader.spans():
        offset, consumed = end - len(data), 0
        for start in starts:
            # Text before the first timestamp includes leading whitespace from earlier spans.
            if (boundary := start.offset - offset) >= 0:
                if record:
                    yield record, start.offset - record.offset, zlib.crc32(
                        data[consumed:boundary], checksum
                    )
                checksum, consumed = 0, boundary
            record = start
        checksum = zlib.crc32(data[consumed:], checksum)
    if record:
        yield record, end - record.offset, checksum


def _locate(part: dict, reader: PartReader) -> Iterator[tuple]:
    numbered_records = enumerate(
        _scan_record_metadata(reader), part["records_before"] + 1
    )
    for record_no, (start, length, checksum) in numbered_records:
        location = (
            part["data_before"] + start.offset,
            length,
            start.member,
            start.member_skip,
        )
        yield part["source_file"], record_no, *location, checksum, start.timestamp


@dataclass(frozen=True)
class RecordCatalogue:
    """A snapshot of the record catalogue for one or more log directories."""

    edition: Snapshot

    @classmethod
    def write(
        cls,
        spark: SparkSession,
        logs_dirs: Mapping[str, str],
        catalogue_dir: str,
        part_bytes: int = PART_BYTES,
    ) -> Self:
        """Catalogue every plain or gzipped file, overwriting the contents of ``catalogue_dir``.

        Args:
            spark: The Spark session.
            logs_dirs: Log directories, keyed by the ``origin`` value assigned to their rows.
            catalogue_dir: Output directory for the catalogue.
            part_bytes: Size of the independently read file splits. Does not affect the results.

        Raises:
            FileNotFoundError: If a log directory does not exist.
        """
        splitter = Splitter(Storage(filesystem.hadoop_settings(spark)), part_bytes)

        def scan_directory(origin: str, logs_dir: str) -> list[DataFrame]:
            parts = checkpoint(splitter.plan(list_files(spark, logs_dir)))
            time_col = utc.parse_time(col("time")).alias("time")
            tables = (
                splitter.read(parts, _locate, _LOCATION_SCHEMA).select(
                    *RECORD_KEY_FIELDS, time_col, *LOCATION_FIELDS
                ),
                parts.filter(isnotnull("fault")).select(
                    "source_file", "fault", "detail"
                ),
            )
            return [table.select(lit(origin).alias("origin"), "*") for table in tables]

        results = run_concurrently(
            spark, *(partial(scan_directory, *item) for item in logs_dirs.items())
        )
        snapshot = Snapshot.begin(spark, catalogue_dir)
        for name, tables in zip(("records", "unreadable_files"), zip(*results)):
            snapshot.write(name, reduce(DataFrame.union, tables))
        roots = {
            origin: filesystem.resolve_uri(spark, path)
            for origin, path in logs_dirs.items()
        }
        return cls(snapshot.publish(roots=roots, part_bytes=part_bytes))

    @classmethod
    def open(cls, spark: SparkSession, catalogue_dir: str) -> Self:
        """Open the latest catalogue snapshot published by any session.

        Raises:
            FileNotFoundError: If the catalogue has never been written.
        """
        return cls(Snapshot.current(spark, catalogue_dir))

    @property
    def records(self) -> DataFrame:
        """Each record's ``origin``, ``source_file``, ``record_no``, ``time`` and byte range.

        ``start_offset`` and ``byte_length`` define the range. In a gzip file it starts
        ``member_skip`` bytes into the member at ``member_offset``; both are null for uncompressed
        files. ``crc32`` is the checksum of the record's bytes.
        """
        return self.edition.read("records")

    @property
    def unreadable_files(self) -> DataFrame:
        """Corrupt files that produced no records, each with its failure reason."""
        return self.edition.read("unreadable_files")

    def originals(self, records: DataFrame) -> DataFrame:
        """Return the given ``records`` with their ``original`` bytes; see ``read_originals``."""
        metadata = self.edition.facts
        return read_originals(records, metadata["roots"], metadata["part_bytes"])
