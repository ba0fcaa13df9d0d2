"""Read catalogued records from their raw log files and verify their checksums.

A gzip member can only be decompressed from its start, so requested records are grouped by the file
split in which their member starts and read in offset order. Each task opens a file once,
decompresses a member at most once however many of its records are requested, and skips all other
members.
"""

import sys
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, floor, timestamp_micros, unix_micros

from ledgerlog import filesystem
from ledgerlog.session import get_shuffle_partitions
from ledgerlog.sources.part_reader import read_data_blocks
from ledgerlog.sources.parts import map_partitions
from ledgerlog.sources.storage import Storage

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_KEY_FIELDS = {"source_file": pa.string(), "record_no": pa.int64()}
LOCATION_FIELDS = dict.fromkeys(
    ["start_offset", "byte_length", "member_offset", "member_skip", "crc32"], pa.int64()
)

_FILE_KEY = ("origin", "source_file")
_REQUEST_FIELDS = (
    {"origin": pa.string()} | RECORD_KEY_FIELDS | {"time": pa.int64()} | LOCATION_FIELDS
)
_RESULT_SCHEMA = pa.schema(
    _REQUEST_FIELDS | {"fault": pa.string(), "original": pa.binary()}
)


class RangeReader:
    """Reads records from a single file in ascending offset order."""

    def __init__(self, stream: BinaryIO, size: int):
        self._raw, self._size = stream, size
        # ``_held`` buffers the bytes immediately before the uncompressed offset ``_reached``.
        self._blocks = iter(())
        self._held = bytearray()
        self._reached = -1
        self._entry = None

    def _enter(self, file_offset: int, data_offset: int, is_gzip: bool) -> None:
        self._blocks = read_data_blocks(
            self._raw, min(file_offset, self._size), self._size, is_gzip
        )
        self._entry, self._held, self._reached = file_offset, bytearray(), data_offset

    def _forget_before(self, start: int) -> None:
        del self._held[: max(len(self._held) - (self._reached - start), 0)]

    def _read_on(self, start: int, length: int, checksum: int) -> bytes | None:
        self._forget_before(start)
        try:
            while self._reached < start + length:
                _, block = next(self._blocks)
                self._held += block
                self._reached += len(block)
                self._forget_before(start)
        except (StopIteration, EOFError, zlib.error):
            return None
        raw_bytes = bytes(self._held[:length])
        return raw_bytes if zlib.crc32(raw_bytes) == checksum else None

    def read(self, record: Mapping) -> bytes | None:
        """Return the bytes at a record's ``LOCATION_FIELDS``, or ``None`` if they have changed.

        A record is only reported as changed if it fails verification when read from its own gzip
        member, so corruption in one member does not affect the next.
        """
        start, length, member_offset, member_skip, checksum = itemgetter(
            *LOCATION_FIELDS
        )(record)
        file_offset, data_offset = (
            (start, start)
            if member_offset is None
            else (member_offset, start - member_skip)
        )
        raw_bytes = (
            self._read_on(start, length, checksum)
            if data_offset <= self._reached
            else None
        )
        if raw_bytes is None and file_offset != self._entry:
            self._enter(file_offset, data_offset, is_gzip=member_offset is not None)
            raw_bytes = self._read_on(start, length, checksum)
        return raw_bytes


def _read_file_records(
    storage: Storage, uri: str, records: Iterable[dict]
) -> Iterator[tuple]:
    try:
        stream = storage.open(uri)
    except FileNotFoundError:
        yield from ((*record.values(), "missing", None) for record in records)
        return
    with stream:
        reader = RangeReader(stream, stream.size())
        for record in records:
            raw_bytes = reader.read(record)
            yield *record.values(), "changed" if raw_bytes is None else None, raw_bytes


def read_originals(
    records: DataFrame, roots: Mapping[str, str], part_bytes: int
) -> DataFrame:
    """Add the ``original`` bytes to each catalogue row, or a ``fault`` if they cannot be read.

    ``fault`` is ``missing`` if the file no longer exists, and ``changed`` if the record's byte
    range no longer matches. Appending to a file does not invalidate its records. Duplicate rows
    each receive their bytes.

    Args:
        records: The catalogue rows to read.
        roots: The root directory of each ``origin``.
        part_bytes: Split size. Records whose members start in the same split are read together.
    """
    spark = records.sparkSession
    storage = Storage(filesystem.hadoop_settings(spark))

    def read_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for (origin, source_file), file_records in groupby(
            rows, itemgetter(*_FILE_KEY)
        ):
            yield from _read_file_records(
                storage, f"{roots[origin]}/{source_file}", file_records
            )

    part_index = floor(coalesce("member_offset", "start_offset") / part_bytes)
    sorted_records = (
        records.withColumn("time", unix_micros("time"))
        .select(*_REQUEST_FIELDS)
        .repartition(get_shuffle_partitions(spark), *_FILE_KEY, part_index)
        .sortWithinPartitions(*_FILE_KEY, "start_offset")
    )
    return map_partitions(sorted_records, read_partition, _RESULT_SCHEMA).withColumn(
        "time", timestamp_micros("time")
    )
