"""Split log files into parts that tasks can read in parallel.

A plain file can be split at any offset, and a gzip file at member boundaries. Each task scans one
byte range: it finds the first candidate member, validates the part, and counts bytes and records.
Bytes inside a member can resemble a header, so the scan results are then reconciled per file. Each
part must start where the previous one ended, and is rescanned from there if it does not. This needs
only one small row per part, and gives every part its cumulative byte and record offsets.
"""

import codecs
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, isnotnull, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlog.session import get_shuffle_partitions
from ledgerlog.sources.gzip_members import find_candidate_member_offset
from ledgerlog.sources.part_reader import PartReader
from ledgerlog.sources.storage import Storage
from ledgerlog.sources.unpacking import GZIP_MAGIC, CHUNKS_SCHEMA, decode_text_chunks

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_SIZE = 4 << 20
_ROW_SIZE = 256

_FILE_FIELDS = {
    "source_file": pa.string(),
    "size_bytes": pa.int64(),
    "uri": pa.string(),
}
_DIAGNOSTIC_FIELDS = dict.fromkeys(["packing", "fault", "detail"], pa.string())
_PART_SCAN_SCHEMA = pa.schema(
    _FILE_FIELDS
    | _DIAGNOSTIC_FIELDS
    | dict.fromkeys(["entry", "exit", "data_bytes", "n_records"], pa.int64())
)

# One row per part that has records. A file with no such parts gets one row with a null ``entry``.
PARTS_SCHEMA = pa.schema(
    _FILE_FIELDS
    | _DIAGNOSTIC_FIELDS
    | dict.fromkeys(["entry", "exit", "data_before", "records_before"], pa.int64())
)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply a generator function to each partition. Only the last output column may be large."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffer_size += _ROW_SIZE + (
                len(result[-1]) if isinstance(result[-1], str | bytes) else 0
            )
            if buffer_size >= _BATCH_SIZE:
                yield pa.record_batch(list(zip(*buffer)), schema=schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


class _PartScanResult(NamedTuple):
    packing: str
    fault: str | None = None
    detail: str | None = None
    entry: int | None = None
    exit: int | None = None
    data_bytes: int = 0
    n_records: int = 0


def _scan_part(reader: PartReader, compression: str, offset: int) -> _PartScanResult:
    """Validate a part and count its records, reading past invalid UTF-8 to find corrupt members."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    n_records = 0
    decode_error = None

    def check_utf8(data: bytes, is_last: bool = False) -> str | None:
        try:
            decoder.decode(data, is_last)
        except UnicodeDecodeError as error:
            return f"not UTF-8: {error.reason}"
        return None

    try:
        for span in reader.spans():
            n_records += len(span.starts)
            decode_error = decode_error or check_utf8(span.data)
    except EOFError as error:
        return _PartScanResult(compression, "truncated", str(error), offset)
    except zlib.error as error:
        fault = "bad_checksum" if "data check" in str(error) else "corrupt"
        return _PartScanResult(compression, fault, str(error), offset)
    decode_error = decode_error or check_utf8(b"", is_last=True)
    fault = decode_error and "bad_text"
    return _PartScanResult(
        compression,
        fault,
        decode_error,
        offset,
        reader.exit,
        reader.data_bytes,
        n_records,
    )


@dataclass(frozen=True)
class Splitter:
    """Splits files into parts and reads them in parallel.

    Attributes:
        storage: Storage client used to open the files.
        part_bytes: Size of each byte range. A gzip member is never split, regardless of its size.
        accept_plain: Read non-gzip files as plain text instead of reporting a fault.
    """

    storage: Storage
    part_bytes: int
    accept_plain: bool = True

    def __post_init__(self):
        if self.part_bytes < 1:
            raise ValueError("A part must have at least one byte")

    def plan(self, files: DataFrame) -> DataFrame:
        """Split ``list_files`` output into ``PARTS_SCHEMA`` rows. A bad file gets one fault row."""
        last_byte = greatest(col("size_bytes") - 1, lit(0))
        start_offsets = sequence(lit(0), last_byte, lit(self.part_bytes))
        ranges = _repartition_parts(
            files.select(*_FILE_FIELDS, explode(start_offsets).alias("entry"))
        )
        scans = map_partitions(ranges, self._survey_ranges, _PART_SCAN_SCHEMA)
        scans_by_file = scans.repartition("uri").sortWithinPartitions("uri")
        return map_partitions(scans_by_file, self._link_files, PARTS_SCHEMA)

    def read(
        self,
        parts: DataFrame,
        func: Callable[[dict, PartReader], Iterable],
        schema: pa.Schema,
    ) -> DataFrame:
        """Return the rows produced by ``func(part, reader)`` for each part that has records."""

        def read_partition(rows: Iterator[dict]) -> Iterator[tuple]:
            for part in rows:
                with self._open(part["uri"]) as (raw, is_gzip):
                    bounds = part["entry"], part["exit"]
                    yield from func(
                        part, PartReader(raw, part["size_bytes"], is_gzip, *bounds)
                    )

        return map_partitions(
            _repartition_parts(parts.where(isnotnull("entry"))), read_partition, schema
        )

    def pieces(self, parts: DataFrame, chunk_chars: int) -> DataFrame:
        """Read the parts that have records as text chunks with ``CHUNKS_SCHEMA``."""

        def read_chunks(part: dict, reader: PartReader) -> Iterator[tuple]:
            file_metadata = itemgetter(*CHUNKS_SCHEMA.names[:-2])(part)
            for record_offset, text in decode_text_chunks(
                (span.data for span in reader.spans()), chunk_chars
            ):
                yield *file_metadata, part["records_before"] + record_offset, text

        return self.read(parts, read_chunks, CHUNKS_SCHEMA)

    @contextmanager
    def _open(self, uri: str) -> Iterator[tuple]:
        with self.storage.open(uri) as raw:
            yield raw, raw.read(len(GZIP_MAGIC)) == GZIP_MAGIC

    def _survey(
        self, uri: str, size: int, start: int, is_entry: bool
    ) -> _PartScanResult:
        """Scan the part at ``start`` if ``is_entry``, else the first candidate at or after it."""
        limit = min(start - start % self.part_bytes + self.part_bytes, size)
        with self._open(uri) as (raw, is_gzip):
            compression = "gzip" if is_gzip else "plain"
            if size and not (is_gzip or self.accept_plain):
                return _PartScanResult(compression, "not_gzip", "no gzip header", start)
            offset = (
                find_candidate_member_offset(raw, start, limit, size)
                if is_gzip and not is_entry
                else start
            )
            if offset is None:
                return _PartScanResult(compression)
            return _scan_part(
                PartReader(raw, size, is_gzip, offset, limit), compression, offset
            )

    def _survey_ranges(self, ranges: Iterator[dict]) -> Iterator[tuple]:
        for source_file, size, uri, start in map(
            itemgetter(*_FILE_FIELDS, "entry"), ranges
        ):
            yield source_file, size, uri, *self._survey(
                uri, size, start, is_entry=start == 0
            )

    def _chain(
        self, uri: str, size: int, candidates: dict[int, _PartScanResult]
    ) -> list[_PartScanResult]:
        """Resolve a file's contiguous parts from offset 0 to EOF or the first corrupt member."""
        parts = [candidates[0]]
        while (offset := parts[-1].exit) is not None and offset < size:
            parts.append(
                candidates.get(offset) or self._survey(uri, size, offset, is_entry=True)
            )
        return parts

    def _link_files(self, scans: Iterator[dict]) -> Iterator[tuple]:
        for (source_file, size, uri), rows in groupby(scans, itemgetter(*_FILE_FIELDS)):
            candidates = {
                row["entry"]: _PartScanResult(
                    *itemgetter(*_PartScanResult._fields)(row)
                )
                for row in rows
            }
            parts = self._chain(uri, size, candidates)
            status = next((part for part in reversed(parts) if part.fault), parts[0])
            file_metadata = (
                source_file,
                size,
                uri,
                status.packing,
                status.fault,
                status.detail,
            )
            data_offset = record_offset = 0
            for part in [] if status.fault else parts:
                if part.n_records:
                    yield *file_metadata, part.entry, part.exit, data_offset, record_offset
                data_offset += part.data_bytes
                record_offset += part.n_records
            if not record_offset:
                yield *file_metadata, None, None, 0, 0


def _repartition_parts(parts: DataFrame) -> DataFrame:
    """Repartition explicitly, since the small size of part metadata understates the read cost."""
    return parts.repartition(get_shuffle_partitions(parts.sparkSession), "uri", "entry")
