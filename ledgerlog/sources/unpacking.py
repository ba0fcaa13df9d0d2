"""Decompress and decode log files on executors.

Spark's text reader can skip corrupt archives but does not report them, and it also skips files on
transient storage errors. An audit must account for every skipped file, so archives are read here
instead. Storage errors are not caught: they fail the task so that Spark retries it.
"""

import codecs
import gzip
import io
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle

from ledgerlog.functions.log_format import RECORD_BOUNDARY, TIMESTAMP, WHITE_SPACE
from ledgerlog.sources.gzip_members import inflate_run, find_contiguous_runs
from ledgerlog.sources.storage import Storage

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One row per text chunk. A file with no text to emit gets one row without text.
CHUNKS_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "size_bytes": pa.int64(),
        "packing": pa.string(),
        "fault": pa.string(),
        "detail": pa.string(),
        "records_before": pa.int64(),
        "text": pa.string(),
    }
)

GZIP_MAGIC = b"\x1f\x8b"

_BLOCK_BYTES = 32 * 1024
_BOUNDARY = re.compile(RECORD_BOUNDARY)
_RECORD_START = re.compile(TIMESTAMP)

# ``surrogateescape`` maps invalid UTF-8 bytes to these code points, which valid text never contains.
_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")


@dataclass(frozen=True)
class LogFile:
    """A log file whose ``open`` callable returns a new stream at offset 0 on each call."""

    source_file: str
    size_bytes: int
    open: Callable[[], BinaryIO]

    def is_gzip(self) -> bool:
        """Return whether the file starts with the gzip magic bytes, regardless of its name."""
        with self.open() as raw:
            return raw.read(len(GZIP_MAGIC)) == GZIP_MAGIC

    def blocks(self) -> Iterator[bytes]:
        """Yield decompressed blocks. On corruption, yield the preceding data before raising."""
        with self.open() as raw:
            stream = gzip.GzipFile(fileobj=raw, mode="rb") if self.is_gzip() else raw
            while block := stream.read1(_BLOCK_BYTES):
                yield block


def _decode_blocks(blocks: Iterable[bytes], errors: str = "strict") -> Iterator[str]:
    decoder = io.IncrementalNewlineDecoder(
        codecs.getincrementaldecoder("utf-8")(errors), True
    )
    for block in blocks:
        yield decoder.decode(block)
    yield decoder.decode(b"", True)


def _validate_file(
    file: LogFile, max_chars: int
) -> tuple[str | None, str | None, str | None]:
    """Read a file and return ``(fault, detail, text)``. Text is None if invalid or too long."""
    blocks, buffer, length = file.blocks(), [], 0
    try:
        try:
            for text in _decode_blocks(blocks):
                length += len(text)
                if length <= max_chars:
                    buffer.append(text)
        except UnicodeDecodeError as error:
            # Drain the stream to check whether archive corruption caused the decode error.
            for _ in blocks:
                pass
            return "bad_text", f"not UTF-8: {error.reason}", None
    except EOFError as error:
        return "truncated", str(error), None
    except (gzip.BadGzipFile, zlib.error) as error:
        return "bad_checksum" if "CRC" in str(error) else "corrupt", str(error), None
    return None, None, "".join(buffer) if length <= max_chars else None


def _chunk_records(
    texts: Iterable[str], chunk_chars: int, cut_off: bool
) -> Iterator[tuple[int, str]]:
    """Regroup text at record boundaries, yielding ``(record_offset, chunk)`` pairs."""
    record_offset = 0
    buffer = []
    length = 0
    limit = chunk_chars
    for text in texts:
        buffer.append(text)
        length += len(text)
        if length > limit:
            *records, partial_record = _BOUNDARY.split("".join(buffer))
            if records:
                yield record_offset, "\n".join(records) + "\n"
                record_offset += len(records) - (not records[0].strip(WHITE_SPACE))
            buffer = [partial_record]
            length = len(partial_record)
            limit = max(chunk_chars, 2 * length)
    remainder = "".join(buffer)
    yield record_offset, _drop_incomplete_record(remainder) if cut_off else remainder


def decode_text_chunks(
    blocks: Iterable[bytes], chunk_chars: int
) -> Iterator[tuple[int, str]]:
    """Decode valid UTF-8 into ``(record_offset, chunk)`` pairs, split at record boundaries."""
    return _chunk_records(_decode_blocks(blocks), chunk_chars, cut_off=False)


def _drop_incomplete_record(text: str) -> str:
    """Drop the last record unless it is terminated by a blank line."""
    complete_lines = text[: text.rfind("\n") + 1]
    if complete_lines.endswith("\n\n"):
        return complete_lines
    return text[: max((match.end() for match in _BOUNDARY.finditer(text)), default=0)]


def _recover_records(file: LogFile, chunk_chars: int) -> Iterator[tuple[int, str]]:
    """Yield each intact record of a corrupt file with the number of records found before it."""
    record_offset = 0
    with file.open() as raw:
        segments = [(file.blocks(), False, False)]
        if file.is_gzip():
            segments = [
                (inflate_run(raw, run), run[0].start > 0, not run[-1].is_complete)
                for run in find_contiguous_runs(raw, file.size_bytes)
            ]
        for blocks, follows_gap, is_truncated in segments:
            for _, chunk in _chunk_records(
                _decode_blocks(blocks, "surrogateescape"), chunk_chars, is_truncated
            ):
                *complete_records, last_record = _BOUNDARY.split(chunk)
                for record in [
                    *(f"{text}\n" for text in complete_records),
                    last_record,
                ]:
                    is_missing_header = follows_gap and not _RECORD_START.match(record)
                    if not is_missing_header and not _ESCAPED_BYTE.search(record):
                        yield record_offset, record
                    record_offset += bool(record.strip(WHITE_SPACE))


@dataclass(frozen=True)
class Unpacker:
    """Maps batches of files to ``CHUNKS_SCHEMA`` batches, buffering about one chunk at a time.

    Attributes:
        storage: Storage client used to open files whose content is not passed inline.
        piece_chars: Character count above which text is split into multiple chunks.
        accept_plain: Read non-gzip files as plain text instead of reporting a fault.
        salvage: Emit the recoverable records of invalid files, and no text for valid files.
    """

    storage: Storage
    piece_chars: int
    accept_plain: bool = False
    salvage: bool = False

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, length = [], 0
        for batch in batches:
            for file in batch.to_pylist():
                for row in self._rows(**file):
                    rows.append(row)
                    length += len(row[0]) + len(row[-1] or "")
                    if length > self.piece_chars:
                        yield pa.record_batch(list(zip(*rows)), schema=CHUNKS_SCHEMA)
                        rows, length = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=CHUNKS_SCHEMA)

    def _locate(
        self,
        source_file: str,
        size_bytes: int,
        content: bytes | None = None,
        uri: str = "",
    ) -> LogFile:
        """Build a ``LogFile`` from ``content`` or ``uri``, streaming large files from storage."""
        if uri:
            if size_bytes > self.piece_chars:
                return LogFile(source_file, size_bytes, partial(self.storage.open, uri))
            with self.storage.open(uri) as raw:
                content = raw.read()
        return LogFile(source_file, size_bytes, partial(io.BytesIO, content))

    def _rows(
        self, source_file: str, size_bytes: int, is_log: bool, **source_kwargs
    ) -> Iterator[tuple]:
        if not is_log:
            yield source_file, size_bytes, None, None, None, 0, None
            return
        file = self._locate(source_file, size_bytes, **source_kwargs)
        is_gzip = file.is_gzip()
        if is_gzip or self.accept_plain or size_bytes == 0:
            fault, detail, full_text = _validate_file(file, self.piece_chars)
        else:
            fault = "not_gzip"
            detail = "no gzip header"
            full_text = None

        should_emit_text = fault is not None if self.salvage else fault is None
        if not should_emit_text:
            chunks = [(0, None)]
        elif full_text is not None:
            chunks = [(0, full_text)]
        elif fault is None:
            chunks = decode_text_chunks(file.blocks(), self.piece_chars)
        else:
            chunks = _recover_records(file, self.piece_chars)

        compression = "gzip" if is_gzip else "plain"
        for record_offset, text in chunks:
            yield source_file, size_bytes, compression, fault, detail, record_offset, text
