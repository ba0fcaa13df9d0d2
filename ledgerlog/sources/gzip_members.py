"""Locate gzip members and recover readable data from corrupt files."""

import re
import sys
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Member header: the gzip magic number, the deflate method, and flags with no reserved bits set.
_HEADER = re.compile(rb"(?=\x1f\x8b\x08[\x00-\x1f])")
_HEADER_BYTES = 4
_BLOCK_BYTES = 4096

# A false-positive header match almost always fails before decompressing to this many bytes.
_PROBE_BYTES = 256


class Member(NamedTuple):
    """A gzip member's byte range. A complete member has no missing data but may be corrupt."""

    start: int
    end: int
    is_complete: bool


def _inflate(stream: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """Decompress a member, yielding all recoverable bytes before raising any error.

    On success, ``stream`` is positioned just after the member.
    """
    stream.seek(start)
    inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
    while not inflater.eof:
        if not (compressed := stream.read(min(_BLOCK_BYTES, end - stream.tell()))):
            raise EOFError
        saved_inflater = inflater.copy()
        try:
            yield inflater.decompress(compressed)
        except zlib.error:
            # A failed call returns no output, so retry byte by byte up to the corruption.
            yield from (saved_inflater.decompress(bytes([byte])) for byte in compressed)
            raise
    stream.seek(stream.tell() - len(inflater.unused_data))


def _find_header_offsets(stream: BinaryIO, start: int, size: int) -> Iterator[int]:
    for block_offset in range(start, size, _BLOCK_BYTES):
        stream.seek(block_offset)
        for match in _HEADER.finditer(stream.read(_BLOCK_BYTES + _HEADER_BYTES - 1)):
            yield block_offset + match.start()


def _try_read_member(stream: BinaryIO, start: int, size: int) -> Member | None:
    """Return the member at ``start``, or None. A corrupt member's end is unknown and set to 0."""
    decompressed_size = 0
    try:
        for block in _inflate(stream, start, size):
            decompressed_size += len(block)
    except (EOFError, zlib.error) as error:
        is_trailer_mismatch = bool(
            re.search("incorrect (data|length) check", str(error))
        )
        is_member = is_trailer_mismatch or decompressed_size >= _PROBE_BYTES
        return Member(start, 0, is_trailer_mismatch) if is_member else None
    return Member(start, stream.tell(), True)


def find_candidate_member_offset(
    stream: BinaryIO, start: int, limit: int, size: int
) -> int | None:
    """Return the first header offset in ``[start, limit)`` that passes a decompression probe."""
    for offset in _find_header_offsets(stream, start, limit):
        if offset >= limit:
            break
        if _try_read_member(stream, offset, min(offset + _BLOCK_BYTES, size)):
            return offset
    return None


def _is_padding(stream: BinaryIO, start: int, end: int) -> bool:
    stream.seek(start)
    blocks = (
        stream.read(min(_BLOCK_BYTES, end - pos))
        for pos in range(start, end, _BLOCK_BYTES)
    )
    return not any(map(any, blocks))


def find_contiguous_runs(stream: BinaryIO, size: int) -> list[list[Member]]:
    """Group members into contiguous runs, with data loss only between runs or after the last."""
    members = []
    for start in _find_header_offsets(stream, 0, size):
        previous_end = members[-1].end if members else 0
        if start >= previous_end:
            member = _try_read_member(stream, start, size)
            if member or start == previous_end:
                members.append(member or Member(start, 0, False))

    runs = [[]]
    for member, next_start in zip(members, [*(m.start for m in members[1:]), size]):
        end = member.end or next_start
        is_contiguous = member.is_complete and _is_padding(stream, end, next_start)
        runs[-1].append(Member(member.start, end, is_contiguous))
        if not is_contiguous:
            runs.append([])
    return [run for run in runs if run]


def inflate_run(stream: BinaryIO, run: list[Member]) -> Iterator[bytes]:
    """Yield the recoverable decompressed bytes of a run from ``find_contiguous_runs``."""
    for member in run:
        with suppress(EOFError, zlib.error):
            yield from _inflate(stream, member.start, member.end)
