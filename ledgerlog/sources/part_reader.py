"""Read one split of a plain-text or multi-member gzip log file, independently of earlier splits.

A file's *data* is its content, decompressed if gzipped. A split owns the records whose preceding
line terminator falls within its data range, so it never reads backwards. It reads into subsequent
splits to finish its last record. Memory usage is independent of record and member size.
"""

import codecs
import math
import re
import sys
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

from pyspark import cloudpickle

from ledgerlog.functions.log_format import TIMESTAMP, WHITE_SPACE

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 32 * 1024

# Dates may use any Unicode digits, so byte matches are only candidates, validated after decoding.
_DATE_BYTE = rb"[-0-9\x80-\xff]"
_CANDIDATE_RECORD_START = re.compile(rb"[\r\n](%b{10,34}T[0-9:.]+Z)" % _DATE_BYTE)
_PARTIAL_RECORD_START = re.compile(rb"[\r\n]%b{0,34}(?:T[0-9:.]*)?" % _DATE_BYTE)
_TIMESTAMP = re.compile(TIMESTAMP)


def read_data_blocks(
    stream: BinaryIO, start: int, size: int, is_gzip: bool
) -> Iterator[tuple[int | None, bytes]]:
    """Yield ``(member offset, data block)`` from ``start`` on. The offset is None for plain text.

    Reading stops at ``size``, so reads are repeatable even while the file is being appended to.

    Raises:
        EOFError: If a member is truncated.
        zlib.error: If a member is corrupt, or there are non-zero bytes between members.
    """
    stream.seek(start)
    blocks = iter(lambda: stream.read(min(_BLOCK_BYTES, size - stream.tell())), b"")
    if not is_gzip:
        yield from ((None, block) for block in blocks)
        return
    inflater = member = None
    for compressed in blocks:
        while compressed := compressed if inflater else compressed.lstrip(b"\0"):
            if not inflater:
                inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
                member = stream.tell() - len(compressed)
            yield member, inflater.decompress(compressed, _BLOCK_BYTES)
            while inflater.unconsumed_tail and not inflater.eof:
                yield member, inflater.decompress(
                    inflater.unconsumed_tail, _BLOCK_BYTES
                )
            compressed = inflater.unused_data
            inflater = None if inflater.eof else inflater
    if inflater:
        raise EOFError("the last gzip member is cut off")


class RecordStart(NamedTuple):
    """A record's offset in the split's data, its gzip member, and its offset in that member's data."""

    offset: int
    member: int | None
    member_skip: int | None
    timestamp: str | None


class Span(NamedTuple):
    """A block of a split's record data, with its end offset and the record starts found with it."""

    data: bytes
    end: int
    starts: list[RecordStart]


def _get_resolved_length(data: bytes) -> int:
    """Return the length of the prefix whose record boundaries do not depend on further input."""
    line_end = max(data.rfind(b"\n"), data.rfind(b"\r"), 0)
    return line_end if _PARTIAL_RECORD_START.fullmatch(data, line_end) else len(data)


def _find_timestamps(data: bytes, offset: int) -> list[tuple[int, str]]:
    candidates = (
        (offset + match.start(1), match[1].decode(errors="replace"))
        for match in _CANDIDATE_RECORD_START.finditer(data)
    )
    return [start for start in candidates if _TIMESTAMP.fullmatch(start[1])]


class PartReader:
    """Reader for the split from ``entry`` to ``limit``.

    For gzip, the split ends at the first member starting at or after ``limit``. Once ``spans`` is
    exhausted, ``exit`` is the next split's start offset and ``data_bytes`` is the uncompressed
    length of this split's data range.
    """

    def __init__(
        self, stream: BinaryIO, size: int, is_gzip: bool, entry: int, limit: int
    ):
        self._source = read_data_blocks(stream, entry, size, is_gzip)
        self._is_first, self._limit = entry == 0, limit
        self._members = deque([(0, None)])
        self.exit = size if is_gzip else min(limit, size)
        self.data_bytes = math.inf if is_gzip else self.exit - entry

    def _blocks(self) -> Iterator[bytes]:
        offset = 0
        for member, block in self._source:
            if member != self._members[-1][1]:
                self._members.append((offset, member))
                if self._limit <= member < self.exit:
                    self.exit, self.data_bytes = member, offset
            offset += len(block)
            yield block
        self.data_bytes = min(self.data_bytes, offset)

    def _decided_blocks(self) -> Iterator[tuple[int, bytes, list[tuple[int, str]]]]:
        """Yield ``(offset, data, record starts)``, buffering so no record start spans two blocks."""
        # Prepend a newline so the file's first line is matched like any other.
        offset, remainder = (-1, b"\n") if self._is_first else (0, b"")
        for block in chain(self._blocks(), [None]):
            data = remainder + (block or b"")
            length = len(data) if block is None else _get_resolved_length(data)
            data, remainder = data[:length], data[length:]
            yield max(offset, 0), data[offset < 0 :], _find_timestamps(data, offset)
            offset += length

    def _start(self, offset: int, timestamp: str | None) -> RecordStart:
        while len(self._members) > 1 and self._members[1][0] <= offset:
            self._members.popleft()
        member_start, member = self._members[0]
        return RecordStart(
            offset, member, None if member is None else offset - member_start, timestamp
        )

    def spans(self) -> Iterator[Span]:
        """Yield all bytes of the split's records, including leading whitespace in the first split."""
        in_owned_range = in_leading_whitespace = self._is_first
        prefix_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for offset, data, starts in self._decided_blocks():
            owned_starts = [start for start in starts if start[0] <= self.data_bytes]
            boundaries = [*(start - offset for start, _ in starts), len(data)]
            low = 0 if in_owned_range else boundaries[0]
            high = boundaries[len(owned_starts)]
            in_owned_range = in_owned_range or bool(owned_starts)
            is_last = len(owned_starts) < len(starts)
            if in_leading_whitespace:
                if prefix_decoder.decode(data[: boundaries[0]]).strip(WHITE_SPACE):
                    owned_starts.insert(0, (0, None))
                in_leading_whitespace = not owned_starts
            if in_owned_range:
                yield Span(
                    data[low:high],
                    offset + high,
                    [self._start(*start) for start in owned_starts],
                )
            if is_last or (
                not in_owned_range and offset + len(data) >= self.data_bytes
            ):
                return
