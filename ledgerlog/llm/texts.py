"""Store a task's texts in one contiguous byte array for vectorized tokenization and hashing."""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from ledgerlog.llm.arrays import gather, list_array, lengths_to_offsets, concat_ranges
from ledgerlog.llm.hashing import xxh64

WHITE_SPACE = b"\t\n\v\f\r "
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum()).translate(
    None, WHITE_SPACE
)


def build_byte_class_table(
    separators: Iterable[int], *extra_classes: Iterable[int]
) -> bytes:
    """Build a lookup table for ``Texts.words``: separators are class 0, unlisted bytes class 1."""
    table = bytearray([1]) * 256
    for class_id, members in [(0, separators), *enumerate(extra_classes, 2)]:
        for byte in members:
            table[byte] = class_id
    return bytes(table)


NON_WHITESPACE = build_byte_class_table(WHITE_SPACE)
LETTERS_AND_DIGITS = build_byte_class_table(WHITE_SPACE + PUNCTUATION)
WORDS_AND_PUNCTUATION = build_byte_class_table(WHITE_SPACE, PUNCTUATION)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from slices of ``data``, which may overlap."""
    return binary_array(*gather(data, starts, ends - starts))


class Words(NamedTuple):
    """Words as slices of ``data``; text ``n`` contains words ``offsets[n]:offsets[n + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the XXH64 hash of each word."""
        return xxh64(self.data, self.starts, self.ends)

    def lists(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Build an Arrow list array from ranges of consecutive words."""
        indices = concat_ranges(start_indices, counts)
        words = slice_array(self.data, self.starts[indices], self.ends[indices])
        return list_array(lengths_to_offsets(counts), words)


class Texts(NamedTuple):
    """Concatenated texts; text ``n`` is ``data[offsets[n]:offsets[n + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets.astype(np.int64) - offsets[0])

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def lower(self) -> Self:
        """Return the texts with ASCII letters lowercased."""
        return self._replace(data=self.translated(bytes(range(256)).lower()))

    def words(self, class_table: bytes) -> Words:
        """Split into maximal runs of one non-separator class; see ``build_byte_class_table``."""
        byte_classes = self.translated(class_table)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.offsets] = True
        in_word = byte_classes > 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))
