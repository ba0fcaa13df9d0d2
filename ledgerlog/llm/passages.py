"""Build passages from spans of duplicate chunks: extend, merge, and trim to word boundaries.

Scans are vectorized across all spans in a batch. Python loops once per byte of the longest scan,
which is bounded by the chunk sizes, rather than once per document or span.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerlog.llm.arrays import list_array, offsets_to_row_indices, flatten_list_array
from ledgerlog.llm.texts import NON_WHITESPACE, Texts

# Maximum bytes trimmed to reach a word boundary or, as a fallback, a UTF-8 character boundary.
_WORD_BYTES = 32
_MAX_CONTINUATION_BYTES = 3

_IS_WORD_BYTE = np.frombuffer(NON_WHITESPACE, bool)
_IS_CONTINUATION_BYTE = np.arange(256) >> 6 == 0b10


class _Stretches(NamedTuple):
    """Byte spans within a batch, ordered by ``rows``."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def at_least(self, min_length: int) -> "_Stretches":
        return _Stretches(
            *(column[self.ends - self.starts >= min_length] for column in self)
        )


def _count_steps_while(
    predicate: Callable[[np.ndarray, int], np.ndarray], limits: np.ndarray
) -> np.ndarray:
    """Count the steps each scan takes before ``predicate`` fails, capped by ``limits``."""
    counts = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(limits > 0)
    step = 0
    while len(active):
        active = active[predicate(active, step)]
        counts[active] = step = step + 1
        active = active[limits[active] > step]
    return counts


def _extend_spans(texts: Texts, spans: _Stretches, context: Texts) -> _Stretches:
    """Extend both ends of each span while the text matches the earlier occurrence's ``context``."""
    (data, offsets), (rows, starts, ends) = texts, spans
    # Each span's left and right context are stored consecutively in ``context``.
    splits = context.offsets[1::2]
    lengths = np.diff(context.offsets)
    n_left = _count_steps_while(
        lambda idx, step: data[starts[idx] - 1 - step]
        == context.data[splits[idx] - 1 - step],
        np.minimum(lengths[0::2], starts - offsets[rows]),
    )
    n_right = _count_steps_while(
        lambda idx, step: data[ends[idx] + step] == context.data[splits[idx] + step],
        np.minimum(lengths[1::2], offsets[rows + 1] - ends),
    )
    return _Stretches(rows, starts - n_left, ends + n_right)


def _merge_spans(spans: _Stretches) -> _Stretches:
    """Merge overlapping or adjacent spans within each row."""
    rows = spans.rows
    starts = np.sort(spans.starts)
    ends = np.sort(spans.ends)
    is_gap = np.ones(len(rows) + 1, bool)
    is_gap[1:-1] = (ends[:-1] < starts[1:]) | (rows[:-1] != rows[1:])
    return _Stretches(rows[is_gap[:-1]], starts[is_gap[:-1]], ends[is_gap[1:]])


def _trim_to_word_boundaries(texts: Texts, spans: _Stretches) -> _Stretches:
    """Trim spans so that removing them neither splits a word nor joins two words."""
    (data, offsets), (rows, starts, ends) = texts, spans
    text_starts = offsets[rows]
    text_ends = offsets[rows + 1]

    def scan(
        byte_class: np.ndarray, positions: np.ndarray, stride: int, limits: np.ndarray
    ) -> np.ndarray:
        return _count_steps_while(
            lambda idx, step: byte_class[data[positions[idx] + stride * step]], limits
        )

    limits = (text_ends - starts) * (
        (starts > text_starts) & _IS_WORD_BYTE[data[starts - 1]]
    )
    word_limits = limits.clip(max=_WORD_BYTES + 1)
    word_bytes = scan(_IS_WORD_BYTE, starts, 1, word_limits)
    char_bytes = scan(
        _IS_CONTINUATION_BYTE, starts, 1, limits.clip(max=_MAX_CONTINUATION_BYTES)
    )
    starts = starts + np.where(word_bytes < word_limits, word_bytes + 1, char_bytes)

    limits = (ends - text_starts) * (
        (ends < text_ends) & _IS_WORD_BYTE[data.take(ends, mode="clip")]
    )
    word_limits = np.minimum(limits, ends - starts + 1).clip(max=_WORD_BYTES + 1)
    word_bytes = scan(_IS_WORD_BYTE, ends - 1, -1, word_limits)
    char_bytes = scan(
        _IS_CONTINUATION_BYTE, ends, -1, limits.clip(max=_MAX_CONTINUATION_BYTES)
    )
    return _Stretches(
        rows, starts, ends - np.where(word_bytes < word_limits, word_bytes, char_bytes)
    )


def find_passage_spans(
    texts: pa.Array, boundaries: pa.Array, min_bytes: int
) -> pa.Array:
    """Return the sorted byte spans of each text's passages of at least ``min_bytes``.

    A text's ``boundaries`` alternate between span starts and ends. Each has a byte offset (``place``)
    and its context in the earlier text (``beyond``). A text without boundaries may be null.
    """
    batch, (offsets, flat) = Texts.of(texts.fill_null(b"")), flatten_list_array(
        boundaries
    )
    rows = offsets_to_row_indices(offsets)
    positions = batch.offsets[rows] + flat.field("place").to_numpy()
    spans = _Stretches(rows[0::2], positions[0::2], positions[1::2])
    spans = _merge_spans(_extend_spans(batch, spans, Texts.of(flat.field("beyond"))))
    rows, *bounds = _trim_to_word_boundaries(batch, spans.at_least(min_bytes)).at_least(
        1
    )
    relative_bounds = [
        (bound - batch.offsets[rows]).astype(np.int32) for bound in bounds
    ]
    passages = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    return list_array(np.searchsorted(rows, np.arange(len(texts) + 1)), passages)
