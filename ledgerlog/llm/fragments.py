"""Tokenize each distinct word once by splitting at safe token boundaries and caching fragments."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlog.llm.arrays import gather, lengths_to_offsets, flatten_list_array
from ledgerlog.llm.texts import WHITE_SPACE, Texts, binary_array

CACHED_FRAGMENTS = 1 << 20

_ENTRY_SCHEMA = pa.schema({"fragment": pa.binary(), "ids": pa.list_(pa.int32())})
_PAGE_ENTRIES = 1 << 14
_MAX_CACHED_FRAGMENT_BYTES = 64
_LETTERS = string.ascii_letters.encode()
_STOPS = b".,;:!?#$%&*"
_BEFORE_SPACE, _BEFORE_STOP = 1, 2
_FRAGMENT_END_FLAGS = bytes(
    _BEFORE_SPACE * (byte > ord(" ")) + _BEFORE_STOP * (byte in _LETTERS)
    for byte in range(256)
)
_FRAGMENT_START_FLAGS = bytes(
    _BEFORE_SPACE * (byte in WHITE_SPACE) + _BEFORE_STOP * (byte in _STOPS)
    for byte in range(256)
)


def fragment_offsets(texts: Texts) -> np.ndarray:
    """Return the byte offsets of fragment boundaries.

    Texts are split before whitespace that follows non-whitespace, and between a letter and a
    punctuation mark in ``_STOPS``. This suits tokenizers that pre-tokenize text into runs of
    letters, digits and other symbols, each optionally with leading whitespace.
    """
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = (
        texts.translated(_FRAGMENT_END_FLAGS)[:-1]
        & texts.translated(_FRAGMENT_START_FLAGS)[1:]
    )
    # Non-ASCII whitespace has UTF-8 lead byte C2, E1, E2 or E3; never split after such characters.
    is_boundary.put(np.flatnonzero(texts.data == 0xC2) + 2, False, mode="clip")
    is_boundary.put(np.flatnonzero(texts.data - 0xE1 <= 2) + 3, False, mode="clip")
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class FragmentCache:
    """Caching wrapper for ``encode_fn``, which maps strings to an Arrow array of token id lists.

    Only the first ``capacity`` short fragments are cached, as frequent ones tend to appear early.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], pa.Array],
        capacity: int = CACHED_FRAGMENTS,
        split_fn: Callable[[Texts], np.ndarray] = fragment_offsets,
    ):
        self._encode_new = encode_fn
        self._capacity = capacity
        self._cut = split_fn
        self._pages = [pa.record_batch([[], []], schema=_ENTRY_SCHEMA)]

    def _remember(self, entries: pa.RecordBatch) -> None:
        free_slots = self._capacity - sum(map(len, self._pages))
        is_cacheable = (
            pc.binary_length(entries["fragment"]).to_numpy()
            <= _MAX_CACHED_FRAGMENT_BYTES
        )
        page = entries.take(np.flatnonzero(is_cacheable)[:free_slots])
        if len(self._pages[-1]) < _PAGE_ENTRIES:
            page = pa.concat_batches([self._pages.pop(), page])
        self._pages.append(page)

    def _look_up(self, unique_fragments: pa.Array) -> pa.Array:
        cached = pa.chunked_array(page["fragment"] for page in self._pages)
        query_indices = pc.index_in(cached, unique_fragments).fill_null(-1).to_numpy()
        page_offsets = lengths_to_offsets([len(page) for page in self._pages])
        id_chunks = [
            page["ids"].take(
                np.flatnonzero(query_indices[start : start + len(page)] >= 0)
            )
            for start, page in zip(page_offsets, self._pages)
        ]
        hits = query_indices[query_indices >= 0]
        result_indices = np.full(len(unique_fragments), -1)
        result_indices[hits] = np.arange(len(hits))
        misses = np.flatnonzero(result_indices < 0)
        result_indices[misses] = len(hits) + np.arange(len(misses))

        for offset in range(0, len(misses), _PAGE_ENTRIES):
            uncached = unique_fragments.take(misses[offset : offset + _PAGE_ENTRIES])
            strings = [
                raw.decode(errors="replace")
                for raw in uncached.to_numpy(zero_copy_only=False)
            ]
            id_chunks.append(self._encode_new(strings))
            self._remember(
                pa.record_batch([uncached, id_chunks[-1]], schema=_ENTRY_SCHEMA)
            )
        return pa.concat_arrays(id_chunks).take(result_indices)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts and return the per-text offsets and the flat array of token ids."""
        boundaries = self._cut(texts)
        encoded = binary_array(texts.data, boundaries).dictionary_encode()
        entry_offsets, entry_ids = flatten_list_array(self._look_up(encoded.dictionary))
        codes = encoded.indices.to_numpy()
        starts = entry_offsets.astype(np.int32)
        lengths = np.diff(entry_offsets).astype(np.int32)
        token_ids, offsets = gather(entry_ids.to_numpy(), starts[codes], lengths[codes])
        return offsets[np.searchsorted(boundaries, texts.offsets)], token_ids
