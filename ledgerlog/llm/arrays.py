"""Helpers for task-local ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Long arrays are processed in tiles that fit in the CPU cache.
TILE = 1 << 15

_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert ``n`` row lengths to ``n + 1`` offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given integer ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a list into slices whose total size, excluding their last item, is below ``limit``."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(start, end) for start, end in pairwise(boundaries)]


def gather(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Copy ranges of ``values`` into a contiguous array and return it with its offsets."""
    offsets = lengths_to_offsets(lengths)
    gathered = np.empty(offsets[-1], values.dtype)
    tile_bounds = np.searchsorted(offsets[:-1], np.arange(0, offsets[-1] + TILE, TILE))
    for low, high in pairwise(np.unique(tile_bounds).tolist()):
        indices = concat_ranges(starts[low:high], lengths[low:high])
        values.take(indices, out=gathered[offsets[low] : offsets[high]], mode="clip")
    return gathered, offsets


def list_array(offsets: np.ndarray, values) -> pa.Array:
    """Build an Arrow list array from offsets and values."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and values of an Arrow list array, treating null lists as empty."""
    return (
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


class Minimizers(NamedTuple):
    """Runs of consecutive windows that share a minimizer. Positions are relative to the row."""

    row: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray
    position: np.ndarray
    hash: np.ndarray


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin, by upper 32 bits, of each sliding window of ``width`` hashes."""
    keys = (hashes & _HIGH_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys.astype(np.uint32)


def select_minimizers(
    values: np.ndarray,
    offsets: np.ndarray,
    hash_grams: Callable[[np.ndarray, int], np.ndarray],
    gram: int,
    window: int,
) -> Minimizers:
    """Select the minimum-hash n-gram of length ``gram`` in each sliding ``window`` of a row.

    Selection depends only on a window's contents, so identical windows get the same minimizer.
    """
    tile_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for tile_start in range(0, len(values) - window + 1, TILE):
        hashes = hash_grams(values[tile_start : tile_start + TILE + window - 1], gram)
        selected = _leftmost_minima(hashes, window - gram + 1)
        run_starts = run_offsets(selected)[:-1]
        selected = selected[run_starts].astype(np.int64)
        tile_results.append(
            (tile_start + run_starts, tile_start + selected, hashes[selected])
        )
    run_starts, positions, hashes = map(np.concatenate, zip(*tile_results))

    # Tiles ignore row boundaries: merge runs split across tiles, and split runs that span rows.
    limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.concatenate(
        [run_starts[run_offsets(positions)[:-1]], offsets, limits]
    )
    boundaries.sort(kind="stable")
    starts, ends = boundaries[:-1], boundaries[1:]
    rows = np.searchsorted(offsets[:-1], starts, "right") - 1
    is_valid = (starts < ends) & (starts < limits[rows])
    starts = starts[is_valid]
    ends = ends[is_valid]
    rows = rows[is_valid]
    run_idx = np.searchsorted(run_starts, starts, "right") - 1
    base = offsets[rows]
    return Minimizers(
        rows, starts - base, ends - starts, positions[run_idx] - base, hashes[run_idx]
    )
