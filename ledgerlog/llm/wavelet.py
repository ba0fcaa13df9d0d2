"""Wavelet matrix: a self-indexing sequence of ids stored as bit planes.

Plane 0 holds each id's most significant bit. The ids are then stably partitioned, zeros first, and
the next plane holds the next bit in that order (Claude, Navarro and Ordóñez, "The Wavelet Matrix",
2015). Rank maps an id's position in one plane to its position in the next; select is the inverse.
"""

from typing import NamedTuple, Self

import numpy as np

from ledgerlog.llm.arrays import TILE, lengths_to_offsets

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), axis=-1, bitorder="little").view(bool)


class BitPlane(NamedTuple):
    """A bit vector in 512-bit blocks, with the count of ones before each block (1/16 overhead)."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        """Pack an array of booleans."""
        packed = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        blocks = packed.view("<u8").reshape(-1, _WORDS_PER_BLOCK)
        return cls(
            blocks,
            lengths_to_offsets(np.bitwise_count(blocks).sum(axis=1)).astype("<u4"),
        )

    def to_bytes(self) -> bytes:
        """Serialize the blocks followed by the rank directory, in little-endian order."""
        return self.blocks.tobytes() + self.ones_before.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> Self:
        """Deserialize the output of ``to_bytes`` as a zero-copy view."""
        n_blocks = len(raw) // (_BLOCK_BITS // 8 + 4)
        blocks = np.frombuffer(raw, "<u8", n_blocks * _WORDS_PER_BLOCK)
        return cls(
            blocks.reshape(n_blocks, -1),
            np.frombuffer(raw, "<u4", offset=blocks.nbytes),
        )

    @property
    def ones(self) -> int:
        """The number of set bits."""
        return int(self.ones_before[-1])

    def bits(self, start: int, end: int) -> np.ndarray:
        """Return the bits in ``[start, end)`` as booleans. ``start`` must be block-aligned."""
        blocks = self.blocks[start // _BLOCK_BITS : end // _BLOCK_BITS + 1]
        return _unpack_bits(blocks).ravel()[: end - start]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64
        )
        masks = (np.uint64(1) << mask_widths.astype(np.uint64)) - np.uint64(1)
        rank_in_block = np.bitwise_count(self.blocks[block] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self.ones_before[block] + rank_in_block

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given 0-based ranks."""
        block_ranks = self.ones_before[:-1].astype(np.int64)
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        is_match = _unpack_bits(self.blocks[unique_blocks]) == bool(bit)
        match_idx = (
            lengths_to_offsets(is_match.sum(axis=1))[inverse]
            + ranks
            - block_ranks[block]
        )
        return _BLOCK_BITS * block + np.flatnonzero(is_match)[match_idx] % _BLOCK_BITS


def _stable_partition(plane: BitPlane, size: int):
    """Yield (tile, positions in the tile, next-plane slice) for each tile's zeros, then ones."""
    n_zeros = size - plane.ones
    for start in range(0, size, TILE):
        end = min(start + TILE, size)
        ones_before = int(plane.ones_before[start // _BLOCK_BITS])
        bits = plane.bits(start, end)
        for mask, target in (
            (~bits, start - ones_before),
            (bits, n_zeros + ones_before),
        ):
            positions = mask.nonzero()[0]
            yield slice(start, end), positions, slice(target, target + len(positions))


class WaveletMatrix(NamedTuple):
    """A sequence of ``size`` ids stored as one plane per bit, most significant first."""

    size: int
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray, n_bits: int) -> Self:
        """Build a wavelet matrix from ``ids``, all of which must be below ``2 ** n_bits``."""
        ids = ids.astype(np.min_scalar_type(2**n_bits - 1))
        buffer, planes = np.empty_like(ids), []
        for bit in reversed(range(n_bits)):
            planes.append(BitPlane.of((ids & (1 << bit)) > 0))
            if bit:
                for tile, positions, target in _stable_partition(planes[-1], len(ids)):
                    ids[tile].take(positions, out=buffer[target], mode="wrap")
                ids, buffer = buffer, ids
        return cls(len(ids), planes)

    def decode(self) -> np.ndarray:
        """Decode all ids in their original order by inverting each partition, last plane first."""
        ids = np.zeros(self.size, np.min_scalar_type(2 ** len(self.planes) - 1))
        ids |= self.planes[-1].bits(0, self.size)
        buffer = np.empty_like(ids)
        for bit, plane in enumerate(self.planes[-2::-1], 1):
            ids[self.size - plane.ones :] |= 1 << bit
            for tile, positions, source in _stable_partition(plane, self.size):
                buffer[tile][positions] = ids[source]
            ids, buffer = buffer, ids
        return ids

    def _descend(self, plane: BitPlane, positions: np.ndarray, bits) -> np.ndarray:
        ranks = plane.rank(positions)
        return np.where(bits, self.size - plane.ones + ranks, positions - ranks)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = (
                plane.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7)
                & 1
            )
            ids = 2 * ids + bits
            positions = self._descend(plane, positions, bits)
        return ids

    def _bits_of(self, token: int) -> list[int]:
        return [token >> bit & 1 for bit in reversed(range(len(self.planes)))]

    def _final_range(self, token: int, start: int, end: int) -> range:
        if not 0 <= token < 2 ** len(self.planes):
            return range(0)
        bounds = np.array([start, end])
        for plane, bit in zip(self.planes, self._bits_of(token)):
            bounds = self._descend(plane, bounds, bit)
        return range(*bounds)

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count occurrences of ``token`` in ``[start, end)``, by default the whole sequence."""
        return len(self._final_range(token, start, self.size if end is None else end))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        final_range = self._final_range(token, 0, self.size)
        positions = np.arange(final_range.start, final_range.stop)
        for plane, bit in zip(self.planes[::-1], self._bits_of(token)[::-1]):
            positions = plane.select(bit, positions - bit * (self.size - plane.ones))
        return positions
