"""Top-k integer inner product search within score windows, pruned by the triangle inequality.

If an anchor and a vector have angles a and b to a reference direction, the angle between them lies
in [|a - b|, a + b]. The cosines of these limits, times both norms, bound the inner product. Bounds
are padded to cover rounding error and only used for pruning: ranking uses exact integer scores.

The same bound can prune an entire *cone*: all vectors that share the same nearest reference.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlog.llm.vectors import MAX_SCORE, NO_SCORE, integer_dot_products, matrix

# Number of nearest references for which each vector stores an angle.
STORED_ANGLES = 3

_PAGE_ROWS = 256

# Angles are float32. Their cosine error stays well below this for up to a million dimensions.
_ROUNDING_TOLERANCE = np.float32(1e-4)
_PI = np.float32(np.pi)


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the norms and the unit vectors. Zero vectors are left unchanged."""
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.maximum(norms, 1)[:, None]


def angles_to(
    references: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's norm and its angle to each reference (pi/2 for a zero vector)."""
    norms, unit_vectors = normalize_vectors(vectors)
    return norms, np.arccos((unit_vectors @ references.T).clip(-1, 1)).astype(
        np.float32
    )


def nearest_angles(
    references: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each vector's norm, its nearest references (closest first) and its angles to them."""
    norms, angles = angles_to(references, vectors)
    nearest = angles.argpartition(range(min(STORED_ANGLES, len(references))))[
        :, :STORED_ANGLES
    ]
    return norms, nearest.astype(np.int32), np.take_along_axis(angles, nearest, axis=1)


def _cosine_bounds(
    min_angle: np.ndarray, max_angle: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.cos(max_angle.clip(max=_PI)) - _ROUNDING_TOLERANCE,
        np.cos(min_angle.clip(min=0)) + _ROUNDING_TOLERANCE,
    )


class Cones(NamedTuple):
    """Reference directions, with the maximum angle and the norm range of each cone."""

    references: np.ndarray
    radii: np.ndarray
    least_norms: np.ndarray
    greatest_norms: np.ndarray


class Shard(NamedTuple):
    """Vectors and their precomputed angles, sorted by cone."""

    ids: np.ndarray
    labels: pa.DictionaryArray
    vectors: np.ndarray
    norms: np.ndarray
    nearest: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, references: np.ndarray, batch: pa.RecordBatch) -> Self:
        """Build from ``vec_id``, ``label``, ``vector``, ``norm``, ``nearest`` and ``angles``."""
        batch = batch.sort_by("cell")
        n_angles = min(STORED_ANGLES, len(references))
        return cls(
            batch["vec_id"].to_numpy(),
            batch["label"].dictionary_encode(),
            matrix(batch["vector"], references.shape[1]),
            batch["norm"].to_numpy(),
            matrix(batch["nearest"], n_angles),
            matrix(batch["angles"], n_angles),
        )


class WindowSearch:
    """Finds the top ``k`` vectors in each score window of each anchor. Ties go to the lower id.

    An anchor has a ``vec_id``, a ``label``, a ``vector``, and inclusive window bounds ``lows`` and
    ``highs``. Self-matches are excluded. Once a window holds ``k`` vectors, its lower bound is
    raised to the k-th best score.

    Attributes:
        lows: Current lower bounds of the windows, one row per anchor.
        products: Number of inner products computed so far.
    """

    def __init__(self, cones: Cones, anchors: pa.RecordBatch, k: int, same_label: bool):
        self._cones = cones
        self._k = k
        self._same_label = same_label
        self._ids = anchors["vec_id"].to_numpy()
        self._labels = anchors["label"]
        self._vectors = matrix(anchors["vector"], cones.references.shape[1])
        self._norms, self._angles = angles_to(cones.references, self._vectors)
        n_windows = pc.max(anchors["lows"].value_lengths()).as_py()
        self.lows = matrix(anchors["lows"], n_windows, MAX_SCORE)
        self._highs = matrix(anchors["highs"], n_windows, NO_SCORE)
        self._found = np.empty((3, 0), np.int64)
        self.products = 0

    def _overlaps(self, anchor_idx, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Return an (anchor, window, candidate) mask of windows that overlap the score bounds."""
        lows, highs = (
            bound[anchor_idx, :, None].astype(lower.dtype)
            for bound in (self.lows, self._highs)
        )
        # Clip bounds like scores, so that the widest window also matches out-of-range values.
        lower, upper = lower.clip(max=MAX_SCORE), upper.clip(min=-MAX_SCORE)
        return (upper[:, None] >= lows) & (lower[:, None] <= highs)

    def open_cones(self) -> np.ndarray:
        """Return an (anchor, cone) mask of the cones that may contain a match for any window."""
        _, radii, *norm_bounds = self._cones
        min_cos, max_cos = _cosine_bounds(self._angles - radii, self._angles + radii)
        min_scale, max_scale = (np.outer(self._norms, bound) for bound in norm_bounds)
        lower = min_cos * np.where(min_cos < 0, max_scale, min_scale)
        upper = max_cos * np.where(max_cos > 0, max_scale, min_scale)
        return self._overlaps(slice(None), lower, upper).any(axis=1)

    def score_bounds(
        self, anchor_idx: np.ndarray, shard: Shard, page: np.ndarray
    ) -> list[np.ndarray]:
        """Return lower and upper score bounds between the given anchors and a page of vectors."""
        anchor_angles = self._angles[anchor_idx][:, shard.nearest[page].T]
        page_angles = shard.angles[page].T
        cosines = _cosine_bounds(
            np.abs(anchor_angles - page_angles).max(axis=1),
            (anchor_angles + page_angles).min(axis=1),
        )
        norms = np.outer(self._norms[anchor_idx], shard.norms[page])
        return [norms * cosine for cosine in cosines]

    def read(self, shard: Shard) -> None:
        """Search a shard one page at a time, updating the top-k results."""
        cone_mask = self.open_cones()
        shard_labels = shard.labels.indices.to_numpy()
        anchor_labels = (
            pc.index_in(self._labels, shard.labels.dictionary).fill_null(-1).to_numpy()
        )
        for start in range(0, len(shard.ids), _PAGE_ROWS):
            page = np.arange(start, min(start + _PAGE_ROWS, len(shard.ids)))
            anchor_idx = np.flatnonzero(
                cone_mask[:, np.unique(shard.nearest[page, 0])].any(axis=1)
            )
            is_candidate = (
                (
                    (anchor_labels[anchor_idx, None] == shard_labels[page])
                    == self._same_label
                )
                & (self._ids[anchor_idx, None] != shard.ids[page])
                & self._overlaps(
                    anchor_idx, *self.score_bounds(anchor_idx, shard, page)
                ).any(axis=1)
            )
            # Score the remaining pairs with the smallest matrix product that covers them.
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            anchor_idx = anchor_idx[rows]
            page = page[columns]
            is_candidate = is_candidate[rows][:, columns]
            scores = integer_dot_products(
                self._vectors[anchor_idx], shard.vectors[page]
            )
            self.products += scores.size
            is_match = is_candidate[:, None] & self._overlaps(
                anchor_idx, scores, scores
            )
            row, window, column = np.unravel_index(
                np.flatnonzero(is_match), is_match.shape
            )
            windows = anchor_idx[row] * self.lows.shape[1] + window
            self._keep_best(
                np.stack([windows, shard.ids[page[column]], scores[row, column]])
            )

    def _keep_best(self, matches: np.ndarray) -> None:
        windows, ids, scores = candidates = np.hstack([self._found, matches])
        windows, ids, scores = candidates = candidates[
            :, np.lexsort((ids, -scores, windows))
        ]
        ranks = np.arange(1, len(windows) + 1) - np.searchsorted(windows, windows)
        self.lows.put(windows[ranks == self._k], scores[ranks == self._k])
        self._found = candidates[:, ranks <= self._k]

    def found(self) -> list[np.ndarray]:
        """Return the anchor id, zero-based window index, vector id and score of each match."""
        windows, ids, scores = self._found
        anchor_idx, window_idx = np.divmod(windows, self.lows.shape[1])
        return [self._ids[anchor_idx], window_idx, ids, scores]
