"""An M-tree for exact maximum inner product search (Ciaccia, Patella and Zezula, 1997).

Vectors are augmented with one coordinate that equalizes their norms; for queries it is zero. A
larger inner product then means a smaller Euclidean distance, so the triangle inequality applies.
Distances are used only for pruning, with a rounding tolerance; ranking uses integer dot products.
"""

import heapq
from itertools import count
from typing import NamedTuple, Self

import numpy as np

from ledgerlog.llm.arrays import lengths_to_offsets
from ledgerlog.llm.vectors import NO_SCORE, integer_dot_products

NO_CHILD = -1

_ROUNDING_TOLERANCE = 1e-6


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=float)


def _partition_points(points: np.ndarray, fanout: int) -> list[tuple[int, np.ndarray]]:
    """Choose routing objects by farthest-first traversal and assign each point to the nearest."""
    pivots = []
    labels = np.zeros(len(points), int)
    min_distances = np.full(len(points), np.inf)
    sq_norms = _squared_norms(points)
    for label in range(fanout):
        pivots.append(pivot := int(min_distances.argmax()))
        distances = sq_norms + sq_norms[pivot] - 2 * (points @ points[pivot])
        labels[distances < min_distances] = label
        min_distances = np.minimum(min_distances, distances)
    groups = [
        (pivot, np.flatnonzero(labels == label)) for label, pivot in enumerate(pivots)
    ]
    # Distance cannot separate duplicate points; halving an oversized group keeps the tree shallow.
    return [
        (pivot, part)
        for pivot, group in groups
        for part in np.array_split(group, 2 if 4 * len(group) > 3 * len(points) else 1)
        if len(part)
    ]


class SearchResult(NamedTuple):
    """Top-k ids and scores per query, padded with ``NO_SCORE``, and the total dot product count."""

    ids: np.ndarray
    scores: np.ndarray
    products: int


class MTree(NamedTuple):
    """An array-backed M-tree. Page ``n`` holds entries ``pages[n]`` to ``pages[n + 1]``.

    Page 0 is the root. Every entry stores its distance to its page's routing object. Entries of
    internal pages also store a child page and a covering radius for all vectors in their subtree.
    """

    pages: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> Self:
        """Bulk-load a tree top-down from integer vectors."""
        if not len(ids):
            return cls(np.zeros(2, int), ids, vectors, *np.empty((3, 0)))
        sq_norms = _squared_norms(vectors)
        points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])

        def compute_distances(pivot: int, members) -> np.ndarray:
            return np.linalg.norm(points[members] - points[pivot], axis=1)

        entries, pages = [], [(0, np.arange(len(ids)))]
        for parent, members in pages:
            radii = np.zeros(len(members))
            children = np.full(len(members), NO_CHILD)
            if len(members) > page_size:
                # Target half-full leaves, and reserve a slot in case one group has to be split.
                fanout = min(page_size - 1, 2 * len(members) // page_size)
                partitions = _partition_points(points[members], fanout)
                subtrees = [
                    (members[pivot], members[group]) for pivot, group in partitions
                ]
                radii = [compute_distances(*subtree).max() for subtree in subtrees]
                members, children = [row for row, _ in subtrees], len(
                    pages
                ) + np.arange(len(subtrees))
                pages.extend(subtrees)
            entries.append(
                (members, compute_distances(parent, members), radii, children)
            )
        rows, *fields = map(np.concatenate, zip(*entries))
        sizes = [len(members) for members, *_ in entries]
        return cls(lengths_to_offsets(sizes), ids[rows], vectors[rows], *fields)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | None = None,
    ) -> SearchResult:
        """Return each query's top ``k`` matches by inner product, excluding its own id.

        Ties go to the smaller id. With ``min_scores``, scores below a query's minimum may be pruned.
        """
        search = _Search(self, query_ids, queries, k)
        if min_scores is not None:
            search.narrow(np.arange(len(queries)), min_scores)
        return search.run()


class _Search:
    """A batched best-first search in which queries with similar lower bounds share page reads."""

    def __init__(self, tree: MTree, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.tree, self.query_ids = tree, query_ids
        self.lengths = _squared_norms(queries) + _squared_norms(tree.vectors).max(
            initial=0
        )
        self.queries = np.asarray(queries, float)
        self.vectors = np.asarray(tree.vectors, float)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.reach = np.full(len(queries), np.inf)
        self.queue = []
        self.serial = count()
        self.products = 0

    def run(self) -> SearchResult:
        if len(self.vectors):
            self._read(np.arange(*self.tree.pages[:2]), np.arange(len(self.queries)))
        while self.queue:
            min_bound, _, entry, query_idx, distances = heapq.heappop(self.queue)
            radius = self.tree.radii[entry]
            page = self.tree.children[entry]
            lower_bounds = distances - radius
            in_range = lower_bounds <= self.reach[query_idx]
            # Requeue the page for queries that are much farther from it than the closest one.
            is_ready = lower_bounds <= min_bound + 2 * radius + abs(min_bound)
            self._push(entry, query_idx, distances, in_range & ~is_ready)
            query_idx = query_idx[in_range & is_ready]
            distances = distances[in_range & is_ready]

            # Prune entries by their stored parent distances before computing any dot products.
            entries = np.arange(*self.tree.pages[page : page + 2])
            entry_bounds = np.abs(
                distances[:, None] - self.tree.parent_distances[entries]
            )
            is_candidate = (
                entry_bounds - self.tree.radii[entries] <= self.reach[query_idx, None]
            )
            if is_candidate.any():
                self._read(
                    entries[is_candidate.any(axis=0)],
                    query_idx[is_candidate.any(axis=1)],
                )
        return SearchResult(self.ids, self.scores, self.products)

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.lengths[query_idx, None] - 2.0 * scores, 0))

    def _push(
        self, entry: int, query_idx: np.ndarray, distances: np.ndarray, mask: np.ndarray
    ):
        if mask.any():
            query_idx = query_idx[mask]
            distances = distances[mask]
            min_bound = distances.min() - self.tree.radii[entry]
            heapq.heappush(
                self.queue, (min_bound, next(self.serial), entry, query_idx, distances)
            )

    def _read(self, entries: np.ndarray, query_idx: np.ndarray) -> None:
        queries = self.queries[query_idx]
        vectors = self.vectors[entries]
        self.products += len(query_idx) * len(entries)
        if self.tree.children[entries[0]] == NO_CHILD:
            self._rank(
                self.tree.ids[entries],
                query_idx,
                integer_dot_products(queries, vectors),
            )
            return
        for entry, distances in zip(
            entries, self._distances(query_idx, queries @ vectors.T).T
        ):
            is_candidate = distances - self.tree.radii[entry] <= self.reach[query_idx]
            self._push(entry, query_idx, distances, is_candidate)

    def _rank(self, ids: np.ndarray, query_idx: np.ndarray, scores: np.ndarray) -> None:
        scores[self.query_ids[query_idx, None] == ids] = NO_SCORE
        can_improve = scores.max(axis=1) >= self.scores[query_idx, -1]
        query_idx = query_idx[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self.narrow(query_idx, self.scores[query_idx, -1])

    def narrow(self, query_idx: np.ndarray, min_scores: np.ndarray) -> None:
        query_idx = query_idx[min_scores > NO_SCORE]
        min_scores = min_scores[min_scores > NO_SCORE]
        margin = _ROUNDING_TOLERANCE * np.sqrt(self.lengths[query_idx])
        search_radii = self._distances(query_idx, min_scores[:, None])[:, 0] + margin
        self.reach[query_idx] = np.minimum(self.reach[query_idx], search_radii)
