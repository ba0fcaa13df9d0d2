"""Exact top-k search by integer inner product, over an M-tree whose subtrees are shards.

The root page holds a routing object and a covering radius for each cell (see ``vectors``). It is
broadcast with a small tree built from the sample, which gives each query its initial top-k scores.
A query is routed only to shards whose cells can match those scores, so the index is shuffled once
regardless of the number of queries, and only each query's top k per shard are merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number

from ledgerlog.filesystem import escape_glob
from ledgerlog.llm import vectors
from ledgerlog.llm.arrays import offsets_to_row_indices, run_offsets
from ledgerlog.llm.mtree import MTree
from ledgerlog.llm.parameters import read_parameters, write_parameters
from ledgerlog.llm.tasks import (
    Batches,
    WorkerCache,
    map_partitions,
    map_with_tables,
    materialize,
)
from ledgerlog.llm.vectors import (
    NO_SCORE,
    SHARD_COMPONENTS,
    ShardLayout,
    split_batches,
    matrix,
)

PAGE_SIZE = 128

_ROUNDING_TOLERANCE = 1e-9
_ROW_SCHEMA = "vec_id long, vector array<double>"
_PAGE_FIELDS = ("parent_distance", "radius", "child")
_ENTRY_SCHEMA = f"""shard int, entry long, page long, {_ROW_SCHEMA},
    parent_distance double, radius double, child long"""


class IndexRoot(NamedTuple):
    """The root page, its cell-to-shard layout, and the sampled vectors."""

    centres: np.ndarray
    radii: np.ndarray
    cell_offsets: np.ndarray
    shard_rows: int
    sample_ids: np.ndarray
    sample: np.ndarray

    @property
    def layout(self) -> ShardLayout:
        """The mapping from cells to shards."""
        return ShardLayout(self.cell_offsets, int(self.shard_rows))


def _assign_cells(shared: Broadcast, batches: Batches) -> Iterator[list]:
    centres = shared.value
    for batch in split_batches(batches):
        points = matrix(batch["vector"], centres.shape[1])
        cells = (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        yield [*batch.columns, cells, np.linalg.norm(points - centres[cells], axis=1)]


class _Router:
    """Routes queries to candidate shards using the root page."""

    def __init__(self, root: IndexRoot):
        self._root = root
        self._sample = MTree.of(root.sample_ids, root.sample, PAGE_SIZE)

    def route(self, queries: pa.RecordBatch, k: int) -> list:
        centres, radii, *_ = self._root
        points = matrix(queries["vector"], centres.shape[1])
        lower_bounds = self._sample.search(
            queries["vec_id"].to_numpy(), points, k
        ).scores[:, -1]
        padded_radii = radii + _ROUNDING_TOLERANCE * (
            radii + np.linalg.norm(centres, axis=1)
        )
        upper_bounds = points @ centres.T + np.outer(
            np.linalg.norm(points, axis=1), padded_radii
        )
        is_candidate = upper_bounds.clip(min=NO_SCORE) >= lower_bounds[:, None]
        return [
            *queries.columns,
            lower_bounds,
            self._root.layout.shards_of(is_candidate),
        ]


def _route_queries(router: WorkerCache, k: int, batches: Batches) -> Iterator[list]:
    return (router.get().route(queries, k) for queries in split_batches(batches))


def _open_tree(width: int, entries: pa.RecordBatch) -> MTree:
    entries = entries.sort_by("entry")
    return MTree(
        run_offsets(entries["page"].to_numpy()),
        entries["vec_id"].to_numpy(),
        matrix(entries["vector"], width),
        *(entries[name].to_numpy() for name in _PAGE_FIELDS),
    )


def _search_tree(k: int, tree: MTree, queries: pa.RecordBatch) -> Iterator[list]:
    query_ids = queries["vec_id"].to_numpy()
    lower_bounds = queries["floor"].to_numpy()
    points = matrix(queries["vector"], tree.vectors.shape[1])
    ids, scores, _ = tree.search(query_ids, points, k, lower_bounds)
    is_match = (scores > NO_SCORE) & (scores >= lower_bounds[:, None])
    yield [query_ids[is_match.nonzero()[0]], ids[is_match], scores[is_match]]


@dataclass(frozen=True)
class VectorIndex:
    """A sharded M-tree index: the materialized page ``entries`` of all shards and the ``root``."""

    entries: DataFrame
    root: IndexRoot

    @classmethod
    def build(
        cls,
        df: DataFrame,
        shard_components: int = SHARD_COMPONENTS,
        page_size: int = PAGE_SIZE,
    ) -> Self:
        """Index the output of ``quantize`` in shards of about ``shard_components`` components.

        Rows are deduplicated by id, keeping the lexicographically smallest vector.
        """
        deduplicated, width, sample = vectors.VectorProfile.of(
            df.select("vec_id", "vector")
        )
        points = matrix(sample["vector"], width)
        centres = vectors.select_farthest_centres(points)
        assign_fn = partial(
            _assign_cells, df.sparkSession.sparkContext.broadcast(centres)
        )
        assigned = materialize(
            map_partitions(
                deduplicated, assign_fn, f"{_ROW_SCHEMA}, cell int, reach double"
            ),
            "cells",
        )
        sizes, radii = vectors.aggregate_by_cell(
            assigned, len(centres), count("*"), F.max("reach")
        )
        layout = ShardLayout.of(sizes, width, shard_components)

        def build_tree(shard: pa.Table) -> pa.Table:
            shard_vectors = matrix(shard["vector"].combine_chunks(), width)
            tree = MTree.of(
                shard["vec_id"].to_numpy(), shard_vectors, max(page_size, 2)
            )
            return pa.table(
                {
                    "shard": pa.repeat(shard["shard"][0], len(tree.ids)),
                    "entry": np.arange(len(tree.ids)),
                    "page": offsets_to_row_indices(tree.pages),
                    "vec_id": tree.ids,
                    "vector": vectors.matrix_to_list_array(tree.vectors),
                    **dict(
                        zip(
                            _PAGE_FIELDS,
                            (tree.parent_distances, tree.radii, tree.children),
                        )
                    ),
                }
            )

        shards = assigned.select(
            "vec_id", "vector", layout.shard().alias("shard")
        ).groupBy("shard")
        root = IndexRoot(centres, radii, *layout, sample["vec_id"].to_numpy(), points)
        return cls(
            materialize(shards.applyInArrow(build_tree, _ENTRY_SCHEMA), "metric-trees"),
            root,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the index to a new directory."""
        self.entries.write.parquet(f"{folder}/entries")
        write_parameters(spark, folder, **self.root._asdict())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written by ``save``."""
        entries = spark.read.parquet(escape_glob(f"{folder}/entries"))
        return cls(entries, IndexRoot(**read_parameters(spark, folder)))

    def route(self, queries: DataFrame, k: int) -> DataFrame:
        """Replicate each query to every ``shard`` that may meet its minimum score (``floor``)."""
        routed = map_partitions(
            vectors.deduplicate_by_id(queries.select("vec_id", "vector")),
            partial(
                _route_queries, WorkerCache(queries.sparkSession, _Router, self.root), k
            ),
            f"{_ROW_SCHEMA}, floor long, shard array<int>",
        )
        return routed.withColumn("shard", explode("shard"))

    def top_k(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` indexed vectors by inner product for each query from ``quantize``.

        A query never matches its own id, and returns fewer than ``k`` rows if too few other vectors
        exist. Ties are broken by ascending id, and queries are deduplicated. The shorter of two
        vectors is zero-padded. The job fails if a score in the result overflows 64 bits.

        Returns:
            A DataFrame with ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.
        """
        candidates = map_with_tables(
            self.entries,
            self.route(queries, k),
            "shard",
            partial(_open_tree, self.root.centres.shape[1]),
            partial(_search_tree, k),
            "query_id long, vec_id long, score long",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            candidates.withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
            .select("query_id", "rank", "vec_id", vectors.fail_on_overflow("score"))
        )
