"""Shared utilities for exact integer vector search: quantization, sampling, cells and shards.

The centres of at most ``MAX_CELLS`` cells are chosen from a bounded sample. Cells are concatenated
and split into equal-sized shards, so small cells share a shard and large cells span several. The
sample also provides an initial bound for each query, which is then routed only to shards whose
cells can meet that bound. The sample therefore affects performance but never the results.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    raise_error,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerlog.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    flatten_list_array,
)
from ledgerlog.llm.tasks import materialize

# Approximate number of vector components per shard. Also limits the sample size.
SHARD_COMPONENTS = 1 << 20
MAX_CELLS = 1024

# Dot products are clipped to this magnitude so they can be negated, leaving one sentinel value.
MAX_SCORE = 2**63 - 2
NO_SCORE = -MAX_SCORE - 1

_MAX_COMPONENT = 2.0**400
_MIN_SAMPLE_SIZE = 64
_ROWS_PER_SAMPLE = 8
_SAMPLES_PER_CELL = 4
_MAX_BATCH_ROWS = 512


def quantize(embeddings: DataFrame, scale: int = 1024, *extra_cols: str) -> DataFrame:
    """Quantize ``embedding`` to ``vector`` as ``floor(scale * x)``, keeping ``vec_id``.

    The integers are stored as doubles, which is exact at any magnitude. Rows with a null id, a null
    vector, or a null or non-finite component are dropped, as are other columns not in
    ``extra_cols``.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return (
            when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double"))
            .when(F.abs(scaled) < _MAX_COMPONENT, scaled)
            .otherwise(
                raise_error("A component is too large for its vector to have a length")
            )
        )

    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return embeddings.filter(isnotnull("vec_id") & is_finite).select(
        col("vec_id").cast("long"),
        transform("embedding", quantize_component).alias("vector"),
        *extra_cols,
    )


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the lexicographically smallest row for each ``vec_id``."""
    min_row = F.min(struct(*vectors.drop("vec_id").columns)).alias("least")
    return vectors.groupBy("vec_id").agg(min_row).select("vec_id", "least.*")


def matrix(lists: pa.Array, width: int, padding: float = 0.0) -> np.ndarray:
    """Convert an Arrow list array to a matrix, padding or truncating each row to ``width``."""
    offsets, values = flatten_list_array(lists)
    values = values.to_numpy()
    col_indices = concat_ranges(0, np.diff(offsets))
    rows = np.full((len(lists), width), padding, values.dtype)
    in_bounds = col_indices < width
    rows[offsets_to_row_indices(offsets)[in_bounds], col_indices[in_bounds]] = values[
        in_bounds
    ]
    return rows


def matrix_to_list_array(rows: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(rows.shape[1] * np.arange(len(rows) + 1), rows.ravel())


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices small enough to compare against all cells, or a page of vectors, at once."""
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            yield batch[start : start + _MAX_BATCH_ROWS]


def integer_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise dot products of left and right rows, clipped to ``MAX_SCORE``.

    Uses much faster float arithmetic where it is exact: when the product of norms is below 2 ** 52.
    """
    is_large = (
        np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)) >= 2**52
    )
    products = np.where(is_large, 0, left @ right.T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    for row in np.flatnonzero(is_large.any(axis=1)):
        exact = to_python_int(right[is_large[row]]) @ to_python_int(left[row])
        products[row, is_large[row]] = exact.clip(-MAX_SCORE, MAX_SCORE)
    return products


def fail_on_overflow(col_name: str) -> Column:
    """Return a column of ``integer_dot_products`` results, failing the job on a clipped value."""
    error = raise_error(f"A {col_name} does not fit 64 bits; use a smaller scale")
    return (
        when(F.abs(col_name) < MAX_SCORE, col(col_name))
        .otherwise(error)
        .alias(col_name)
    )


def _order_by_nearest_neighbour(centres: np.ndarray) -> np.ndarray:
    """Order centres by greedy nearest-neighbour traversal so that nearby cells share shards."""
    relative_distances = np.square(centres).sum(axis=1) - 2 * centres @ centres.T
    order = [0]
    while len(order) < len(centres):
        relative_distances[:, order[-1]] = np.inf
        order.append(relative_distances[order[-1]].argmin())
    return centres[order]


def select_farthest_centres(points: np.ndarray) -> np.ndarray:
    """Select centres from the sampled points by farthest-first traversal."""
    sq_norms = np.square(points).sum(axis=1)
    min_sq_dist = np.full(len(points), np.inf)
    selected = []
    while (
        len(selected) < min(len(points) / _SAMPLES_PER_CELL, MAX_CELLS)
        and min_sq_dist.max() > 0
    ):
        selected.append(idx := min_sq_dist.argmax())
        min_sq_dist = np.minimum(
            min_sq_dist, sq_norms + sq_norms[idx] - 2 * (points @ points[idx])
        )
    return (
        _order_by_nearest_neighbour(points[selected])
        if selected
        else np.zeros((1, points.shape[1]))
    )


def collect_as_batch(df: DataFrame) -> pa.RecordBatch:
    """Collect a DataFrame of bounded size to the driver as a single Arrow record batch."""
    table = df.toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table], table.column_names
    )


class VectorProfile(NamedTuple):
    """Materialized ``vectors`` deduplicated by id, their maximum ``width``, and a ``sample``."""

    vectors: DataFrame
    width: int
    sample: pa.RecordBatch

    @classmethod
    def of(cls, vectors: DataFrame) -> Self:
        """Hash-sample an eighth of the rows, up to about ``SHARD_COMPONENTS`` components."""
        vectors = materialize(deduplicate_by_id(vectors), "vectors")
        n_rows, width = vectors.agg(count("*"), F.max(F.size("vector"))).first()
        width = width or 1
        size = max(
            min(n_rows // _ROWS_PER_SAMPLE, SHARD_COMPONENTS // width), _MIN_SAMPLE_SIZE
        )
        is_sampled = pmod(xxhash64(lit("sample"), "vec_id"), lit(n_rows or 1)) < size
        return cls(
            vectors, width, collect_as_batch(vectors.filter(is_sampled).limit(2 * size))
        )


def aggregate_by_cell(
    df: DataFrame, n_cells: int, *aggregates: Column
) -> list[np.ndarray]:
    """Group by ``cell`` and return one array per aggregate, with zeros for empty cells."""
    cells, *columns = map(np.asarray, df.groupBy("cell").agg(*aggregates).toArrow())
    arrays = [np.zeros(n_cells, column.dtype) for column in columns]
    for array, column in zip(arrays, columns):
        array[cells] = column
    return arrays


class ShardLayout(NamedTuple):
    """Maps cells to shards of ``shard_rows`` slots.

    Cell ``n`` occupies the slots in ``[offsets[n], offsets[n + 1])``.
    """

    offsets: np.ndarray
    shard_rows: int

    @classmethod
    def of(cls, cell_sizes: np.ndarray, width: int, shard_components: int) -> Self:
        """Build a layout from the number of vectors in each cell."""
        return cls(lengths_to_offsets(cell_sizes), max(shard_components // width, 1))

    @property
    def n_shards(self) -> int:
        """The number of shards."""
        return -(-int(self.offsets[-1]) // self.shard_rows)

    def shard(self) -> Column:
        """Return each row's shard, hashing ids within a ``cell`` to spread identical vectors."""
        offsets = expr(f"array({', '.join(f'{offset}L' for offset in self.offsets)})")
        cell_start = offsets[col("cell")]
        cell_end = offsets[col("cell") + 1]
        slot = cell_start + pmod(xxhash64("vec_id"), cell_end - cell_start)
        return call_function("div", slot, lit(self.shard_rows)).cast("int")

    def shards_of(self, cell_mask: np.ndarray) -> pa.Array:
        """Return the distinct shards covering the cells selected in each row of ``cell_mask``."""
        rows, cells = np.nonzero(cell_mask & (np.diff(self.offsets) > 0))
        first_shards = self.offsets[cells] // self.shard_rows
        last_shards = (self.offsets[cells + 1] - 1) // self.shard_rows
        first_shards[1:] += (rows[1:] == rows[:-1]) & (
            first_shards[1:] == last_shards[:-1]
        )
        counts = last_shards - first_shards + 1
        offsets = lengths_to_offsets(counts)[
            np.searchsorted(rows, np.arange(len(cell_mask) + 1))
        ]
        return list_array(offsets, concat_ranges(first_shards, counts).astype(np.int32))
