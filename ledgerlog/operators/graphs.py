"""Iterative graph algorithms whose iteration count is logarithmic in the longest path length.

Each iteration is checkpointed to shared storage, so losing an executor recomputes only that one.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from ledgerlog.operators.lookup import lookup_join
from ledgerlog.workspace import IterationStore

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node id in its connected ``component``.

    Edges are ``(high, low)`` pairs and must satisfy ``high > low``. Uses the alternating large-star
    and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The edge count never grows, and adjacency lists are never collected.
    """
    iteration_store = IterationStore("components")
    has_changes = True
    while has_changes:
        # Large-star: replace each edge's low endpoint with that endpoint's minimum neighbour.
        min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
        large_star = (
            lookup_join(edges, min_neighbours, ["low"])
            .groupBy("high", coalesce("lowest", "low").alias("low"))
            .agg(bool_or(isnotnull("lowest")).alias("moved"))
        )
        # Small-star: connect each node and its other smaller neighbours to its minimum neighbour.
        is_relinked = col("low") != col("lowest")
        small_star = lookup_join(
            large_star, _min_neighbours(large_star), ["high"], "inner"
        ).select(
            when(is_relinked, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
            (col("moved") | is_relinked).alias("moved"),
        )
        checkpointed, has_changes = iteration_store.store(small_star, col("moved"))
        edges = checkpointed.drop("moved")
    roots = edges.select("low").distinct().select("low", "low")
    return edges.union(roots).toDF("node", "component")


def _compress_paths_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compress each node's path by following parent links within its Arrow batch."""
    for batch in batches:
        is_root = batch["parent"].is_null().to_numpy(zero_copy_only=False)
        steps = (~is_root).astype(np.int64)
        weight = batch["weight"].to_numpy().copy()
        ancestor_idx = np.arange(len(batch))
        next_idx = (
            pc.index_in(batch["parent"], batch["node"]).fill_null(-1).to_numpy().copy()
        )
        while len(active_idx := np.flatnonzero(next_idx >= 0)):
            target_idx = next_idx[active_idx]
            steps[active_idx] += steps[target_idx]
            weight[active_idx] += weight[target_idx]
            ancestor_idx[active_idx] = ancestor_idx[target_idx]
            next_idx[active_idx] = next_idx[target_idx]
        yield (
            batch.drop_columns("weight")
            .append_column(
                "ancestor",
                pc.coalesce(batch["parent"], batch["node"]).take(ancestor_idx),
            )
            .append_column("at_root", pa.array(is_root[ancestor_idx]))
            .append_column("steps", pa.array(steps))
            .append_column("weight", pa.array(weight))
        )


def _extend_paths(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current ancestor."""
    suffixes = next_paths.select(
        col("node").alias("ancestor"),
        struct("ancestor", "at_root", "steps", "weight").alias("rest"),
    )
    extended = lookup_join(
        paths.filter("NOT at_root"), suffixes, ["ancestor"], "inner"
    ).withColumns(
        {
            "ancestor": col("rest.ancestor"),
            "at_root": col("rest.at_root"),
            "steps": col("steps") + col("rest.steps"),
            "weight": col("weight") + col("rest.weight"),
        }
    )
    return paths.filter("at_root").unionByName(extended.drop("rest"))


def trace_to_roots(nodes: DataFrame, near: Sequence[str]) -> DataFrame:
    """Follow a forest's ``parent`` links from each ``node`` to its root, whose parent is null.

    The input ``weight`` is the weight of the edge to the parent. Returns the input columns with
    ``weight`` summed along the path, plus the ``root`` and the number of ``steps`` to it.

    Sorting by the ``near`` columns should co-locate most nodes with their parents. Paths are then
    compressed within each batch, and pointer doubling runs only on the few nodes where a path
    enters another batch. The sort order affects performance but not the result.
    """
    nodes = nodes.withColumn("weight", zeroifnull("weight").cast("bigint"))
    schema = nodes.drop("weight").schema.toDDL()
    schema += ", ancestor string, at_root boolean, steps bigint, weight bigint"
    compressed = (
        nodes.repartitionByRange(*near)
        .sortWithinPartitions(*near)
        .mapInArrow(_compress_paths_in_batches, schema)
    )
    is_unresolved = ~col("at_root")
    paths, has_unresolved = IterationStore("paths").store(compressed, is_unresolved)
    if has_unresolved:
        entry_nodes = (
            paths.filter(is_unresolved).select(col("ancestor").alias("node")).distinct()
        )
        links = paths.select("node", "ancestor", "at_root", "steps", "weight")
        iteration_store = IterationStore("entries")
        entry_paths, has_unresolved = iteration_store.store(
            lookup_join(links, entry_nodes, ["node"], "semi"), is_unresolved
        )
        while has_unresolved:
            entry_paths, has_unresolved = iteration_store.store(
                _extend_paths(entry_paths, entry_paths), is_unresolved
            )
        paths = _extend_paths(paths, entry_paths)
    return paths.drop("at_root").withColumnRenamed("ancestor", "root")
