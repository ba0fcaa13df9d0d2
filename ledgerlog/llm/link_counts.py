"""Corpus-level token alignment statistics: the document frequency of each (A id, B id) pair.

The best pairs are used to transfer embeddings when a model switches vocabulary, so few best links
in a document indicate that the mapping fits it poorly. Counts are pre-aggregated within each task,
so a pair that occurs in every document does not become a hot key.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, spark_partition_id

from ledgerlog.llm.alignment import ID_BITS, LINK_DTYPE
from ledgerlog.llm.arrays import lengths_to_offsets, run_offsets
from ledgerlog.llm.tasks import (
    Batches,
    WorkerCache,
    map_partitions,
    map_with_tables,
    materialize,
)
from ledgerlog.llm.texts import Texts
from ledgerlog.operators.lookup import lookup_join

# At this limit the broadcast pairs take 16 MB.
MAX_BROADCAST_PAIRS = 1_000_000

_BATCHES_PER_COUNT = 8


def _unpack_links(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = Texts.of(links)
    return offsets // LINK_DTYPE.itemsize, data.view(LINK_DTYPE)


def _pairs_by_block(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        block_ids, (offsets, links) = batch["_block"].to_numpy(), _unpack_links(
            batch["links"]
        )
        bounds = run_offsets(block_ids)
        yield from zip(
            block_ids[bounds[:-1]], np.split(links["pair"], offsets[bounds[1:-1]])
        )


def _count_documents(batches: Batches) -> Iterator[list]:
    for block_id, runs in groupby(_pairs_by_block(batches), itemgetter(0)):
        for chunks in batched(map(itemgetter(1), runs), _BATCHES_PER_COUNT):
            pairs, doc_counts = (
                pa.chunked_array(chunks, pa.int64()).value_counts().flatten()
            )
            yield [np.full(len(pairs), block_id), pairs, doc_counts]


def _partial_counts(blocks_df: DataFrame) -> DataFrame:
    schema = "_block int, pair long, documents long"
    return map_partitions(blocks_df.select("_block", "links"), _count_documents, schema)


def _total_counts(blocks_df: DataFrame) -> DataFrame:
    # Each A id has at most one row per B id, which bounds the window partition size.
    max_count = F.max("documents").over(Window.partitionBy(shiftright("pair", ID_BITS)))
    return (
        _partial_counts(blocks_df)
        .groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
        .withColumn("is_best", col("documents") == max_count)
    )


def pair_counts(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` for each ``a_id`` and ``b_id`` pair linked by ``align_documents``.

    ``is_best`` marks the pairs with the highest count for their A id, including ties. Every input
    row counts as a document, including duplicates.
    """
    return _total_counts(aligned_df.withColumn("_block", lit(0))).select(
        shiftright("pair", ID_BITS).cast("int").alias("a_id"),
        (col("pair") % (1 << ID_BITS)).cast("int").alias("b_id"),
        "documents",
        "is_best",
    )


def _sorted_counts(counts: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    counts = counts.sort_by("pair").select(["pair", "documents", "is_best"])
    return [column.to_numpy(zero_copy_only=False) for column in counts.columns]


def _score_batch(counts: list[np.ndarray], batch: pa.RecordBatch) -> Iterator[list]:
    (pairs, doc_counts, is_best), (offsets, links) = counts, _unpack_links(
        batch["links"]
    )
    pair_indices = np.searchsorted(pairs, links["pair"])
    occurrences = links["times"]
    weights = 1, is_best[pair_indices], doc_counts[pair_indices]
    sums = (
        np.diff(lengths_to_offsets(occurrences * weight)[offsets]) for weight in weights
    )
    yield [*batch.drop_columns("links").columns, *sums]


def _score_batches(counts: WorkerCache, batches: Batches) -> Iterator[list]:
    for batch in batches:
        yield from _score_batch(counts.get(), batch)


def score_links(
    aligned_df: DataFrame, max_broadcast: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace each document's ``links`` with scores based on the corpus-wide ``pair_counts``.

    The input is materialized, so drop unused columns first. The counts are broadcast if there are
    at most ``max_broadcast`` pairs. Otherwise each block of documents is joined with only the
    counts it needs.

    Returns:
        The remaining input columns, ``n_links``, ``n_best`` (the number of links with a best pair)
        and ``count_sum`` (the sum of the pair counts over all links).
    """
    blocks_df = materialize(
        aligned_df.withColumn("_block", spark_partition_id()), "alignments"
    )
    counts_df = materialize(_total_counts(blocks_df), "pair-counts")
    other_fields = (
        f"`{name}` {data_type}" for name, data_type in aligned_df.drop("links").dtypes
    )
    schema = ", ".join([*other_fields, "n_links long, n_best long, count_sum long"])
    if counts_df.count() <= max_broadcast:
        cache = WorkerCache(
            aligned_df.sparkSession, list, _sorted_counts(counts_df.toArrow())
        )
        return map_partitions(
            blocks_df.drop("_block"), partial(_score_batches, cache), schema
        )
    lookup_df = lookup_join(
        _partial_counts(blocks_df).select("_block", "pair").distinct(),
        counts_df,
        ["pair"],
    )
    return map_with_tables(
        lookup_df, blocks_df, "_block", _sorted_counts, _score_batch, schema
    )
