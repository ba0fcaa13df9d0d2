"""Cluster near-duplicate documents using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least
one segment differs by at most one bit. Each segment is indexed once per bit, with that bit masked
as a wildcard, so such fingerprints always share a signature. An equi-join on signatures generates
candidate pairs, which are then verified by Hamming distance.

Only distinct fingerprints are indexed, so exact duplicates add no cost. Skewed signature buckets
are split on the bits outside their segment, and any that remain too large are split into tiles.
Tasks emit a spanning forest of the verified edges instead of every pair. Fingerprints, signatures
and edges grow with the corpus, so they use shuffle joins and are never broadcast.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from ledgerlog.llm.arrays import (
    TILE,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    flatten_list_array,
)
from ledgerlog.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    keyed_texts,
    row_struct,
    exclude_documents,
)
from ledgerlog.llm.hashing import xxh64
from ledgerlog.llm.tasks import Batches, map_partitions, map_text_batches, materialize
from ledgerlog.llm.texts import NON_WHITESPACE, Texts
from ledgerlog.operators.graphs import connected_components
from ledgerlog.operators.lookup import broadcast_if_small, lookup_join
from ledgerlog.session import get_shuffle_partitions, using_settings

FINGERPRINTS_PER_TILE = 512
EDGES_PER_TASK = 1 << 20

_BITS = 64
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _shingle_hashes(texts: Texts, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-text shingle offsets and the shingle hashes."""
    words = texts.lower().words(NON_WHITESPACE)
    padded_lengths = words.ends - words.starts + 1
    normalized = words.data.take(
        concat_ranges(words.starts, padded_lengths), mode="clip"
    )
    word_starts = lengths_to_offsets(padded_lengths)
    normalized[word_starts[1:] - 1] = ord(" ")

    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - shingle + 1, n_words > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(n_words, shingle), counts)
    return lengths_to_offsets(counts), xxh64(
        normalized, word_starts[starts], word_starts[ends] - 1
    )


def _fingerprint_batch(shingle: int, batch: pa.RecordBatch) -> list:
    offsets, hashes = _shingle_hashes(Texts.of(batch["text"]), shingle)
    histogram_starts = offsets_to_row_indices(offsets) * 256
    bit_counts = [
        np.bincount(histogram_starts + byte, minlength=256 * len(batch)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    has_majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    packed = np.packbits(has_majority, axis=1, bitorder="little")
    return [*batch.select(DOC_KEY).columns, packed.view("<i8").ravel()]


def compute_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Return each document's ``DOC_KEY`` and 64-bit SimHash ``fingerprint``.

    Text is ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set
    in the XXH64 of more than half of the ``shingle``-word shingles. A text with fewer words forms
    a single shingle, and a text with no words has fingerprint zero.
    """
    schema = f"{DOC_KEY_SCHEMA}, fingerprint long"
    return map_text_batches(
        keyed_texts(docs), partial(_fingerprint_batch, shingle), schema
    )


def _bitmask_literal(bits: np.ndarray) -> str:
    return f"({(1 << bits.astype(np.uint64)).sum().view(np.int64)}L)"


def _bit_segments(max_distance: int) -> list[np.ndarray]:
    return np.array_split(np.arange(_BITS), max_distance // 2 + 1)


def _signatures(max_distance: int) -> Column:
    """Build one signature per bit by hashing its index with the other bits of its segment."""
    hashes = (
        f"xxhash64({bit}, fingerprint & {_bitmask_literal(segment[segment != bit])})"
        for segment in _bit_segments(max_distance)
        for bit in segment
    )
    return expr(f"array({', '.join(hashes)})")


def _refined_signatures(max_distance: int) -> Column:
    """Hash a signature with each of ``max_distance + 1`` blocks of the bits outside its segment.

    Two fingerprints within ``max_distance`` match exactly on at least one block.
    """

    def build_when_clause(segment: np.ndarray) -> str:
        blocks = np.array_split(np.delete(np.arange(_BITS), segment), max_distance + 1)
        masks = map(_bitmask_literal, blocks)
        hashes = (
            f"xxhash64(signature, {mask}, fingerprint & {mask})" for mask in masks
        )
        return f"WHEN wildcard <= {segment[-1]} THEN array({', '.join(hashes)})"

    return expr(
        f"CASE {' '.join(map(build_when_clause, _bit_segments(max_distance)))} END"
    )


def _build_candidate_buckets(
    nodes: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each ``node`` and ``fingerprint`` per shared ``signature``, with its ``count``."""
    # Each row explodes into 64, so use more partitions than the input size alone would need.
    signatures = nodes.repartition(
        get_shuffle_partitions(nodes.sparkSession), "fingerprint"
    ).select(
        "node",
        "fingerprint",
        posexplode(_signatures(max_distance)).alias("wildcard", "signature"),
    )
    # Fingerprints with an identical segment collide on all its wildcards; only the first is needed.
    is_first = col("wildcard").isin(
        [int(segment[0]) for segment in _bit_segments(max_distance)]
    )
    bits_seen = when(is_first, 0b11).otherwise(getbit("fingerprint", "wildcard") + 1)
    shared_signatures = (
        signatures.groupBy("signature")
        .agg(count("*").alias("count"), bit_or(bits_seen).alias("bits_seen"))
        .filter((col("count") > 1) & (col("bits_seen") == 0b11))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would otherwise
    # broadcast all signatures.
    members = lookup_join(
        signatures, shared_signatures.hint("merge"), ["signature"], "inner"
    )
    members = materialize(members, "shared-signatures")
    is_skewed = col("count") > tile_size
    refined = members.filter(is_skewed).select(
        "node",
        "fingerprint",
        explode(_refined_signatures(max_distance)).alias("signature"),
    )
    refined_counts = refined.groupBy("signature").count().filter("count > 1")
    refined_members = lookup_join(
        refined, refined_counts.hint("merge"), ["signature"], "inner"
    )
    return refined_members.union(
        members.filter(~is_skewed).select(refined_members.columns)
    )


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root id to its component's minimum."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([ids, ids[root]])[:, ids != ids[root]]


def _verify_candidate_pairs(
    max_distance: int, batches: Batches
) -> Iterator[np.ndarray]:
    """Check Hamming distances between the members of each tile pair, in bounded chunks."""
    for batch in batches:
        (left_offsets, left), (right_offsets, right) = flatten_list_array(
            batch["left"]
        ), flatten_list_array(batch["right"])
        left_ids, left_bits = (field.to_numpy() for field in left.flatten())
        right_ids, right_bits = (field.to_numpy() for field in right.flatten())
        rows = offsets_to_row_indices(left_offsets)
        right_starts = right_offsets[rows]
        pair_counts = np.diff(right_offsets)[rows]
        chunk_offsets = run_offsets(np.cumsum(pair_counts) // (8 * TILE))
        forest = np.empty((2, 0), np.int64)
        for start, end in zip(chunk_offsets[:-1], chunk_offsets[1:]):
            left_idx = np.repeat(np.arange(start, end), pair_counts[start:end])
            right_idx = concat_ranges(right_starts[start:end], pair_counts[start:end])
            matches = np.bitwise_count(
                (left_bits[left_idx] ^ right_bits[right_idx]).view(np.uint64)
            )
            matches = matches <= max_distance
            edges = np.stack(
                [left_ids[left_idx[matches]], right_ids[right_idx[matches]]]
            )
            forest = _spanning_forest(np.hstack([forest, edges]))
        yield forest


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int = 3, tile_size: int = FINGERPRINTS_PER_TILE
) -> DataFrame:
    """Return ``(high, low)`` edges with the same connectivity as all near-duplicate pairs.

    Two ``node`` ids are near duplicates if the Hamming distance between their ``fingerprint``
    values is at most ``max_distance``.
    """
    n_tiles = ceil(col("count") / tile_size)
    tile = pmod(xxhash64("node", "fingerprint"), n_tiles)
    tiles = materialize(
        _build_candidate_buckets(nodes, max_distance, tile_size)
        .groupBy("signature", tile.alias("tile"), (n_tiles - 1).alias("last_tile"))
        .agg(sort_array(collect_list(struct("node", "fingerprint"))).alias("members")),
        "signature-tiles",
    )
    # Include both tile ids in the join key to spread one signature's pairs across many tasks.
    right_tile_ids = sequence("tile", "last_tile")
    left_tile_ids = sequence(lit(0), "tile")
    join_keys = ["signature", "left_tile", "right_tile"]
    left = tiles.select("signature", "tile", explode(right_tile_ids), "members").toDF(
        *join_keys, "left"
    )
    right = tiles.select("signature", explode(left_tile_ids), "tile", "members").toDF(
        *join_keys, "right"
    )
    pairs = left.join(right.hint("merge"), join_keys).select("left", "right").distinct()
    return map_partitions(
        pairs, partial(_verify_candidate_pairs, max_distance), "high long, low long"
    )


def _contract_edges(batches: Batches) -> Iterator[np.ndarray]:
    edges = [
        np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        for batch in batches
    ]
    if edges:
        yield _spanning_forest(np.hstack(edges))


def find_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in ``edges`` with the minimum id in its connected ``component``.

    Edges are first contracted within each partition, so few distributed iterations are needed.
    """
    # Materialize first: a retried task may connect the same nodes with different edges, and a
    # shuffle could mix the output of both attempts.
    edges = materialize(edges, "near-links")
    partitioned = edges.repartition(edges.count() // links_per_task + 1)
    forests = materialize(
        map_partitions(partitioned, _contract_edges, "high long, low long"),
        "near-forests",
    )
    # Disable auto-broadcast: edges compress so well that millions of them look like a small table.
    with using_settings(
        edges.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        return connected_components(forests)


def cluster_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, its cluster's lowest ``doc_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null and
    blank texts have fingerprint zero, which is matched like any other. Duplicate rows each get the
    same result. Rows that share only an id are clustered by their own text and may end up in
    different components. Rows with a null id are dropped, and other columns are ignored.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle), "fingerprints")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct",
    )
    components = find_components(find_near_duplicate_edges(nodes, max_distance))
    component_lookup = nodes.join(components.hint("merge"), "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    clustered = lookup_join(
        fingerprints, component_lookup.hint("merge"), ["fingerprint"]
    )
    return clustered.select(*fingerprints.columns, "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each component, preserving all columns.

    If that row is duplicated, one copy is kept. See ``cluster_near_duplicates`` for other edge
    cases.
    """
    duplicates = materialize(
        cluster_near_duplicates(docs, shingle, max_distance)
        .groupBy(*DOC_KEY, (col("doc_id") == col("component_id")).alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays"),
        "near-duplicates",
    )
    unique_docs = exclude_documents(docs, duplicates)
    keys_to_dedup = duplicates.filter("stays").select(*DOC_KEY)
    if keys_to_dedup.isEmpty():
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy(F.hash(to_json("row")))
    )
    return unique_docs.union(
        keyed_texts(docs, row_struct())
        .hint("merge")
        .join(broadcast_if_small(keys_to_dedup), DOC_KEY, "semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )
