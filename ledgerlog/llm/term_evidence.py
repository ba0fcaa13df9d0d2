"""Score how well each hashed term discriminates between two classes, alone or in a pair.

Each example has a ``digest``, a binary ``label``, and its distinct ``terms``. Gradient descent
cannot isolate one discriminative pair among the thousands in a long text, so pairs, like single
terms, are first tested using counts. Two terms co-occur if both appear anywhere in the same text.

A pair can only reach minimum support among positive examples if both its terms do, so only
frequent terms are paired. Each gets a bitmap of the examples that contain it, and a task compares
two tiles of bitmaps. The examples are a sample of bounded size, which bounds the bitmap size.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
)

from ledgerlog.llm.arrays import offsets_to_row_indices, flatten_list_array
from ledgerlog.llm.tasks import (
    Batches,
    collect_as_arrow,
    map_partitions,
    map_with_tables,
    materialize,
    sum_partitions,
)

# Significance thresholds, in standard deviations. Pairs far outnumber terms, so they need a
# stricter threshold to limit false positives.
_TERM_NOISE_THRESHOLD = 3
_PAIR_NOISE_THRESHOLD = 6

# Below this support, any two words from a shared sentence would look like a discriminative pair.
_MIN_SUPPORT = 8

_TERMS_PER_TILE = 1024
_CHUNK_SIZE = 1024


def _log_likelihood_ratio(
    counts: np.ndarray, totals: np.ndarray, threshold: int
) -> np.ndarray:
    """Return the absolute log ratio of the two classes' occurrence rates.

    Both arrays hold example counts with one row per class; ``counts`` covers a subset of
    ``totals``. A likelihood-ratio test shrinks the result, to zero within ``threshold`` standard
    deviations.
    """
    scaled = counts * (totals.sum(axis=0) + 1) / (totals + 0.5)
    log_lift = np.log(np.maximum(scaled, 1) / np.maximum(counts.sum(axis=0), 1))
    z_scores = np.sqrt(np.maximum(2 * (counts * log_lift).sum(axis=0), threshold**2))
    return np.abs(np.log1p(scaled[1]) - np.log1p(scaled[0])) * (
        1 - threshold / z_scores
    )


def _count_terms(n_terms: int, batches: Batches) -> np.ndarray:
    counts = np.zeros((2, n_terms))
    for batch in batches:
        offsets, terms = flatten_list_array(batch["terms"])
        indices = (
            np.repeat(batch["label"].to_numpy(), np.diff(offsets)) * n_terms
            + terms.to_numpy()
        )
        np.add.at(counts.ravel(), indices, 1.0)
    return counts


def _build_term_bitmaps(number_of: np.ndarray, batches: Batches) -> Iterator[list]:
    """Yield bitmaps of the examples containing each indexed term, per batch, class and tile."""
    n_tiles = number_of.max() // _TERMS_PER_TILE + 1
    for batch in batches:
        for label in np.unique(labels := batch["label"].to_numpy()):
            examples = batch.filter(labels == label)
            offsets, terms = flatten_list_array(examples["terms"])
            term_indices = number_of[terms.to_numpy()]
            rows = offsets_to_row_indices(offsets)
            term_indices, rows = (
                term_indices[term_indices >= 0],
                rows[term_indices >= 0],
            )
            bits = np.zeros(
                (n_tiles * _TERMS_PER_TILE, len(examples) // 8 + 1), np.uint8
            )
            np.add.at(bits, (term_indices, rows // 8), (1 << rows % 8).astype(np.uint8))
            tiles = [tile.tobytes() for tile in np.split(bits, n_tiles)]
            yield [
                range(n_tiles),
                [label] * n_tiles,
                pa.repeat(examples["digest"][0], n_tiles),
                tiles,
            ]


def _class_bitmaps(parts: pa.ListScalar, label: int) -> np.ndarray:
    """Concatenate a tile's bitmaps over all examples of one class, packed into 64-bit words."""
    buffers = (
        part["bits"].as_buffer()
        for part in parts.values
        if part["label"].as_py() == label
    )
    chunks = [
        np.frombuffer(bits, np.uint8).reshape(_TERMS_PER_TILE, -1) for bits in buffers
    ]
    padding = 8 - sum(chunk.shape[1] for chunk in chunks) % 8
    return np.hstack([*chunks, np.zeros((_TERMS_PER_TILE, padding), np.uint8)]).view(
        np.uint64
    )


def _intersection_counts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the set bits shared by each pair of left and right bitmaps, using matrix products."""
    counts = np.zeros((len(left), len(right)))
    for start in range(0, 8 * left.shape[1], _CHUNK_SIZE):
        left_bits, right_bits = (
            np.unpackbits(
                side.view(np.uint8)[:, start : start + _CHUNK_SIZE], axis=1
            ).astype(np.float32)
            for side in (left, right)
        )
        counts += left_bits @ right_bits.T
    return counts


def _popcounts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


class _Tile(NamedTuple):
    """A tile's first term index, per-class bitmaps, and per-class document frequencies."""

    first: int
    negative: np.ndarray
    positive: np.ndarray
    uses: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch) -> Self:
        bitmaps = [_class_bitmaps(row["parts"][0], label) for label in (0, 1)]
        doc_freqs = np.stack(list(map(_popcounts, bitmaps)))
        return cls(row["tile"][0].as_py() * _TERMS_PER_TILE, *bitmaps, doc_freqs)


def _score_pairs(least: int, left: _Tile, others: pa.RecordBatch) -> Iterator[list]:
    """Yield each term's index and the evidence its best pair adds over either term alone."""
    for right in (_Tile.of(others[row : row + 1]) for row in range(len(others))):
        positive = _intersection_counts(left.positive, right.positive)
        best_scores = np.zeros((2, _TERMS_PER_TILE))
        frequent_pairs = np.argwhere(positive >= least)
        for start in range(0, len(frequent_pairs), _CHUNK_SIZE):
            left_idx, right_idx = terms = frequent_pairs[start : start + _CHUNK_SIZE].T
            negative = _popcounts(left.negative[left_idx] & right.negative[right_idx])
            pair_counts = np.stack([negative, positive[left_idx, right_idx]])
            term_counts = left.uses[:, left_idx], right.uses[:, right_idx]
            scores = np.minimum(
                *(
                    _log_likelihood_ratio(pair_counts, totals, _PAIR_NOISE_THRESHOLD)
                    for totals in term_counts
                )
            )
            np.maximum.at(best_scores, ([[0], [1]], terms), scores)
        side, term = np.nonzero(best_scores)
        yield [np.take([left.first, right.first], side) + term, best_scores[side, term]]


def _compute_pair_evidence(
    examples: DataFrame, is_frequent: np.ndarray, least: int
) -> pa.Table:
    term_to_index = np.where(
        is_frequent, np.cumsum(is_frequent, dtype=np.int32) - 1, -1
    )
    schema = "tile int, label int, digest long, bits binary"
    tiles = materialize(
        map_partitions(examples, partial(_build_term_bitmaps, term_to_index), schema)
        .groupBy("tile")
        .agg(
            sort_array(collect_list(struct("label", "digest", "bits"))).alias("parts")
        ),
        "term-bitmaps",
    )
    scores = map_with_tables(
        tiles.withColumn("host", col("tile")),
        tiles.withColumn("host", explode(sequence(lit(0), "tile"))),
        "host",
        _Tile.of,
        partial(_score_pairs, least),
        "number int, evidence double",
    )
    return collect_as_arrow(scores.groupBy("number").max("evidence"))


def compute_term_evidence(
    examples: DataFrame, class_sizes: np.ndarray, n_terms: int, pair_support: float
) -> np.ndarray:
    """Return each hashed term's evidence: the maximum of its own score and its best pair's score.

    Every pair that occurs in at least a ``pair_support`` fraction of positive examples is tested.
    """
    examples = examples.select("digest", "label", "terms")
    doc_freqs = sum_partitions(examples, partial(_count_terms, n_terms), (2, n_terms))
    evidence = _log_likelihood_ratio(
        doc_freqs, class_sizes[:, None], _TERM_NOISE_THRESHOLD
    )
    min_support = max(math.ceil(pair_support * class_sizes[1]), _MIN_SUPPORT)
    if (is_frequent := doc_freqs[1] >= min_support).any():
        term_indices, pair_evidence = map(
            np.asarray, _compute_pair_evidence(examples, is_frequent, min_support)
        )
        np.maximum.at(
            evidence, np.flatnonzero(is_frequent)[term_indices], pair_evidence
        )
    return evidence
