"""Deduplicate exact substrings of a minimum length using a depth-limited suffix radix sort.

Suffixes are sorted only by their first ``width`` bytes (their *window*), most significant digit
first. A suffix in a singleton bucket is unique and needs no further sorting, so the buckets that
remain at full depth are exactly the duplicate windows.

The leading digit partitions the suffixes across the cluster. Leading bytes would make a poor
partition key: a few values dominate in text, and adjacent suffixes would land in different
partitions, each shuffling a full window. The leading digit is instead the window's *anchor*, its
minimizer (the n-gram with the lowest hash). Equal windows share an anchor, most anchors occur once,
and dozens of adjacent suffixes are shuffled as a single *run*. The remaining digits are the
window's actual bytes, so hash collisions cannot cause false matches.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    inline,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from ledgerlog.llm import spans
from ledgerlog.llm.arrays import (
    select_minimizers,
    lengths_to_offsets,
    offsets_to_row_indices,
    slices_by_size,
    concat_ranges,
    run_offsets,
    flatten_list_array,
)
from ledgerlog.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, keyed_texts
from ledgerlog.llm.hashing import sliding_uint64, gram_hashes, xxh64
from ledgerlog.llm.tasks import (
    Batches,
    rebatch_by_text_size,
    map_partitions,
    map_text_batches,
    materialize,
)
from ledgerlog.llm.texts import Texts, slice_array
from ledgerlog.operators.lookup import lookup_join

MAX_BUCKET_RUNS = 4096

_ANCHOR_BYTES = 32
_DIGIT_BYTES = 4
_MERGED_RUN_WINDOWS = 256
_COMBINED_BYTES = 1 << 21
_COMBINED_SUFFIXES = 1 << 19


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes within each bucket.

    ``bucket_offsets`` indexes into ``starts``. Returns the stable sort order and the offsets into
    it of each group of suffixes whose first ``depth`` bytes are equal.
    """
    digits = sliding_uint64(data, ">")
    order = np.arange(len(starts))
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[bucket_offsets] = True
    active = np.arange(len(starts))
    for byte_offset in range(0, depth, _DIGIT_BYTES):
        active = active[~(is_boundary[active] & is_boundary[active + 1])]
        suffixes = order[active]
        bits = 8 * min(_DIGIT_BYTES, depth - byte_offset)
        bucket_ids = np.cumsum(is_boundary[active], dtype=np.uint64)
        keys = (bucket_ids << bits) | (
            digits[starts[suffixes] + byte_offset] >> (64 - bits)
        )
        permutation = np.argsort(keys, kind="stable")
        order[active] = suffixes[permutation]
        is_boundary[active[run_offsets(keys[permutation])[:-1]]] = True
    return order, np.flatnonzero(is_boundary)


def _split_into_anchored_runs(width: int, batch: pa.RecordBatch) -> list:
    """Split texts into runs, merging and counting runs of periodic text that share an anchor."""
    gram_size = min(_ANCHOR_BYTES, (width + 1) // 2)
    minimizers = select_minimizers(
        *Texts.of(batch["text"]), gram_hashes, gram_size, width
    )
    offsets = run_offsets(
        minimizers.row, minimizers.hash, minimizers.first_window // _MERGED_RUN_WINDOWS
    )
    first, last = offsets[:-1], offsets[1:] - 1
    return [
        *batch.select(DOC_KEY).take(minimizers.row[first]).columns,
        minimizers.first_window[first],
        minimizers.first_window[last] + minimizers.windows[last],
        minimizers.hash[first].view(np.int64),
        np.diff(offsets),
    ]


def _find_candidate_runs(
    texts: DataFrame, width: int, max_bucket_runs: int
) -> DataFrame:
    """Run the first radix pass, returning each document's ``runs`` whose anchor is not unique."""
    schema = f"{DOC_KEY_SCHEMA}, start int, end int, anchor long, occurrences int"
    runs = map_text_batches(texts, partial(_split_into_anchored_runs, width), schema)
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("occurrences").alias("size"))
        .filter("size > 1")
        .select("anchor", (col("size") > max_bucket_runs).alias("crowded"))
    )
    return (
        lookup_join(runs, shared_anchors, ["anchor"], "inner")
        .groupBy(*DOC_KEY)
        .agg(collect_set(struct("start", "end", "anchor", "crowded")).alias("runs"))
    )


def _corpus_order_keys(
    batch: pa.RecordBatch, rows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Build sort keys that order a batch's positions by document key, then by byte offset."""
    keys = [batch[name].to_numpy() for name in DOC_KEY]
    order = np.lexsort(keys[::-1])
    doc_ranks = np.empty(len(batch), np.int64)
    doc_ranks[order] = offsets_to_row_indices(
        run_offsets(*(key[order] for key in keys))
    )
    return (doc_ranks[rows] << 32) | positions


def _earliest_per_group(
    sort_keys: np.ndarray, order: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the suffixes with the lowest key in each ``sort_suffixes`` group, in input order."""
    sort_keys = sort_keys[order]
    min_keys = np.repeat(np.minimum.reduceat(sort_keys, offsets[:-1]), np.diff(offsets))
    return np.sort(order[sort_keys == min_keys])


def _extract_run_bytes(width: int, batches: Batches) -> Iterator[list]:
    """Extract the bytes of each candidate run and assign it to a bucket.

    Suffixes in skewed buckets are sorted and deduplicated map-side first. Only the earliest in each
    group is emitted, as a single-window run bucketed by the hash of its full window.
    """
    for batch in rebatch_by_text_size(batches, _COMBINED_BYTES):
        data, offsets = Texts.of(batch["text"])
        list_offsets, runs = flatten_list_array(batch["runs"])
        run_rows = offsets_to_row_indices(list_offsets)
        start, end, anchor, is_skewed = (np.asarray(field) for field in runs.flatten())

        rows = run_rows[~is_skewed]
        positions = start[~is_skewed]
        text = slice_array(
            data, offsets[rows] + positions, offsets[rows] + end[~is_skewed] + width - 1
        )
        yield [
            *batch.select(DOC_KEY).take(rows).columns,
            positions,
            anchor[~is_skewed],
            text,
        ]

        run_rows, start, counts = (
            run_rows[is_skewed],
            start[is_skewed],
            (end - start)[is_skewed],
        )
        for chunk in slices_by_size(counts, _COMBINED_SUFFIXES):
            rows = np.repeat(run_rows[chunk], counts[chunk])
            positions = concat_ranges(start[chunk], counts[chunk])
            suffix_starts = offsets[rows] + positions
            sorted_groups = sort_suffixes(
                data, suffix_starts, lengths_to_offsets([len(suffix_starts)]), width
            )
            earliest = _earliest_per_group(
                _corpus_order_keys(batch, rows, positions), *sorted_groups
            )
            windows = data, suffix_starts[earliest], suffix_starts[earliest] + width
            keys = batch.select(DOC_KEY).take(rows[earliest]).columns
            yield [
                *keys,
                positions[earliest],
                xxh64(*windows).view(np.int64),
                slice_array(*windows),
            ]


def _align_batches_to_buckets(batches: Batches) -> Batches:
    """Rebatch input sorted by bucket so that no bucket is split across batches."""
    pending = []
    for batch in rebatch_by_text_size(batches):
        batch = pa.concat_batches([*pending, batch])
        last_bucket_start = run_offsets(batch["bucket"].to_numpy())[-2]
        pending = [batch[last_bucket_start:]]
        yield batch[:last_bucket_start]
    yield from pending


def _find_first_occurrences(width: int, batches: Batches) -> Iterator[list]:
    """Run the remaining radix passes, yielding ranges of windows with no earlier occurrence."""
    for batch in _align_batches_to_buckets(batches):
        data, offsets = Texts.of(batch["text"])
        counts = np.diff(offsets) - width + 1
        window_offsets = lengths_to_offsets(counts)
        rows = offsets_to_row_indices(window_offsets)
        positions = concat_ranges(batch["start"].to_numpy(), counts)
        bucket_offsets = window_offsets[run_offsets(batch["bucket"].to_numpy())]
        sorted_groups = sort_suffixes(
            data, concat_ranges(offsets[:-1], counts), bucket_offsets, width
        )
        earliest = _earliest_per_group(
            _corpus_order_keys(batch, rows, positions), *sorted_groups
        )
        range_offsets = run_offsets(rows[earliest], earliest - np.arange(len(earliest)))
        first = earliest[range_offsets[:-1]]
        last = earliest[range_offsets[1:] - 1]
        yield [
            *batch.select(DOC_KEY).take(rows[first]).columns,
            positions[first],
            positions[last] + 1,
        ]


def _covered_bytes(width: int, edges: Column) -> Column:
    """Convert window ranges, given as alternating start and end ``edges``, to merged byte spans."""
    byte_spans = transform(
        sequence(lit(0), size(edges) - 2, lit(2)),
        lambda i: spans.span(edges[i], edges[i + 1] + width - 1),
    )
    return spans.evaluate_once(
        F.filter(byte_spans, lambda span: span.end - span.start >= width),
        lambda covered: spans.merge_spans(covered.start, covered.end),
    )


def find_repeated_spans(
    docs: DataFrame, width: int = 100, max_bucket_runs: int = MAX_BUCKET_RUNS
) -> DataFrame:
    """Return the byte ``spans`` covered by previously seen windows, for documents that have any.

    Args:
        docs: The input documents.
        width: Minimum length of a duplicate substring, in bytes.
        max_bucket_runs: Buckets with more runs than this are split. Does not affect the result.
    """
    texts = keyed_texts(docs)
    candidates = materialize(
        _find_candidate_runs(texts, width, max_bucket_runs), "suffix-runs"
    )
    runs = map_partitions(
        texts.join(candidates, DOC_KEY),
        partial(_extract_run_bytes, width),
        f"{DOC_KEY_SCHEMA}, start int, bucket long, text binary",
    )
    # Deduplicate runs with identical bytes: only the earliest can contain a first occurrence.
    distinct_runs = (
        runs.repartition("bucket")
        .groupBy("bucket", "text")
        .agg(F.min(struct(*DOC_KEY, "start")).alias("earliest"))
        .select("bucket", "text", "earliest.*")
        .sortWithinPartitions("bucket")
    )
    first_occurrences = map_partitions(
        distinct_runs,
        partial(_find_first_occurrences, width),
        f"{DOC_KEY_SCHEMA}, start int, end int",
    )
    # First occurrences lie within candidate runs, so their combined, sorted boundaries alternate
    # between the start and end of a range of duplicate windows.
    edges = sort_array(concat(collect_list("start"), collect_list("end")))
    ranges = (
        candidates.select(*DOC_KEY, inline("runs"))
        .select(*first_occurrences.columns)
        .union(first_occurrences)
    )
    covered = spans.evaluate_once(col("edges"), partial(_covered_bytes, width))
    repeated_spans = (
        ranges.groupBy(*DOC_KEY)
        .agg(edges.alias("edges"))
        .select(*DOC_KEY, covered.alias("spans"))
    )
    return materialize(repeated_spans, "repeated-spans")


def remove_repeats(
    docs: DataFrame, width: int = 100, max_bucket_runs: int = MAX_BUCKET_RUNS
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that has an earlier occurrence.

    An occurrence is earlier if it has a lower ``doc_id``, or a lower offset in the same document.
    Substrings may overlap but never cross documents, and are all matched against the original
    input. Texts shorter than ``width`` are unchanged, and a duplicated row does not match itself.
    Null texts are treated as empty, rows with a null id are dropped, and other columns are ignored.

    Returns:
        ``doc_id``, ``n_bytes``, the removed ``spans``, and the ``kept`` bytes. A span boundary can
        fall inside a multibyte character, so ``kept`` may not be valid UTF-8.
    """
    removed = spans.spans_or_empty("spans")
    return (
        keyed_texts(docs)
        .join(find_repeated_spans(docs, width, max_bucket_runs), DOC_KEY, "left")
        .select(
            "doc_id",
            length("text").cast("long").alias("n_bytes"),
            removed.alias("spans"),
            spans.remove_spans(col("text"), removed).alias("kept"),
        )
    )
