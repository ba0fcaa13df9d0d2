"""Detect benchmark contamination in training documents using winnowing.

Both sides keep only the minimum-hash n-gram of each window of words (Schleimer, Wilkerson and
Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003). A shared window yields the
same fingerprint on both sides, so the fingerprint join has no false negatives. Each candidate match
is then extended word by word in both directions, and kept if it reaches the window length.

The benchmark can be any size. Only a fixed-size Bloom filter of its fingerprints is broadcast, and
it filters out nearly all of the corpus before the join. Any number of items may share a template,
so fingerprints reference their item set by digest, and only the final report lists the item ids.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_set,
    flatten,
    floor,
    isnotnull,
    lit,
    reverse,
    sort_array,
    xxhash64,
    zip_with,
)

from ledgerlog.llm import spans
from ledgerlog.llm.arrays import TILE, Minimizers, select_minimizers
from ledgerlog.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    keyed_texts,
    text_bytes,
    exclude_documents,
)
from ledgerlog.llm.hashing import gram_hashes, avalanche
from ledgerlog.llm.tasks import (
    Batches,
    rebatch_by_text_size,
    map_partitions,
    materialize,
)
from ledgerlog.llm.texts import LETTERS_AND_DIGITS, Texts
from ledgerlog.operators.lookup import lookup_join

FILTER_BYTES = 1 << 23

_PAGE_WORDS = 1024

# A fingerprint, with enough context words to cover every window that selected it.
_FINGERPRINT_SCHEMA = """
    window_words int, fingerprint long, position int, before array<binary>, onward array<binary>
"""
_FINGERPRINT_KEY = ["window_words", "fingerprint", "before", "onward"]


class _Winnower:
    """Splits a batch of texts into words and fingerprints them for any window length."""

    def __init__(self, batch: pa.RecordBatch, gram: int):
        self._words = Texts.of(batch["text"]).lower().words(LETTERS_AND_DIGITS)
        self._hashes = self._words.hashes()
        self._gram = gram
        self.n_words = np.diff(self._words.offsets)

    def marks(
        self, window: int, predicate: Callable[[Minimizers], np.ndarray]
    ) -> Iterator[tuple]:
        """Yield row indices and fingerprint columns, filtered by ``predicate``, tile by tile."""
        words, gram = self._words, min(self._gram, window)
        minimizers = select_minimizers(
            self._hashes, words.offsets, gram_hashes, gram, window
        )
        selected = np.flatnonzero(predicate(minimizers))
        for start in range(0, len(selected), TILE):
            rows, _, _, position, hashes = (
                field[selected[start : start + TILE]] for field in minimizers
            )
            word_idx = words.offsets[rows] + position
            n_before = np.minimum(window - gram, position)
            n_onward = np.minimum(window, self.n_words[rows] - position)
            context = words.lists(word_idx - n_before, n_before), words.lists(
                word_idx, n_onward
            )
            yield rows, [
                np.full(len(rows), window),
                hashes.view(np.int64),
                position,
                *context,
            ]


def _fingerprint_items(window: int, gram: int, batches: Batches) -> Iterator[list]:
    for batch in rebatch_by_text_size(batches):
        winnower = _Winnower(batch, gram)
        sizes = np.clip(winnower.n_words, 1, window)
        for size in np.unique(sizes).tolist():
            for rows, fingerprints in winnower.marks(
                size, lambda minimizers: sizes[minimizers.row] == size
            ):
                yield [batch["item_id"].take(rows), *fingerprints]


def _fingerprint_benchmark(
    benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return distinct fingerprints with an ``item_set`` digest, and each set's ``item_id`` rows.

    This way, items that share a template produce a single match.
    """
    items = benchmark.select(col("item_id").cast("string"), text_bytes().alias("text"))
    item_fingerprints = (
        map_partitions(
            items,
            partial(_fingerprint_items, window, gram),
            f"item_id string, {_FINGERPRINT_SCHEMA}",
        )
        .select(*_FINGERPRINT_KEY, "item_id")
        .distinct()
    )
    # The 128-bit digest is partially aggregated before the shuffle, regardless of set size.
    digest = array(*(bit_xor(xxhash64(lit(seed), "item_id")) for seed in range(2)))
    fingerprints = materialize(
        item_fingerprints.groupBy(*_FINGERPRINT_KEY).agg(digest.alias("item_set")),
        "benchmark-fingerprints",
    )
    return (
        fingerprints,
        lookup_join(item_fingerprints, fingerprints, _FINGERPRINT_KEY, "inner")
        .select("item_set", "item_id")
        .distinct(),
    )


def _bloom_filter_bits(
    fingerprints: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's 64-bit Bloom filter slot and the mask of its three bits."""
    mixed, one = avalanche(fingerprints), np.uint64(1)
    bits = (
        (one << (mixed & 63))
        | (one << ((mixed >> 6) & 63))
        | (one << ((mixed >> 12) & 63))
    )
    return ((mixed >> 18) % n_slots).view(np.int64), bits.view(np.int64)


def _build_bloom_filter(fingerprints: DataFrame, n_slots: int) -> np.ndarray:
    def hash_to_slots(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            yield _bloom_filter_bits(
                batch["fingerprint"].to_numpy().view(np.uint64), n_slots
            )

    slot_bits = (
        map_partitions(
            fingerprints.select("fingerprint"), hash_to_slots, "slot long, bits long"
        )
        .groupBy("slot")
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(n_slots, np.int64)
    bloom[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
    return bloom


def _fingerprint_documents(
    sizes: list[int], gram: int, bloom: Broadcast, batches: Batches
) -> Iterator[list]:
    """Yield an ``n_words`` row per document, and a row per fingerprint passing the Bloom filter."""

    def might_contain(minimizers: Minimizers) -> np.ndarray:
        slot, bits = _bloom_filter_bits(minimizers.hash, len(bloom.value))
        return (bloom.value[slot] & bits) == bits

    for batch in rebatch_by_text_size(batches):
        winnower = _Winnower(batch, gram)
        keys = batch.select(DOC_KEY)
        yield [
            *keys.columns,
            winnower.n_words,
            *(pa.nulls(len(batch)) for _ in _FINGERPRINT_SCHEMA.split(",")),
        ]
        for size in sizes:
            for rows, fingerprints in winnower.marks(size, might_contain):
                yield [*keys.take(rows).columns, pa.nulls(len(rows)), *fingerprints]


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays."""
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False).cast("int") - 1


def _find_matching_spans(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Join on fingerprints, extend each match, and keep those at least one window long."""
    join_keys = ["window_words", "fingerprint"]
    candidates = doc_fingerprints.alias("doc").join(
        item_fingerprints.alias("item"), join_keys
    )
    n_before = _common_prefix_length(reverse("doc.before"), reverse("item.before"))
    n_onward = _common_prefix_length(col("doc.onward"), col("item.onward"))
    position = col("doc.position")
    return candidates.filter(n_before + n_onward >= col("window_words")).select(
        *DOC_KEY,
        "item_set",
        array(spans.span(position - n_before, position + n_onward)).alias("spans"),
    )


def _merge_spans(matches: DataFrame, *extra_keys: Column) -> DataFrame:
    """Merge overlapping ``spans``, grouped by document and any ``extra_keys``."""
    all_spans = flatten(collect_set("spans"))
    merged = spans.merge_spans(all_spans.start, all_spans.end)
    return matches.groupBy(*DOC_KEY, *extra_keys).agg(merged.alias("spans"))


def _collect_item_ids(matches: DataFrame, set_members: DataFrame) -> DataFrame:
    """Collect each document's sorted ``item_ids``, looking up each item set once per document."""
    return (
        lookup_join(
            matches.select(*DOC_KEY, "item_set").distinct(),
            set_members,
            ["item_set"],
            "inner",
        )
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 8,
    percent: int = 5,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text
    has no words, so such a document is clean and such an item matches nothing. Items with a null id
    still match but are not listed. Duplicate items count once, duplicate documents each get a row,
    documents with a null id are dropped, and other columns are ignored.

    Args:
        docs: Documents to check.
        benchmark: Benchmark items, with ``item_id`` and ``text`` columns.
        window: Number of consecutive words required for a match. Shorter items must match in full.
        gram: Number of words per fingerprint. Does not affect the result.
        percent: Minimum percentage of matched words for a document to be contaminated. At least
            one word must match.
        filter_bytes: Bloom filter size. Half a byte per benchmark word is plenty; a smaller filter
            only makes the join larger.

    Returns:
        ``DOC_KEY``, ``n_words``, the matched word ``spans``, their total length ``n_hit``, the
        sorted matching ``item_ids``, and ``contaminated``. Item ids are only computed if selected.
    """
    item_fingerprints, set_members = _fingerprint_benchmark(benchmark, window, gram)
    sizes = item_fingerprints.agg(collect_set("window_words")).first()[0] or [window]
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, filter_bytes // 8)
    )

    fingerprint_batches = partial(_fingerprint_documents, sizes, gram, bloom)
    doc_fingerprints = map_partitions(
        keyed_texts(docs),
        fingerprint_batches,
        f"{DOC_KEY_SCHEMA}, n_words long, {_FINGERPRINT_SCHEMA}",
    )
    doc_fingerprints = materialize(doc_fingerprints, "document-fingerprints")
    matches = _find_matching_spans(doc_fingerprints, item_fingerprints)
    # Merge spans per page first to avoid collecting all of a long document's matches at once.
    doc_matches = _merge_spans(
        _merge_spans(matches, floor(col("spans")[0].start / _PAGE_WORDS))
    )
    doc_matches = doc_matches.join(
        _collect_item_ids(matches, set_members).hint("merge"), DOC_KEY, "left"
    )
    n_hit = col("n_hit")
    # Force a sort-merge join: word counts compress so well that Spark underestimates their size.
    return (
        doc_fingerprints.filter(isnotnull("n_words"))
        .join(doc_matches.hint("merge"), DOC_KEY, "left")
        .select(
            *DOC_KEY,
            "n_words",
            spans.spans_or_empty("spans").alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
        .withColumn("n_hit", spans.total_length("spans"))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= percent * col("n_words"))
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    report = find_contamination(docs, benchmark, **settings)
    return exclude_documents(docs, report.filter("contaminated"))
