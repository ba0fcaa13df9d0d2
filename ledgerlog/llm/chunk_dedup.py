"""Deduplicate passages using content-defined chunking.

A gear rolling hash sets the chunk boundaries, so a passage yields the same chunks regardless of its
offset or any text inserted before it (Xia et al., "FastCDC", 2016). A chunk whose digest occurs
earlier is a duplicate. Passages rarely align with chunk boundaries, so each span of duplicate
chunks is then extended for as long as its text matches the earlier occurrence.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from ledgerlog.llm import spans
from ledgerlog.llm.arrays import select_minimizers, run_offsets
from ledgerlog.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, keyed_texts, row_struct
from ledgerlog.llm.hashing import avalanche, xxh64
from ledgerlog.llm.passages import find_passage_spans
from ledgerlog.llm.tasks import map_text_batches, materialize
from ledgerlog.llm.texts import Texts
from ledgerlog.operators.lookup import lookup_join

# A gear hash shifts one bit per byte, so a 16-bit hash depends on the last 16 bytes.
_GEAR_BITS = 16
_GEAR_TABLE = avalanche(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


@dataclass(frozen=True)
class ChunkingSettings:
    """Settings for content-defined chunking.

    Attributes:
        mask_bits: Number of leading gear hash bits that must be zero at a chunk boundary.
        max_bytes: A span of this length with no such boundary is split at its minimum hash.
        min_bytes: Shorter chunks are extended into a neighbour to avoid accidental matches.
    """

    mask_bits: int = 6
    max_bytes: int = 96
    min_bytes: int = 32

    @property
    def margin(self) -> int:
        """Maximum number of bytes a passage can extend beyond the chunks it fully contains."""
        return _GEAR_BITS + self.max_bytes + self.min_bytes


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` from the 16th byte onward, in four passes."""
    hashes, covered = _GEAR_TABLE[data], 1
    while covered < _GEAR_BITS:
        hashes = (hashes[:-covered] << covered) + hashes[covered:]
        covered *= 2
    return hashes


def _collapse_repeated_chunks(rows: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Return offsets that merge each run of within-document duplicates, except its last chunk.

    Periodic text is split at every period. Collapsing reduces it to a few rows at any length.
    """
    order = np.lexsort((digests, rows))
    is_duplicate = np.ones(len(rows), bool)
    is_duplicate[order[run_offsets(rows[order], digests[order])[:-1]]] = False
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-2] = ~(is_duplicate[:-2] & is_duplicate[1:-1] & is_duplicate[2:])
    return np.flatnonzero(is_boundary)


def _cut(chunking: ChunkingSettings, batch: pa.RecordBatch) -> list:
    def score_boundaries(data: np.ndarray, _gram: int) -> np.ndarray:
        # Positions that pass the mask all tie for the minimum, so each becomes a boundary.
        hashes = gear_hashes(data)
        hashes *= (hashes >> (_GEAR_BITS - chunking.mask_bits)) > 0
        return hashes.astype(np.uint64) << 32

    data, offsets = Texts.of(batch["text"])
    minimizers = select_minimizers(
        data, offsets, score_boundaries, _GEAR_BITS, _GEAR_BITS + chunking.max_bytes - 1
    )
    boundaries = np.concatenate(
        [offsets[minimizers.row] + minimizers.position + _GEAR_BITS, offsets]
    )
    boundaries.sort(kind="stable")
    is_nonempty = boundaries[:-1] < boundaries[1:]
    starts = boundaries[:-1][is_nonempty]
    ends = boundaries[1:][is_nonempty]
    rows = np.searchsorted(offsets, starts, "right") - 1
    doc_starts = offsets[rows]
    doc_ends = offsets[rows + 1]
    ends = np.clip(starts + chunking.min_bytes, ends, doc_ends)
    starts = np.clip(ends - chunking.min_bytes, doc_starts, starts)
    digests = xxh64(data, starts, ends).view(np.int64)
    group_offsets = _collapse_repeated_chunks(rows, digests)
    first_idx = group_offsets[:-1]
    last_idx = group_offsets[1:] - 1
    keys = batch.select(DOC_KEY).take(rows[first_idx]).columns
    return [
        *keys,
        (starts - doc_starts)[first_idx],
        (ends - doc_starts)[last_idx],
        digests[first_idx],
    ]


def chunk_documents(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return one row per chunk: ``DOC_KEY``, byte offsets ``start`` and ``end``, and ``digest``.

    Consecutive within-document duplicates may be collapsed into one row with the first digest.
    """
    schema = f"{DOC_KEY_SCHEMA}, start int, end int, digest long"
    return map_text_batches(keyed_texts(docs), partial(_cut, chunking), schema)


def _duplicate_span_edges(chunks: DataFrame) -> DataFrame:
    """Return both edges of each span of duplicate chunks, with their positions in the original."""
    location = struct(*DOC_KEY, "start")
    originals = (
        chunks.groupBy("digest")
        .agg(F.min(location).alias("original"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    duplicates = col("repeats")
    duplicates_by_doc = (
        lookup_join(chunks, originals.hint("merge"), ["digest"], "inner")
        .filter(location != col("original"))
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_set(struct("start", "end", "original"))).alias("repeats")
        )
    )

    def find_edges(side: str, step: int) -> Column:
        def is_outermost(chunk: Column, index: Column) -> Column:
            adjacent = get(duplicates, index + step)
            return (
                adjacent.isNull()
                | (adjacent.end < chunk.start)
                | (chunk.end < adjacent.start)
            )

        def build_edge(chunk: Column) -> Column:
            origin = struct(
                *(chunk.original[name].alias(name) for name in DOC_KEY),
                (chunk.original.start + chunk[side] - chunk.start).alias("place"),
                lit(step < 0).alias("opens"),
            )
            return struct(chunk[side].alias("place"), origin.alias("origin"))

        return transform(F.filter(duplicates, is_outermost), build_edge)

    return duplicates_by_doc.select(
        *DOC_KEY, inline(concat(find_edges("start", -1), find_edges("end", 1)))
    )


def _with_edge_context(edges: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Return each document's sorted ``edges``, with the original's adjacent bytes in ``beyond``."""

    def extract_context(origin: Column) -> Column:
        start = when(origin.opens, greatest(origin.place - margin, lit(0)))
        length = coalesce(origin.place - start, lit(margin))
        context = substring("text", coalesce(start, origin.place) + 1, length)
        return struct(origin.alias("origin"), context.alias("beyond"))

    origins_by_doc = edges.groupBy(
        *(col("origin")[name].alias(name) for name in DOC_KEY)
    ).agg(collect_set("origin").alias("origins"))
    # Force a sort-merge join: edges compress so well that Spark would broadcast a whole corpus's.
    source_texts = texts.join(origins_by_doc.hint("merge"), DOC_KEY)
    contexts = source_texts.select(inline(transform("origins", extract_context)))
    return (
        lookup_join(edges, contexts.distinct().hint("merge"), ["origin"], "inner")
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(struct("place", "beyond"))).alias("edges"))
    )


def _remove_duplicate_passages(
    docs: DataFrame, min_bytes: int, chunking: ChunkingSettings, *extra_cols: Column
) -> DataFrame:
    @arrow_udf(spans.SPANS_TYPE)
    def find_passages(texts: pa.Array, edges: pa.Array) -> pa.Array:
        return find_passage_spans(texts, edges, min_bytes)

    edges = materialize(
        _duplicate_span_edges(chunk_documents(docs, chunking)), "repeated-chunks"
    )
    edges = materialize(
        _with_edge_context(edges, keyed_texts(docs), chunking.margin), "chunk-edges"
    )
    return (
        keyed_texts(docs, *extra_cols)
        .join(edges.hint("merge"), DOC_KEY, "left")
        .withColumn(
            "spans", find_passages(when(isnotnull("edges"), col("text")), "edges")
        )
        .withColumn(
            "kept", spans.remove_spans(col("text"), col("spans")).cast("string")
        )
    )


def remove_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    chunking: ChunkingSettings = ChunkingSettings(),
) -> DataFrame:
    """Remove passages of at least ``min_bytes`` that duplicate earlier text, at word boundaries.

    "Earlier" means a lower ``doc_id``, or a lower offset in the same document. With the defaults,
    any 240-byte passage contains a full chunk. The whole passage is removed unless an outer chunk
    first occurred in a different context, which can leave up to ``chunking.margin`` bytes on that
    side. Removal requires several matching chunks or bytes, so a single digest collision cannot
    trigger it. Duplicate rows are not matched against each other. Null text is treated as empty,
    rows with a null ``doc_id`` are dropped, and other columns are ignored.

    Returns:
        ``doc_id``, ``n_bytes``, the removed byte ``spans``, and the remaining ``text``.
    """
    return _remove_duplicate_passages(docs, min_bytes, chunking).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        col("kept").alias("text"),
    )


def deduplicate_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    chunking: ChunkingSettings = ChunkingSettings(),
) -> DataFrame:
    """Remove duplicate passages like ``remove_passages``, preserving all columns of ``docs``.

    Rows with nothing removed are unchanged, even if their text is null or empty. Rows reduced to
    whitespace are dropped. For the other modified rows, ``n_chars`` is recomputed if present.
    """
    # The text is carried in its own column, so the struct only needs to record whether it is null.
    row_without_text = row_struct().withField("text", when(isnotnull("text"), lit("")))
    is_modified = size("spans") > 0
    row = col("row")
    row = row.withField("text", when(row.text.isNotNull(), col("kept")))
    if "n_chars" in docs.columns:
        n_chars = F.length("kept").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, n_chars).otherwise(col("row.n_chars"))
        )
    return (
        _remove_duplicate_passages(
            docs, min_bytes, chunking, row_without_text.alias("row")
        )
        .filter(~is_modified | col("kept").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )
