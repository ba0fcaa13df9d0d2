"""Tests for passage deduplication using content-defined chunking."""

import random
from itertools import pairwise

import numpy as np
import xxhash

from ledgerlog.llm import chunk_dedup, queries
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, generate_text, read_texts
from tests.support.compare import assert_same_rows, collect_rows


def get_covered_positions(spans: list[dict], min_length: int = 0) -> set[int]:
    span_ranges = (range(span["start"], span["end"]) for span in spans)
    return {
        offset
        for span_range in span_ranges
        if len(span_range) >= min_length
        for offset in span_range
    }


def brute_force_chunks(
    text: bytes, settings: chunk_dedup.ChunkingSettings
) -> list[tuple[int, int, int]]:
    """Hash byte by byte, cutting each window at its first mask match or else its minimum hash."""
    gear_table = [
        -int(chunk_dedup.gear_hashes(np.full(16, byte))[0]) for byte in range(256)
    ]
    rolling_hash, cut_costs = 0, [None]
    for byte in text:
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**16
        cut_costs.append(
            rolling_hash if rolling_hash >> (16 - settings.mask_bits) else 0
        )
    cut_points = {0, len(text)}
    for window_start in range(16, len(text) - settings.max_bytes + 2):
        cut_points.add(
            min(
                range(window_start, window_start + settings.max_bytes),
                key=cut_costs.__getitem__,
            )
        )
    chunks = []
    for start, end in pairwise(sorted(cut_points)):
        end = min(max(end, start + settings.min_bytes), len(text))
        start = max(min(start, end - settings.min_bytes), 0)
        chunks.append((start, end, xxhash.xxh64_intdigest(text[start:end], seed=42)))
    return chunks


def test_chunks_match_brute_force(spark):
    texts = {
        n: generate_text(n, num_words)
        for n, num_words in enumerate([0, 1, 4, 17, 20, 60, 400, 7000])
    }
    for settings in (
        chunk_dedup.ChunkingSettings(),
        chunk_dedup.ChunkingSettings(4, 40, 24),
    ):
        chunks_df = chunk_dedup.chunk_documents(
            create_documents_df(spark, texts, partitions=1), settings
        )
        rows = collect_rows(chunks_df, "doc_id", "start", "end", "digest")
        expected = [
            (n, *chunk)
            for n in texts
            for chunk in brute_force_chunks(texts[n].encode(), settings)
        ]
        assert_same_rows(
            [(*location, digest % 2**64) for *location, digest in rows], expected
        )


def test_vectorized_gear_hash_matches_rolling_hash():
    data = np.random.default_rng(0).integers(0, 256, 100, dtype=np.uint8)
    # Sixteen equal bytes hash to their gear value times (2 ** 16 - 1), its negation mod 2 ** 16.
    gear_table = [
        -int(chunk_dedup.gear_hashes(np.full(16, byte))[0]) for byte in range(256)
    ]
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append((2 * rolling_hashes[-1] + gear_table[byte]) % 2**16)
    assert chunk_dedup.gear_hashes(data).tolist() == rolling_hashes[16:]


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(1, 2000)
    docs = create_documents_df(
        spark, {1: text, 2: f"new {text[:5000]} inserted {text[5000:]}"}
    )
    chunks = collect_rows(
        chunk_dedup.chunk_documents(docs), "doc_id", "start", "end", "digest"
    )
    before, after = (
        {digest for doc_id, *_, digest in chunks if doc_id == n} for n in (1, 2)
    )
    assert len(before) > 150 and len(before - after) <= 8
    assert {end - start for _, start, end, _ in chunks} <= set(range(32, 16 + 96))


def test_periodic_text_produces_few_chunks_and_keeps_first_occurrence(spark):
    docs = create_documents_df(
        spark, {1: "a" * 500_000, 2: f"begin {'word ' * 100_000}end"}
    )
    assert chunk_dedup.chunk_documents(docs).count() < 12
    deduped_texts = dict(
        collect_rows(chunk_dedup.remove_passages(docs), "doc_id", "text")
    )
    assert deduped_texts == {1: "a" * 16, 2: "begin word end"}


def test_keeps_only_first_occurrence_of_fifty_word_passage(spark):
    passages = [generate_text(1000 + n, 51) for n in range(20)]
    parts_by_doc = {
        n: (f"{generate_text(n, 5 + n)} <{n}", passages[n % 20], f"{n}> end")
        for n in range(80)
    }
    texts = {n: " ".join(parts) for n, parts in parts_by_doc.items()}
    deduped_texts = dict(
        collect_rows(
            chunk_dedup.remove_passages(create_documents_df(spark, texts)),
            "doc_id",
            "text",
        )
    )
    for n, (prefix, _, suffix) in parts_by_doc.items():
        assert deduped_texts[n] == (texts[n] if n < 20 else f"{prefix} {suffix}")


def test_text_without_spaces_is_cut_at_character_boundaries(spark):
    passage = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x9000), k=150)))
    # The surrounding characters differ by one byte each, so the match starts and ends mid-character.
    texts = {1: f"一{passage}一", 2: f"帀{passage}丁"}
    deduped_texts = dict(
        collect_rows(
            chunk_dedup.remove_passages(create_documents_df(spark, texts)),
            "doc_id",
            "text",
        )
    )
    assert deduped_texts == {1: texts[1], 2: "帀丁"}


def test_removes_only_duplicates_with_high_recall_on_long_spans(spark, any_corpus):
    texts = read_texts(any_corpus)
    deduped_df = chunk_dedup.remove_passages(
        queries.read_corpus_table(spark, any_corpus)
    )
    removed_positions = {
        doc_id: get_covered_positions(spans)
        for doc_id, spans in collect_rows(deduped_df, "doc_id", "spans")
    }
    assert removed_positions.keys() == texts.keys()
    for doc_id, _, spans, _ in brute_force.remove_duplicate_substrings(texts, 32):
        assert removed_positions[doc_id] <= get_covered_positions(spans)
    for doc_id, _, spans, _ in brute_force.remove_duplicate_substrings(texts, 240):
        assert len(
            get_covered_positions(spans) - removed_positions[doc_id]
        ) <= 64 * len(spans)


def test_query_removal_counts_match_output_text(spark, sample_corpus):
    result_df = queries.substring_dedup(spark, sample_corpus)
    rows = collect_rows(result_df, "n_bytes", "n_removed", "n_spans", "text")
    assert all(
        n_bytes - n_removed == len(text.encode())
        for n_bytes, n_removed, _, text in rows
    )
    assert {(n_removed > 0, n_spans > 0) for _, n_removed, n_spans, _ in rows} == {
        (0, 0),
        (1, 1),
    }


def test_preserves_schema_and_drops_fully_duplicated_documents(spark):
    text = generate_text(1, 80)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (3, f"née {text}"),
        (4, None),
        (5, ""),
    ]
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "-1L AS n_chars", "'x' AS spans", "'y' AS `a.b`"
    )
    deduped_df = chunk_dedup.deduplicate_passages(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (1, text, -1),
        (1, text, -1),
        (3, "née ", 4),
        (4, None, -1),
        (5, "", -1),
    ]
    assert_same_rows(collect_rows(deduped_df), [(*row, "x", "y") for row in expected])
