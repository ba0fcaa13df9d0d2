"""Tests for the array helpers shared by the operators."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlog.llm import arrays, hashing, tasks
from ledgerlog.llm.fragments import FragmentCache
from ledgerlog.llm.texts import NON_WHITESPACE, Texts


def test_xxh64_matches_reference_library_for_all_slice_lengths():
    data = np.random.default_rng(0).integers(0, 256, 200, dtype=np.uint8)
    starts = 200 - np.arange(100)
    expected = [xxhash.xxh64_intdigest(data[start:].tobytes(), 42) for start in starts]
    assert hashing.xxh64(data, starts, np.full(100, 200)).tolist() == expected


@settings(database=None, deadline=None)
@given(st.lists(st.text(" \n\taBé\x1c", max_size=12), max_size=6))
def test_words_do_not_cross_text_boundaries(texts):
    words = Texts.of(pa.array(["skipped", *texts])[1:]).lower().words(NON_WHITESPACE)
    actual = words.lists(words.offsets[:-1], np.diff(words.offsets))
    assert actual.to_pylist() == [text.encode().lower().split() for text in texts]


@pytest.mark.parametrize(("gram", "window"), [(1, 1), (3, 3), (2, 9), (5, 40)])
def test_selects_minimizer_for_each_window_across_tiles(monkeypatch, gram, window):
    monkeypatch.setattr(arrays, "TILE", 16)
    offsets = arrays.lengths_to_offsets([0, 90, 3, 0, 41, 150, 0])
    values = np.random.default_rng(1).integers(0, 3, offsets[-1], dtype=np.uint8)
    expected = []
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        for window_start in range(end - start - window + 1):
            hashes = hashing.gram_hashes(values[start + window_start :][:window], gram)
            expected.append((row, window_start, window_start + (hashes >> 32).argmin()))
    runs = arrays.select_minimizers(values, offsets, hashing.gram_hashes, gram, window)
    assert expected == [
        (row, window_start + step, position)
        for row, window_start, n_windows, position, _ in zip(*runs)
        for step in range(n_windows)
    ]


def test_batches_are_split_and_merged_by_text_size():
    sizes = [[400, 400], [], [100, 3000, 0], [0] * 12]
    batches = (
        pa.record_batch({"text": pa.array([b"x" * n for n in s], "binary")})
        for s in sizes
    )
    rebatched = tasks.rebatch_by_text_size(batches, 1000)
    assert [list(map(len, batch["text"].to_pylist())) for batch in rebatched] == [
        [400, 400, 100, 3000],
        [0],
        [0] * 10,
        [0] * 2,
    ]


def test_gathers_variable_length_ranges_across_tiles(monkeypatch):
    monkeypatch.setattr(arrays, "TILE", 4)
    starts = np.array([9, 3, 0, 5, 2, 7])
    lengths = np.array([0, 2, 11, 0, 3, 0])
    gathered, offsets = arrays.gather(np.arange(11), starts, lengths)
    assert (gathered.tolist(), offsets[-1]) == ([3, 4, *range(11), 2, 3, 4], 16)


@pytest.mark.parametrize(
    ("capacity", "asked_again"), [(0, ["b", " a"]), (2, ["b"]), (9, [])]
)
def test_full_cache_increases_misses_without_changing_results(capacity, asked_again):
    cache_misses = []

    def encode_fragments(fragments: list[str]) -> pa.Array:
        cache_misses.extend(fragments)
        return pa.array(
            [list(text.encode()) for text in fragments], pa.list_(pa.int32())
        )

    cache = FragmentCache(encode_fragments, capacity)
    for texts in (["a a, a", "", "b"], ["b a a"]):
        actual = arrays.list_array(*cache.encode(Texts.of(pa.array(texts))))
        assert actual.to_pylist() == [list(text.encode()) for text in texts]
    assert cache_misses == ["a", " a", ",", "b", *asked_again]


def test_map_partitions_receives_long_texts_in_small_batches(spark):
    texts = spark.range(100, numPartitions=1).selectExpr("repeat('x', 100000) AS text")
    batch_sizes = tasks.map_partitions(
        texts, lambda batches: [[[b.nbytes for b in batches]]], "n long"
    )
    assert batch_sizes.agg({"n": "max"}).first()[0] < 3_000_000
