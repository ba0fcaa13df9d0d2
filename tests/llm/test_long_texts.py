"""Tests that the text operators process multi-megabyte texts without truncation."""

from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlog.llm import queries
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import generate_text, write_tables
from tests.support.compare import assert_same_rows, collect_rows

BENCHMARK_ITEM = generate_text(3, 30)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Return a long text ending in a benchmark item and a second text that duplicates its suffix."""
    suffix = f"{generate_text(2, 50_000)} {BENCHMARK_ITEM}"
    texts_by_id = {1: f"{generate_text(1, 500_000)} ( {suffix}", 2: f"[ {suffix}"}
    assert len(texts_by_id[1].encode()) > 3_000_000
    return texts_by_id


@pytest.fixture(scope="module")
def corpus(tmp_path_factory, texts) -> str:
    tables = {"documents": list(texts.items()), "benchmark": [(7, BENCHMARK_ITEM)]}
    return write_tables(tmp_path_factory.mktemp("long-texts"), tables)


def test_suffix_dedup_removes_exactly_the_duplicate_suffix(spark, corpus, texts):
    actual = collect_rows(
        queries.suffix_array_dedup(spark, corpus), "doc_id", "kept_sha256"
    )
    assert dict(actual) == {1: sha256(texts[1]), 2: sha256("[")}


def test_chunk_dedup_removes_duplicate_suffix_at_word_boundary(spark, corpus, texts):
    actual = collect_rows(queries.substring_dedup(spark, corpus), "doc_id", "text")
    assert {doc_id: sha256(text) for doc_id, text in actual} == {
        1: sha256(texts[1]),
        2: sha256("[ "),
    }


def test_detects_benchmark_item_at_end_of_text(spark, corpus, texts):
    actual = collect_rows(
        queries.benchmark_contamination(spark, corpus), "doc_id", "n_words", "n_hit"
    )
    assert_same_rows(actual, [(1, 550_030, 30), (2, 50_030, 30)])


def test_language_model_trains_on_and_scores_all_tokens(spark, corpus, texts):
    actual = sorted(collect_rows(queries.language_model_scores(spark, corpus)))
    expected = brute_force.compute_unigram_scores(texts, held_out=set())
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    base_scores = [row[5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(base_scores)
    # The words are sampled independently, so hidden states can barely improve on the unigram baseline.
    assert [row[6] for row in actual] == pytest.approx(base_scores, rel=0.02)


def test_token_shards_round_trip_all_tokens(spark, corpus, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    expected = [
        crc32(np.array([*encoding.ids, 1], "<u4").tobytes()) for encoding in encodings
    ]
    actual = collect_rows(queries.token_shards(spark, corpus), "doc_id", "ids_crc32")
    assert dict(actual) == dict(zip(texts, expected))


def test_fingerprint_includes_all_shingles(spark, corpus, texts):
    actual = collect_rows(
        queries.simhash_components(spark, corpus), "doc_id", "fingerprint"
    )
    assert dict(actual) == {
        doc_id: f"{brute_force.simhash(text):016x}" for doc_id, text in texts.items()
    }


def test_byte_bpe_matches_reference_ids_and_round_trips(spark, corpus, texts):
    encode = brute_force.load_reference_bpe(queries.BYTE_RANKS).encode_ordinary
    result_df = queries.byte_bpe_round_trip(spark, corpus)
    assert_same_rows(
        collect_rows(result_df, "doc_id", "ids_sha256", "decoded_sha256"),
        [
            (doc_id, sha256(" ".join(map(str, encode(text)))), sha256(text))
            for doc_id, text in texts.items()
        ],
    )
