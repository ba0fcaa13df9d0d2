"""Tests for substring deduplication with suffix arrays."""

import random

import numpy as np
import pytest

from ledgerlog.llm import queries, queries_sql
from ledgerlog.llm.suffix_dedup import remove_repeats, sort_suffixes
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, generate_text
from tests.support.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize("depth", [1, 4, 7, 18])
def test_sort_suffixes_compares_only_up_to_depth(depth):
    data = bytes(random.Random(depth).choices(b"\x00\xff", [9, 1], k=600))
    starts = np.arange(len(data) - depth + 1)
    order, group_offsets = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, [0, len(starts)], depth
    )
    prefixes = [data[start : start + depth] for start in starts]
    assert order.tolist() == sorted(starts, key=prefixes.__getitem__)
    assert [prefixes[order[offset]] for offset in group_offsets[:-1]] == sorted(
        set(prefixes)
    )


def test_suffix_array_dedup_matches_sql(spark, any_corpus):
    expected = brute_force.collect_sql_rows(
        queries_sql.SUFFIX_ARRAY_DEDUP_SQL, any_corpus
    )
    assert_same_rows(
        collect_rows(queries.suffix_array_dedup(spark, any_corpus)), expected
    )


@pytest.mark.parametrize(
    ("width", "max_bucket_runs"), [(1, 4096), (11, 4096), (11, 6), (40, 1)]
)
def test_spans_match_brute_force_for_any_bucket_size(spark, width, max_bucket_runs):
    rng = random.Random(width)
    texts = {
        n: "".join(rng.choices("aé", [6, 1], k=rng.randrange(400))) for n in range(40)
    }
    actual = collect_rows(
        remove_repeats(create_documents_df(spark, texts), width, max_bucket_runs)
    )
    assert sorted(actual) == brute_force.remove_duplicate_substrings(texts, width)


def test_duplicate_requires_full_width_match_within_one_document(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=300))
    texts = {1: text[:150], 2: text[150:], 3: f"<{text[:99]}>", 4: f"[{text[:100]}]"}
    texts[5] = text[60:240]
    actual = dict(
        collect_rows(
            remove_repeats(create_documents_df(spark, texts)), "doc_id", "kept"
        )
    )
    assert actual == {doc_id: text.encode() for doc_id, text in texts.items()} | {
        4: b"[]"
    }


def test_identical_rows_and_null_ids_do_not_count_as_earlier_occurrences(spark):
    first = generate_text(1, 50)
    second = generate_text(2, 50)
    rows = [(None, first), (1, first), (1, first), (2, first), (2, second)]
    actual = collect_rows(
        remove_repeats(create_documents_df(spark, rows)), "doc_id", "kept"
    )
    assert_same_rows(
        actual, [*[(1, first.encode())] * 2, (2, b""), (2, second.encode())]
    )
