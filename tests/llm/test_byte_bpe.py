"""Tests for byte-level BPE by tree reduction."""

import random
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlog.llm import byte_bpe, queries
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import create_documents_df, read_texts
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
STRINGS = st.text("ab", max_size=40).map(str.encode)


def load_ranks(name: str) -> dict[bytes, int]:
    return byte_bpe.read_ranks(queries.tokenizer_file(name))


def encode_greedy(ranks: dict[bytes, int], data: bytes) -> tuple[int, ...]:
    parts = [bytes([byte]) for byte in data]
    while True:
        pairs = enumerate(map(bytes.__add__, parts, parts[1:]))
        if not (
            candidates := [
                (ranks[pair], index, pair) for index, pair in pairs if pair in ranks
            ]
        ):
            return tuple(ranks[part] for part in parts)
        _, index, pair = min(candidates)
        parts[index : index + 2] = [pair]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    STRINGS,
    STRINGS,
)
def test_join_matches_encoding_of_concatenated_bytes_for_any_ranks(tokens, left, right):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    monoid = byte_bpe.TokenMonoid(ranks)
    joined = monoid.join(monoid.reduce(left), monoid.reduce(right))
    assert joined == encode_greedy(ranks, left + right)
    assert monoid.decode(np.array(joined, int)) == left + right


def test_prepending_one_byte_can_shift_all_subsequent_tokens():
    monoid = byte_bpe.TokenMonoid(SINGLE_BYTES | {b"aa": 256})
    assert monoid.join((97,), monoid.reduce(b"a" * 200)) == (*[256] * 100, 97)


def test_query_matches_tiktoken(spark, any_corpus):
    encode = brute_force.load_reference_bpe(queries.BYTE_RANKS).encode_ordinary
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            sha256(" ".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in read_texts(any_corpus).items()
    ]
    result_df = queries.byte_bpe_round_trip(spark, any_corpus)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_random_mixed_scripts_and_whitespace_match_tiktoken(spark, name):
    rng = random.Random(0)
    fragments = [
        *"ast  \n\n\t.,!'1é中😀\x1c\x85\xa0\u1680\u2009\u3000\u200b",
        "'ll",
        "the",
        "\r\n",
    ]
    texts = {
        n: "".join(rng.choices(fragments, k=rng.randrange(60))) for n in range(2000)
    }
    encode = brute_force.load_reference_bpe(name).encode_ordinary
    actual = dict(
        collect_rows(
            byte_bpe.encode_documents(
                create_documents_df(spark, texts), load_ranks(name)
            )
        )
    )
    assert actual == {doc_id: encode(text) for doc_id, text in texts.items()}


def test_pretokenization_matches_tiktoken_across_unicode(spark):
    # Whether the apostrophe joins the "s" or the character before it shows that character's class.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 101),
    ]
    texts = {
        n: "".join(f"{chr(code_point)}'s " for code_point in code_points[n::8])
        for n in range(8)
    }
    encode = brute_force.load_reference_bpe(queries.BYTE_RANKS).encode_ordinary
    encoded_df = byte_bpe.encode_documents(
        create_documents_df(spark, texts), load_ranks(queries.BYTE_RANKS)
    )
    assert [ids == encode(texts[n]) for n, ids in collect_rows(encoded_df)] == [
        True
    ] * len(texts)


def test_decoding_token_ids_restores_texts(spark):
    ranks = load_ranks(queries.BYTE_RANKS)
    rows = [(1, "naïve 😀"), (1, "naïve 😀"), (2, None), (None, "no id")]
    invalid_ids_df = spark.createDataFrame(
        [(3, None), (4, [None, -5, 64, 10**6])], "a long, b array<int>"
    )
    encoded_df = byte_bpe.encode_documents(
        create_documents_df(spark, rows), ranks
    ).union(invalid_ids_df)
    assert_same_rows(
        collect_rows(byte_bpe.decode_documents(encoded_df, ranks)),
        [*[(1, "naïve 😀".encode())] * 2, (2, b""), (3, b""), (4, b"a")],
    )
