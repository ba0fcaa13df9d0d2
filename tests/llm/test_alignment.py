"""Tests for cross-tokenizer alignment against the tokenizer libraries and a brute-force reference."""

import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlog.llm import alignment, link_counts, queries
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_texts,
)
from tests.support.compare import assert_same_rows, collect_rows

# Synthetic cases: pieces spanning whitespace or punctuation, and text tokenizer B cannot round-trip.
ALIGNMENT_EDGE_CASES = [
    " ",
    "  x",
    "a;\r\nb.\r)\r",
    "x\N{LOWER ONE EIGHTH BLOCK}y",
    "<s> <unk> <0x41>",
]


def model_paths() -> list[str]:
    return list(
        map(queries.tokenizer_file, [queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER])
    )


@cache
def libraries() -> tuple:
    a_path, b_path = model_paths()
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    return (
        a_tokenizer,
        SentencePieceProcessor(model_file=b_path),
        brute_force.load_reference_bpe(queries.BYTE_RANKS),
    )


def align_by_bytes(text: str | None) -> tuple[list, ...]:
    """Compute a text's token ids, cuts and links by mapping each byte to its token."""
    a_tokenizer, b_tokenizer, a_decoder = libraries()
    if not text:
        return [], [], [], [], []
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text)
    a_tokens = a_decoder.decode_tokens_bytes(a_ids)
    b_tokens = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
        )
        for piece in b_tokenizer.id_to_piece(b_ids)
    ]
    if not b"".join(a_tokens) == b"".join(b_tokens) == f" {text}".encode():
        return [], [], [], [], []
    end_offsets = [
        list(accumulate(map(len, tokens))) for tokens in (a_tokens, b_tokens)
    ]
    shared_offsets = set(end_offsets[0]) & set(end_offsets[1])
    cuts = (
        [n for n, end in enumerate(offsets, 1) if end in shared_offsets]
        for offsets in end_offsets
    )
    byte_to_token = (
        [n for n, token in enumerate(tokens) for _ in token]
        for tokens in (a_tokens, b_tokens)
    )
    return (
        a_ids,
        b_ids,
        *cuts,
        [(a_ids[i], b_ids[j]) for i, j in set(zip(*byte_to_token))],
    )


def format_alignment(a_ids: list, b_ids: list, a_cuts: list, b_cuts: list) -> str:
    token_groups = (
        [",".join(map(str, ids[start:end])) for start, end in pairwise([0, *cuts])]
        for ids, cuts in [(a_ids, a_cuts), (b_ids, b_cuts)]
    )
    return ";".join(map("|".join, zip(*token_groups)))


def count_token_pairs(links_per_doc) -> dict[tuple, tuple[int, bool]]:
    counts = Counter(pair for links in links_per_doc for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return {
        pair: (count, count == max_counts[pair[0]]) for pair, count in counts.items()
    }


def score_alignment(links: list[tuple], pair_stats: dict) -> tuple[int, int, int]:
    return (
        len(links),
        sum(pair_stats[link][1] for link in links),
        sum(pair_stats[link][0] for link in links),
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "a", "b", "b", "ab", "text"]), max_size=80))
def test_bisection_finds_all_shared_boundaries(boundary_types):
    boundary_types = ["text", *boundary_types, "text"]
    a_offsets, b_offsets = (
        np.array(
            [offset for offset, kind in enumerate(boundary_types) if kind != excluded]
        )
        for excluded in "ba"
    )
    text_boundaries = np.flatnonzero(
        [boundary_types[offset] == "text" for offset in a_offsets]
    )
    actual = a_offsets[alignment.group_ends(a_offsets, b_offsets, text_boundaries)]
    assert actual.tolist() == sorted(set(a_offsets[1:]) & set(b_offsets))


def test_million_tokens_without_shared_boundary_form_one_group():
    a_offsets = np.arange(0, 2_000_001, 2)
    b_offsets = np.concatenate([[0], a_offsets[1:] - 1, a_offsets[-1:]])
    assert alignment.group_ends(
        a_offsets, b_offsets, np.array([0, 1_000_000])
    ).tolist() == [1_000_000]


def test_query_matches_brute_force(spark, any_corpus):
    alignments = {
        doc_id: align_by_bytes(text) for doc_id, text in read_texts(any_corpus).items()
    }
    pair_stats = count_token_pairs(links for *_, links in alignments.values())
    expected = [
        (
            doc_id,
            *map(len, ids_and_cuts[:3]),
            *score_alignment(links, pair_stats),
            brute_force.sha256(format_alignment(*ids_and_cuts)) if links else "",
        )
        for doc_id, (*ids_and_cuts, links) in alignments.items()
    ]
    assert_same_rows(
        collect_rows(queries.tokenizer_alignment(spark, any_corpus)), expected
    )


def test_edge_case_and_long_texts_align_in_both_directions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *ALIGNMENT_EDGE_CASES,
        generate_text(1, 400_000) + "z" * 200_000,
    ]
    docs = create_documents_df(spark, [*enumerate(texts), (None, "no id")]).withColumn(
        "links", lit("x")
    )
    expected = [(n, *align_by_bytes(text)[:-1]) for n, text in enumerate(texts)]
    forward_df = alignment.align_documents(docs, *model_paths()).drop("links")
    assert sorted(collect_rows(forward_df)) == [
        (*row, format_alignment(*row[1:])) for row in expected
    ]
    backward_df = alignment.align_documents(docs, *reversed(model_paths()))
    assert (
        sorted(
            collect_rows(backward_df, "doc_id", "b_ids", "a_ids", "b_cuts", "a_cuts")
        )
        == expected
    )


def test_invalid_utf8_produces_no_tokens(spark):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    aligned_df = alignment.align_documents(docs, *model_paths())
    assert collect_rows(aligned_df) == [(1, [], [], [], [], "", b"")]


@pytest.mark.parametrize("max_broadcast", [0, 10**6], ids=["joined", "broadcast"])
def test_link_scores_match_with_and_without_broadcast(spark, max_broadcast):
    rows = [(n % 8, generate_text(n % 8, 40)) for n in range(10)] + [
        (n, None) for n in range(10, 30)
    ]
    links = [(doc_id, align_by_bytes(text)[-1]) for doc_id, text in rows]
    pair_stats = count_token_pairs(doc_links for _, doc_links in links)
    docs = create_documents_df(spark, rows).repartitionByRange(5, "doc_id")
    aligned_df = alignment.align_documents(docs, *model_paths()).select(
        "doc_id", "links"
    )
    assert_same_rows(
        collect_rows(link_counts.score_links(aligned_df, max_broadcast)),
        (
            (doc_id, *score_alignment(doc_links, pair_stats))
            for doc_id, doc_links in links
        ),
    )
    assert_same_rows(
        collect_rows(link_counts.pair_counts(aligned_df)),
        (pair + stats for pair, stats in pair_stats.items()),
    )
