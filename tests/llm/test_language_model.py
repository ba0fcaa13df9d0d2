"""Tests for the hidden Markov model and document scoring."""

from itertools import product
from timeit import repeat
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import expr, lit

from ledgerlog.llm import queries
from ledgerlog.llm.arrays import lengths_to_offsets
from ledgerlog.llm.hmm import HiddenMarkov
from ledgerlog.llm.language_model import (
    LanguageModel,
    Settings,
    score_documents,
    tokenize,
)
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, generate_text, read_texts
from tests.support.compare import assert_same_rows, collect_rows

SEQUENCES = [[2], [0, 3, 3, 1, 2], [1, 0], [3, 3, 0, 1, 1]]
SYMBOLS = np.concatenate(SEQUENCES)
OFFSETS = lengths_to_offsets([len(seq) for seq in SEQUENCES])


@pytest.fixture
def chain() -> HiddenMarkov:
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkov(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3)
    )


def compute_path_probabilities(
    chain: HiddenMarkov, symbols: list[int]
) -> dict[tuple, float]:
    """Return the joint probability of the symbols and each hidden state path."""
    return {
        path: chain.initial[path[0]]
        * chain.transitions[path[:-1], path[1:]].prod()
        * chain.emissions[path, symbols].prod()
        for path in product(range(3), repeat=len(symbols))
    }


@pytest.mark.parametrize("segment", [1, 2, 3, 5, 512])
def test_likelihood_equals_sum_over_all_paths(chain, segment):
    expected = [
        np.log10(sum(compute_path_probabilities(chain, symbols).values()))
        for symbols in SEQUENCES
    ]
    assert chain.log10_likelihoods(SYMBOLS, OFFSETS, segment) == pytest.approx(expected)


@pytest.mark.parametrize("segment", [1, 2, 3, 5, 512])
def test_expected_counts_match_brute_force(chain, segment):
    actual, expected = (HiddenMarkov(*map(np.zeros_like, chain)) for _ in range(2))
    for symbols in SEQUENCES:
        joint_probs = compute_path_probabilities(chain, symbols)
        for path, weight in zip(
            joint_probs, np.array([*joint_probs.values()]) / sum(joint_probs.values())
        ):
            expected.initial[path[0]] += weight
            np.add.at(expected.transitions, (path[:-1], path[1:]), weight)
            np.add.at(expected.emissions, (path, symbols), weight)
    chain.add_expected_counts(SYMBOLS, OFFSETS[:-1], np.diff(OFFSETS), actual, segment)
    assert np.column_stack(actual) == pytest.approx(np.column_stack(expected))


def test_long_sequence_does_not_underflow(chain):
    uniform_chain = chain._replace(emissions=np.full((3, 4), 0.25))
    actual = uniform_chain.log10_likelihoods(
        np.zeros(20_000, int), np.array([0, 20_000])
    )
    assert actual == pytest.approx(20_000 * np.log10(0.25))


def test_long_sequence_runtime_is_comparable_to_many_short_sequences(chain):
    symbols = np.random.default_rng(0).integers(0, 4, 300_000)
    single_seq_seconds, multi_seq_seconds = (
        min(
            repeat(
                lambda: chain.log10_likelihoods(symbols, offsets), number=1, repeat=3
            )
        )
        for offsets in (np.array([0, 300_000]), np.arange(0, 300_001, 300))
    )
    assert single_seq_seconds < 20 * multi_seq_seconds


def test_counts_and_base_scores_match_brute_force(spark, any_corpus):
    texts = read_texts(any_corpus)
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 10 == 0}
    rows = collect_rows(queries.language_model_scores(spark, any_corpus))
    assert_same_rows(
        [row[:-1] for row in rows],
        brute_force.compute_unigram_scores(texts, held_out_ids),
    )
    assert all(-np.inf < row[-1] < 0 for row in rows)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, data_dir):
    held_out_df = queries.language_model_scores(spark, data_dir).filter("held_out")
    gains = collect_rows(held_out_df.selectExpr("(score - base_score) / n_tokens"))
    assert np.mean(gains) > 0.25 and np.mean(np.greater(gains, 0)) > 0.9


def test_score_equals_forward_log_probability_of_full_text(spark):
    settings = Settings(states=3, iterations=2, segment_tokens=2)
    docs = create_documents_df(spark, {1: "a b A c b", 2: "b zzz a"})
    blocks = tokenize(docs, expr("doc_id = 2"), settings)
    model = LanguageModel.train(blocks, settings)
    assert np.column_stack(model.chain[1:]).sum(axis=1) == pytest.approx(2)
    symbol_by_token = {
        token: i for i, token in enumerate(model.alphabet.frequent.to_pylist())
    }
    symbols = [
        symbol_by_token[b"b"],
        model.alphabet.unseen,
        symbol_by_token[b"a"],
        symbol_by_token[b""],
    ]
    score = model.score(blocks).filter("held_out").first().score
    assert score == pytest.approx(
        np.log10(sum(compute_path_probabilities(model.chain, symbols).values()))
    )


def test_rare_token_probability_is_its_share_of_suffix_class_probability(spark):
    settings = Settings(states=3, iterations=1, frequent_tokens=2)
    docs = create_documents_df(
        spark, {1: "a a a walking talking talking", 2: "", 3: "talking"}
    )
    blocks = tokenize(docs, expr("doc_id = 3"), settings)
    model = LanguageModel.train(blocks, settings)
    # The end-of-text marker (the empty token) and "talking" both occur twice; the marker wins the tie.
    assert model.alphabet.frequent.to_pylist() == [b"a", b""]
    suffix_symbol = 2 + xxhash.xxh64_intdigest(b"ing", 42) % settings.ending_classes
    expected = (
        sum(compute_path_probabilities(model.chain, [suffix_symbol, 1]).values())
        * 2.1
        / (2.1 + 1.1)
    )
    assert model.score(blocks).filter("held_out").first().score == pytest.approx(
        np.log10(expected)
    )


def test_scores_are_independent_of_block_size_and_partitioning(spark):
    rows = [(i % 20, generate_text(i % 20, 80)) for i in range(22)] + [(None, "no id")]
    single_partition_df, multi_partition_df = (
        score_documents(
            create_documents_df(spark, rows, n_partitions),
            expr("nullif(doc_id, 3) < 5"),
            Settings(
                iterations=2,
                frequent_tokens=20,
                ending_classes=8,
                block_bytes=block_bytes,
            ),
        )
        for n_partitions, block_bytes in [(1, 1 << 20), (4, 600)]
    )
    assert single_partition_df.count() == 22
    assert_same_rows(
        collect_rows(multi_partition_df), collect_rows(single_partition_df)
    )


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scored_df = score_documents(
        create_documents_df(spark, {1: "a b"}), lit(True), Settings(iterations=1)
    )
    assert_same_rows(collect_rows(scored_df), [(1, True, 3, 0, 0, 0.0, 0.0)])
