"""Tests for the factorization machine and the toxicity model built on it."""

import random
import re
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerlog.llm import queries
from ledgerlog.llm.factorization import SparseRows, gradient, predict_probabilities
from ledgerlog.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    build_edge_case_tables,
    generate_text,
    read_rows,
    read_texts,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_rows

ROWS = SparseRows(
    np.array([0, 3, 3, 5]), np.array([0, 2, 3, 1, 2]), np.array([1, 0.5, 2, 1, 3])
)
TABLE = np.random.default_rng(0).normal(0, 0.5, (5, 4))


def test_logit_sums_bias_linear_and_pairwise_terms():
    terms = [value * TABLE[feature] for feature, value in [(0, 1), (2, 0.5), (3, 2)]]
    interactions = sum(left[1:] @ right[1:] for left, right in combinations(terms, 2))
    logits = TABLE[-1, 0] + np.array([sum(terms)[0] + interactions, 0])
    assert predict_probabilities(TABLE, ROWS)[:2] == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 0])
    weights = np.array([2, 1, 0.5])

    def compute_loss(params: np.ndarray) -> float:
        return -weights @ np.log(
            np.abs(1 - labels - predict_probabilities(params, ROWS))
        )

    deltas = 1e-6 * np.eye(TABLE.size).reshape(-1, *TABLE.shape)
    expected = [
        (compute_loss(TABLE + delta) - compute_loss(TABLE - delta)) / 2e-6
        for delta in deltas
    ]
    assert gradient(TABLE, ROWS, labels, weights).ravel() == pytest.approx(
        expected, abs=1e-6
    )


def test_learns_toxic_pair_of_individually_neutral_terms(spark):
    # Made-up words: each adjective insults one group only, which no linear model can express.
    cases = [
        ("grobby elves", 1),
        ("grobby gnomes", 0),
        ("snarky elves", 0),
        ("snarky gnomes", 1),
    ]
    texts = {n: f"{generate_text(n, 6)} {cases[n % 4][0]}" for n in range(1200)}
    labels = [(n, cases[n % 4][1]) for n in range(1000)]
    docs_df = create_documents_df(spark, texts)
    model = ToxicityModel.train(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    scores = collect_rows(model.score(docs_df.filter("doc_id >= 1000")))
    assert np.mean([(score >= 0.7) == cases[n % 4][1] for n, score in scores]) > 0.95


@pytest.mark.parametrize(
    "cases",
    [
        {
            "grobby old elves": 1,
            "grobby old gnomes": 0,
            "snarky elves": 0,
            "snarky gnomes": 1,
        },
        {"elves are grobby": 1, "elves are": 0, "are grobby": 0, "are": 0},
    ],
)
def test_detects_toxic_pair_in_long_documents(spark, cases):
    # Made-up insults and groups, as above.
    phrases = random.Random(0).choices(list(cases), k=1500)
    texts = {
        n: f"{generate_text(n, 150)} {phrases[n]} {generate_text(n + 5000, n % 200)}"
        for n in range(1500)
    }
    labels = [(n, cases[phrases[n]]) for n in range(1000)]
    docs_df = create_documents_df(spark, texts)
    model = ToxicityModel.train(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    scores = collect_rows(model.score(docs_df.filter("doc_id >= 1000")))
    assert np.mean([(score >= 0.7) == cases[phrases[n]] for n, score in scores]) > 0.98


@pytest.mark.parametrize("apart", [10, 200])
def test_detects_toxic_pair_regardless_of_word_distance(spark, apart):
    # Made-up insults and groups, as above.
    pairs = random.Random(0).choices([(0, 0), (0, 1), (1, 0), (1, 1)], k=1500)
    insults = ["grobby", "snarky"]
    groups = ["elves", "gnomes"]
    texts = {
        n: f"{generate_text(n, 150)} {insults[insult]} {generate_text(n + 5000, apart)} {groups[group]}"
        for n, (insult, group) in enumerate(pairs)
    }
    labels = [(n, int(insult == group)) for n, (insult, group) in enumerate(pairs)]
    docs_df = create_documents_df(spark, texts)
    labels_df = spark.createDataFrame(labels[:1000], ["doc_id", "toxic"])
    scores = collect_rows(
        ToxicityModel.train(docs_df, labels_df).score(docs_df.filter("doc_id >= 1000"))
    )
    assert np.mean([(score >= 0.7) == labels[n][1] for n, score in scores]) > 0.98


def test_scores_match_reference_implementation(spark):
    rng = np.random.default_rng(0)
    model = ToxicityModel(8, rng.uniform(1, 2, 256), rng.normal(0, 0.2, (257, 4)))

    def compute_reference_score(text: str | None) -> float:
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        hashes = [xxh64_intdigest(word, 42) for word in words]
        hashes += [2**64 - 1 - xxh64_intdigest(word[:4], 42) for word in words]
        terms = [
            (count / len(words)) ** 0.5 * model.scales[feature] * model.table[feature]
            for feature, count in Counter(value >> 56 for value in hashes).items()
        ]
        interactions = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        return float(
            1
            / (
                1
                + np.exp(-model.table[-1, 0] - sum(t[0] for t in terms) - interactions)
            )
        )

    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 80), f"{generate_text(2, 500)} " * 1500]
        )
    )
    actual = collect_rows(model.score(create_documents_df(spark, texts)))
    assert_same_rows(
        actual, ((n, compute_reference_score(text)) for n, text in texts.items())
    )


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    predicted = dict(collect_rows(held_out_df, "doc_id", "predicted"))
    labels = [
        row
        for row in read_rows(data_dir, "labels", "doc_id", "toxic")
        if row[0] in predicted
    ]
    assert np.mean([predicted[doc_id] for doc_id, toxic in labels if toxic]) > 0.9
    assert np.mean([predicted[doc_id] for doc_id, toxic in labels if not toxic]) < 0.01


def test_every_document_gets_a_probability(spark, any_corpus):
    rows = collect_rows(queries.toxicity_scores(spark, any_corpus))
    assert sorted(row[0] for row in rows) == sorted(read_texts(any_corpus))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)


def test_held_out_labels_do_not_leak_into_training(spark, odd_corpus, tmp_path):
    tables = build_edge_case_tables()
    tables["labels"] = [
        (
            doc_id,
            quality,
            int(not toxic) if crc32(str(doc_id).encode()) % 3 == 1 else toxic,
        )
        for doc_id, quality, toxic in tables["labels"]
    ]
    flipped_df = queries.toxicity_scores(spark, write_tables(tmp_path, tables))
    assert_same_rows(
        collect_rows(flipped_df),
        collect_rows(queries.toxicity_scores(spark, odd_corpus)),
    )


def test_rows_with_ids_score_one_half_without_valid_labels(spark):
    docs_df = create_documents_df(
        spark, [(1, "some text"), (1, "some text"), (2, None), (None, "no id")]
    )
    labels_df = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    scores_df = ToxicityModel.train(docs_df, labels_df).score(docs_df)
    assert_same_rows(collect_rows(scores_df), [(1, 0.5), (1, 0.5), (2, 0.5)])
