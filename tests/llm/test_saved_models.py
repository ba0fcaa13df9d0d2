"""Save/load round-trip tests for models and indexes that are built once and reused."""

import pytest
from pyspark.sql.functions import col, lit

from ledgerlog.llm.hard_negatives import AngularIndex, mine_hard_negatives
from ledgerlog.llm.language_model import LanguageModel, Settings, tokenize
from ledgerlog.llm.queries import read_corpus_table
from ledgerlog.llm.toxicity import ToxicityModel
from ledgerlog.llm.vector_search import VectorIndex
from ledgerlog.llm.vectors import quantize
from ledgerlog.workspace import releasing_scratch
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support.compare import assert_same_rows, collect_rows

NEW_TEXTS = dict(enumerate([generate_text(9000, 80), *EDGE_CASE_TEXTS]))


@pytest.fixture(params=["odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


def assert_save_load_round_trip(
    spark, model_dir, build_model, apply_model
) -> list[tuple]:
    with releasing_scratch(spark):
        model = build_model()
        model.save(spark, str(model_dir))
        expected = collect_rows(apply_model(model))
    assert_same_rows(
        collect_rows(apply_model(type(model).load(spark, str(model_dir)))), expected
    )
    return expected


def test_reloaded_toxicity_model_returns_same_scores(spark, corpus, tmp_path):
    docs = read_corpus_table(spark, corpus)
    labels = read_corpus_table(spark, corpus, "labels")
    assert_save_load_round_trip(
        spark,
        tmp_path,
        lambda: ToxicityModel.train(docs, labels),
        lambda model: model.score(create_documents_df(spark, NEW_TEXTS)),
    )


def test_reloaded_language_model_returns_same_scores(spark, corpus, tmp_path):
    training_blocks = tokenize(read_corpus_table(spark, corpus), lit(False))
    held_out_blocks = tokenize(create_documents_df(spark, NEW_TEXTS), lit(True))
    assert_save_load_round_trip(
        spark,
        tmp_path,
        lambda: LanguageModel.train(training_blocks, Settings(iterations=1)),
        lambda model: model.score(held_out_blocks),
    )


def test_reloaded_vector_index_returns_same_neighbours(spark, corpus, tmp_path):
    vectors = quantize(read_corpus_table(spark, corpus, "embeddings"))
    assert_save_load_round_trip(
        spark,
        tmp_path,
        lambda: VectorIndex.build(vectors, shard_components=512),
        lambda index: index.top_k(vectors, k=3),
    )


def test_reloaded_angular_index_mines_same_negatives(spark, corpus, tmp_path):
    labelled_df = read_corpus_table(spark, corpus, "embeddings").withColumn(
        "label", col("vec_id") % 3
    )
    vectors = quantize(labelled_df, 256, "label")
    triples = assert_save_load_round_trip(
        spark,
        tmp_path,
        lambda: AngularIndex.build(vectors, shard_components=64),
        lambda index: mine_hard_negatives(index, vectors),
    )
    assert triples or vectors.isEmpty()
