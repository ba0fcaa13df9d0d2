"""Tests for M-trees and exact vector search over a sharded M-tree index."""

import numpy as np
import pytest

from ledgerlog.llm import queries, queries_sql
from ledgerlog.llm.mtree import NO_CHILD, MTree
from ledgerlog.llm.vector_search import VectorIndex
from ledgerlog.llm.vectors import MAX_SCORE, quantize
from tests.llm import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.work import measured

RANDOM_INTEGERS = np.random.default_rng(0).integers
VECTORS = {
    "scattered": RANDOM_INTEGERS(-1000, 1000, (700, 24)),
    "tied": RANDOM_INTEGERS(-1, 2, (700, 3)),
    "equal": np.full((300, 2), 7),
    "zero": np.zeros((40, 2), int),
    "of_many_lengths": RANDOM_INTEGERS(-9, 10, (500, 4))
    * RANDOM_INTEGERS(1, 1000, (500, 1)),
    "one_huge": np.vstack([RANDOM_INTEGERS(-99, 99, (301, 3)), [[10**12, 0, 0]]]),
    "beyond_floats": 2**29 + RANDOM_INTEGERS(-2, 3, (300, 4)),
}


def brute_force_top_k(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    candidates = [
        pair
        for pair in enumerate((vectors @ vectors[query_id]).tolist())
        if pair[0] != query_id
    ]
    return sorted(candidates, key=lambda pair: -pair[1])[:k]


@pytest.mark.parametrize("kind", VECTORS)
@pytest.mark.parametrize("page_size", [2, 16])
def test_mtree_search_matches_brute_force(kind, page_size):
    vectors = VECTORS[kind]
    ids = np.arange(len(vectors))
    tree = MTree.of(ids, vectors, page_size)
    assert np.diff(tree.pages).max() <= page_size
    assert sorted(tree.ids[tree.children == NO_CHILD]) == list(ids)
    result = tree.search(ids[::25], vectors[::25], 5)
    for query_id, neighbor_ids, scores in zip(ids[::25], result.ids, result.scores):
        assert list(zip(neighbor_ids, scores)) == brute_force_top_k(
            vectors, query_id, 5
        )


def test_dot_product_overflow_saturates_with_correct_sign():
    vectors = np.array([[2**40], [-(2**40)], [2**41], [3]])
    result = MTree.of(np.arange(4), vectors, 2).search(np.arange(1), vectors[:1], 3)
    assert result.scores.tolist() == [[MAX_SCORE, 3 * 2**40, -MAX_SCORE]]


def test_bounds_prune_most_dot_products_on_clustered_data():
    vectors = (RANDOM_INTEGERS(0, 2, (50, 32)) * 2000 - 1000).repeat(
        100, axis=0
    ) + RANDOM_INTEGERS(-9, 10, (5000, 32))
    ids = np.arange(5000)
    result = MTree.of(ids, vectors, 64).search(ids[::50], vectors[::50], 10)
    assert result.products < 0.1 * 100 * 5000


def test_nearest_vectors_matches_sql(spark, any_corpus):
    expected = brute_force.collect_sql_rows(queries_sql.NEAREST_VECTORS_SQL, any_corpus)
    assert_same_rows(collect_rows(queries.nearest_vectors(spark, any_corpus)), expected)


def create_quantized_df(spark, vectors: np.ndarray):
    embeddings_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<long>"
    )
    return quantize(embeddings_df, scale=1)


def expected_rows(vectors: np.ndarray, k: int) -> list[tuple]:
    return [
        (query_id, rank, *pair)
        for query_id in range(0, len(vectors), 50)
        for rank, pair in enumerate(brute_force_top_k(vectors, query_id, k), 1)
    ]


@pytest.mark.parametrize("kind", ["tied", "of_many_lengths"])
def test_sharded_index_matches_brute_force(spark, kind):
    vectors_df = create_quantized_df(spark, VECTORS[kind])
    index = VectorIndex.build(vectors_df, shard_components=300, page_size=8)
    result_df = index.top_k(vectors_df.filter("vec_id % 50 = 0"), 4)
    assert index.root.layout.n_shards > 4
    assert sorted(collect_rows(result_df)) == expected_rows(VECTORS[kind], 4)


def test_search_on_clustered_data_prunes_most_shards_and_shuffles_index_once(spark):
    vectors = (RANDOM_INTEGERS(0, 2, (30, 32)) * 2000 - 1000).repeat(
        200, axis=0
    ) + RANDOM_INTEGERS(-9, 10, (6000, 32))
    vectors_df = create_quantized_df(spark, vectors)
    index = VectorIndex.build(vectors_df, 100 * 32)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    assert index.route(queries_df, 4).count() < 0.1 * 120 * index.root.layout.n_shards
    with measured(spark) as profile:
        assert sorted(collect_rows(index.top_k(queries_df, 4))) == expected_rows(
            vectors, 4
        )
    assert profile.rows_shuffled < 1.5 * 6000


def test_pads_short_vectors_and_drops_duplicate_or_invalid_rows(spark):
    rows = [
        (0, [1.0, 2.0]),
        (1, [-0.5]),
        (1, [-0.5]),
        (2, []),
        (3, [np.inf, 0.0]),
        (None, [1.0]),
    ]
    vectors_df = quantize(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), scale=1
    )
    result_df = VectorIndex.build(vectors_df).top_k(vectors_df.filter("vec_id < 2"), 10)
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 2, 0),
        (0, 2, 1, -1),
        (1, 1, 2, 0),
        (1, 2, 0, -1),
    ]


def test_large_vector_is_searchable_unless_returned_score_overflows(spark):
    rows = [(0, [0.0, 1.0]), (1, [1e30, 2.0]), (2, [1.0, 0.0])]
    vectors_df = quantize(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    index = VectorIndex.build(vectors_df)
    assert collect_rows(index.top_k(vectors_df.filter("vec_id = 0"), 1)) == [
        (0, 1, 1, 2 * 1024**2)
    ]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        collect_rows(index.top_k(vectors_df.filter("vec_id = 2"), 1))
