"""Tests for hard negative mining against an all-pairs scan using exact Python integers."""

import math
from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import aggregate, array, lit

from ledgerlog.llm import queries, vectors
from ledgerlog.llm.angular import Shard, WindowSearch
from ledgerlog.llm.hard_negatives import AngularIndex, Settings, mine_hard_negatives
from tests.llm.corpora import read_rows
from tests.support.compare import assert_same_rows, collect_rows

RANDOM_INTEGERS = np.random.default_rng(0).integers
VECTORS = {
    "scattered": RANDOM_INTEGERS(-1000, 1000, (600, 24)),
    "tied_and_zero": RANDOM_INTEGERS(-1, 2, (600, 3)) * 10,
    "on_one_line": RANDOM_INTEGERS(-40, 41, (600, 1)) * [[3, -4]],
    "a_third_equal": np.vstack(
        [RANDOM_INTEGERS(-9, 10, (400, 4)), np.full((200, 4), 7)]
    ),
    "beyond_floats": RANDOM_INTEGERS(1, 5, (600, 1)) * 2**27
    + RANDOM_INTEGERS(-2, 3, (600, 4)),
}
CLASHING_COLUMNS = (
    "vector norm cell shard angles lows highs score rank window anchor_id".split()
)


def brute_force_triples(
    rows: list[tuple], anchor_step: int, settings: Settings = Settings()
) -> list[tuple]:
    triples = []
    for anchor_id, anchor, anchor_label in (
        row for row in rows if row[0] % anchor_step == 0
    ):
        scored = sorted(
            (-sum(map(mul, anchor, vector)), vec_id, label)
            for vec_id, vector, label in rows
        )
        ranked = [
            (vec_id, -score, label == anchor_label)
            for score, vec_id, label in scored
            if vec_id != anchor_id
        ]
        for positive_id, score, _ in [row for row in ranked if row[2]][
            : settings.positives
        ]:
            lower, upper = settings.least_percent * score, settings.most_percent * score
            candidates = [
                row for row in ranked if not row[2] and lower <= 100 * row[1] <= upper
            ]
            for rank, negative in enumerate(candidates[: settings.negatives], 1):
                triples.append(
                    (anchor_id, positive_id, rank, negative[0], score, negative[1])
                )
    return triples


def create_quantized_df(spark, rows: list[tuple]):
    embeddings = spark.createDataFrame(
        rows, "vec_id long, embedding array<long>, label int"
    )
    return vectors.quantize(embeddings, 1, "label")


def test_sample_embeddings_match_brute_force(spark, data_dir):
    rows = [
        (vec_id, [math.floor(256 * x) for x in embedding], label)
        for vec_id, embedding, label in read_rows(
            data_dir, "embeddings", "vec_id", "embedding", "label"
        )
    ]
    actual = collect_rows(
        queries.mined_triples(queries.read_corpus_table(spark, data_dir, "embeddings"))
    )
    assert len(actual) > 100
    assert_same_rows(actual, brute_force_triples(rows, 50))


@pytest.mark.parametrize("kind", VECTORS)
def test_sharded_index_matches_brute_force(spark, kind):
    rows = [
        (vec_id, vector, vec_id % 7 % 3)
        for vec_id, vector in enumerate(VECTORS[kind].tolist(), -20)
    ]
    quantized_df = create_quantized_df(spark, rows)
    settings = Settings(positives=4, negatives=2)
    index = AngularIndex.build(
        quantized_df, shard_components=50 * VECTORS[kind].shape[1]
    )
    assert (
        max(size for _, size in collect_rows(index.entries.groupBy("shard").count()))
        < 100
    )
    actual = collect_rows(
        mine_hard_negatives(index, quantized_df.filter("vec_id % 10 = 0"), settings)
    )
    assert len(actual) > 100
    assert_same_rows(actual, brute_force_triples(rows, 10, settings))


def test_edge_case_rows_produce_expected_triples(spark):
    nan = float("nan")
    scores = {"above": 96, "top": 95, "bottom": 50, "below": 49}
    rows = [(0, [1.5], "x"), (1, [100.0, 1e30], "x"), (2, [-0.5], "x"), (3, [], "x")]
    rows += [(50, [9.0], "no other has this label")]
    rows += [
        (10 + i, [score + 0.9], label)
        for i, (label, score) in enumerate(scores.items())
    ]
    rows += [(20, [0.0], "y"), (21, [70.0], None), (None, [70.0], "y"), (22, None, "y")]
    rows += [
        (23, [70.0, None], "y"),
        (24, [70.0, nan], "y"),
        (25, [70.0, -math.inf], "y"),
    ]
    duplicated_df = spark.createDataFrame(
        rows * 2, "vec_id long, embedding array<float>, label string"
    )
    embeddings = duplicated_df.withColumns(
        {name: lit("x") for name in CLASHING_COLUMNS}
    )
    quantized_df = vectors.quantize(embeddings, 1, "label")
    result_df = mine_hard_negatives(
        AngularIndex.build(quantized_df), quantized_df.filter("vec_id % 50 = 0")
    )
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 1, 11, 100, 95),
        (0, 1, 2, 12, 100, 50),
        (0, 3, 1, 20, 0, 0),
    ]


def test_empty_index_returns_no_rows(spark):
    index = AngularIndex.build(create_quantized_df(spark, []))
    assert (
        collect_rows(
            mine_hard_negatives(index, create_quantized_df(spark, [(0, [1, 2], 3)]))
        )
        == []
    )


def test_overflow_raises_only_for_returned_scores(spark):
    rows = [
        (0, [2**40], 0),
        (1, [100], 0),
        (2, [60], 1),
        (3, [2**40], 1),
        (4, [-(2**40)], 0),
    ]
    valid_df = create_quantized_df(spark, rows)
    overflow_df = create_quantized_df(spark, [*rows, (5, [3 * 2**39], 0)])
    anchor = valid_df.filter("vec_id = 0")
    assert collect_rows(
        mine_hard_negatives(AngularIndex.build(valid_df), anchor)
    ) == brute_force_triples(rows, 50)
    with pytest.raises(Exception, match="does not fit 64 bits"):
        collect_rows(mine_hard_negatives(AngularIndex.build(overflow_df), anchor))


def test_score_bounds_hold_and_prune_most_shards_and_dot_products_on_clustered_data(
    spark,
):
    embeddings = RANDOM_INTEGERS(-1000, 1000, (40, 32)).repeat(
        200, axis=0
    ) + RANDOM_INTEGERS(-9, 10, (8000, 32))
    quantized_df = create_quantized_df(
        spark, [(i, vector, i % 3) for i, vector in enumerate(embeddings.tolist())]
    )
    index = AngularIndex.build(quantized_df, shard_components=100 * 32)
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    bounds = {"lows": squared_norm * 0.7, "highs": squared_norm}
    anchors = quantized_df.filter("vec_id % 50 = 0").withColumns(
        {name: array(bound.cast("long")) for name, bound in bounds.items()}
    )
    cones, _, layout = index.directory.value
    assert (
        index.route(anchors, 3, same_label=False).count() < 0.1 * 160 * layout.n_shards
    )

    anchor_batch = vectors.collect_as_batch(anchors)
    search = WindowSearch(cones, anchor_batch, 3, same_label=False)
    search.read(
        full_shard := Shard.of(
            cones.references, vectors.collect_as_batch(index.entries)
        )
    )
    assert 0 < search.products < 0.1 * 160 * 8000
    lower, upper = search.score_bounds(np.arange(160), full_shard, np.arange(8000))
    scores = (
        embeddings[anchor_batch["vec_id"].to_numpy()] @ embeddings[full_shard.ids].T
    )
    assert (lower <= scores).all() and (scores <= upper).all()
