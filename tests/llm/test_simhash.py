"""Tests for near-duplicate clustering with SimHash."""

import random

import pytest

from ledgerlog.llm import queries, simhash
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, generate_text, read_texts
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.work import measured


def test_query_matches_brute_force(spark, any_corpus):
    fingerprints = {
        doc_id: brute_force.simhash(text)
        for doc_id, text in read_texts(any_corpus).items()
    }
    components = brute_force.find_near_duplicate_components(fingerprints, 3)
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(
        collect_rows(queries.simhash_components(spark, any_corpus)), expected
    )


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(1, 512), (3, 512), (3, 4), (4, 512)]
)
def test_edges_produce_same_components_as_brute_force(spark, distance, tile_size):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            fingerprints.add(fingerprint)
    fingerprints |= {rng.getrandbits(13) for _ in range(60)}
    fingerprints = dict(enumerate(fingerprint - 2**63 for fingerprint in fingerprints))
    nodes = spark.createDataFrame(fingerprints.items(), "node long, fingerprint long")
    edges = collect_rows(simhash.find_near_duplicate_edges(nodes, distance, tile_size))
    assert brute_force.find_connected_components(
        fingerprints, edges
    ) == brute_force.find_near_duplicate_components(fingerprints, distance)


def test_dense_cluster_produces_few_edges(spark):
    nodes = spark.range(1024).selectExpr("id AS node", "id AS fingerprint")
    edges = collect_rows(simhash.find_near_duplicate_edges(nodes))
    assert set(brute_force.find_connected_components(range(1024), edges).values()) == {
        0
    }
    assert len(edges) < 10 * 1024


def test_shuffle_scales_linearly_when_fingerprints_share_low_32_bits(spark):
    def measure_shuffle_bytes(n_nodes: int) -> int:
        # Nodes 2k and 2k + 1 differ in two of the high 32 bits; the low 32 bits are all zero.
        fingerprint_expr = "shiftleft(xxhash64(id div 2) ^ (id % 2 * 513), 32)"
        nodes = spark.range(n_nodes).selectExpr(
            "id AS node", f"{fingerprint_expr} AS fingerprint"
        )
        with measured(spark) as metrics:
            components = brute_force.find_connected_components(
                range(n_nodes), collect_rows(simhash.find_near_duplicate_edges(nodes))
            )
        assert all(components[node] == components[node ^ 1] for node in range(n_nodes))
        return metrics.bytes_shuffled

    assert measure_shuffle_bytes(30_000) < 3.3 * measure_shuffle_bytes(10_000)


def test_clustering_uses_no_broadcast_joins(spark):
    long_text = generate_text(1, 3000)
    docs = create_documents_df(
        spark,
        {1: long_text, 2: f"{long_text} more", 3: long_text, 4: generate_text(2, 40)},
    )
    with measured(spark) as metrics:
        components = dict(
            collect_rows(
                simhash.cluster_near_duplicates(docs), "doc_id", "component_id"
            )
        )
    assert components == {1: 1, 2: 1, 3: 1, 4: 4}
    assert metrics.broadcast_joins() == set()


def test_path_spanning_multiple_tasks_forms_one_component(spark):
    edges = (
        spark.range(1, 60).filter("id != 40").selectExpr("id AS high", "id - 1 AS low")
    )
    actual = dict(collect_rows(simhash.find_components(edges, links_per_task=10)))
    assert actual == {node: 0 if node < 40 else 40 for node in range(60)}


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    long_text = generate_text(1, 3000)
    other_text = generate_text(2, 40)
    rows = [
        (None, long_text),
        (5, long_text),
        (7, f"{long_text} more"),
        (8, other_text),
        (8, other_text),
    ]
    rows += [(9, None), (10, " ")]
    docs = create_documents_df(spark, rows).selectExpr("*", "'x' AS component_id")
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert_same_rows(
        collect_rows(deduplicated_df),
        [(5, long_text, "x"), (8, other_text, "x"), (9, None, "x")],
    )
