"""Tests that skew-handling operators return exact results and split hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    last,
    spark_partition_id,
    when,
    zeroifnull,
)

from ledgerlog.operators.graphs import connected_components, trace_to_roots
from ledgerlog.operators.lookup import lookup_join
from ledgerlog.operators.overdraft_rules import active_rules, rule_hits
from ledgerlog.operators.running import with_position, with_running_columns
from ledgerlog.queries import overdrafts_sql
from ledgerlog.queries.inputs import Inputs
from ledgerlog.session import using_settings
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with 50% of rows on one hot key, 25% null keys and a sparse `mark` column."""
    row_id = col("id")
    key = when(row_id % 2 == 0, "hot").when(
        row_id % 4 == 1, (row_id % 97).cast("string")
    )
    return spark.range(0, 40_000, 1, 16).select(
        row_id,
        key.alias("key"),
        when(row_id % 5 > 0, row_id % 11 - 5).alias("value"),
        when(row_id % 17_001 == 2, row_id).alias("mark"),
    )


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("slices", [1, 8, 37])
def test_running_columns_match_window_functions(spark, skewed, slices):
    with using_settings(spark, {"spark.sql.shuffle.partitions": str(slices)}):
        result_df = with_running_columns(
            skewed,
            ["key"],
            ["id"],
            totals={"total": col("value")},
            previous={"last_mark": col("mark"), "last_id": col("id")},
        )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum("value").over(window)),
        last("mark", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lag("id").over(window),
    )
    assert_same_rows(collect_rows(result_df), collect_rows(expected_df))
    assert get_max_partition_fraction(result_df) < 2 / slices


def test_with_position_spreads_duplicate_rows_across_partitions(spark, skewed):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_position(skewed.select("key"), ["key"], "position")
    assert get_max_partition_fraction(numbered_df) < 0.25
    positions, keys = zip(*sorted(collect_rows(numbered_df)))
    assert positions == tuple(range(1, 40_001))
    assert list(keys) == sorted(keys, key=lambda key: key or "")


def test_lookup_join_allows_aqe_skew_join_optimization(spark, skewed):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with using_settings(spark, settings):
        key_counts_df = skewed.groupBy("key").agg(count("*").alias("size"))
        joined_df = (
            lookup_join(skewed, key_counts_df, ["key"])
            .groupBy("key")
            .agg(F.max("size"), F.sum("id"))
        )
        assert ("hot", 20_000) in [row[:2] for row in joined_df.collect()]
        assert "skew=true" in get_physical_plan(joined_df)


def test_rule_join_is_balanced_when_rules_exceed_broadcast_limit(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    # Stateful streaming queries run without AQE, so skew handling must not depend on it.
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with using_settings(spark, settings):
        hits_df = rule_hits(
            inputs.ledger, active_rules(inputs.table("overdraft_rules"), 1)
        )
        assert "Broadcast" not in get_physical_plan(hits_df)
        assert assert_matches_sql(hits_df, overdrafts_sql.RULE_HITS, data_dir) > 100
        assert get_max_partition_fraction(hits_df) < 0.2


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(3)
    nodes = [f"n{n:04}" for n in rng.sample(range(3_000), 3_000)]
    chain = nodes[:600]
    hub = nodes[600:1_600]
    remaining_nodes = nodes[1_600:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(hub), node) for node in hub if node != max(hub)),
    ]
    edges += [rng.sample(remaining_nodes, 2) for _ in range(900)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high string, low string"
    )
    assert_same_rows(
        collect_rows(connected_components(edges_df)),
        ((node, min(component)) for node, component in components.items()),
    )


@pytest.mark.parametrize("near", ["born", "scattered"])
def test_trace_to_roots_handles_deep_forest_in_any_order(spark, near):
    rng = random.Random(4)
    nodes, expected = [], {}
    for n in range(3_000):
        parent = (
            None if n % 1_400 == 0 else f"n{max(n - rng.choice([1, 1, 1, 2, 60]), 0)}"
        )
        weight = rng.randrange(3) if parent else None
        nodes.append((f"n{n}", parent, weight, n, rng.random()))
        root, depth, total_weight = expected.get(parent, (f"n{n}", -1, 0))
        expected[f"n{n}"] = (root, depth + 1, total_weight + (weight or 0))
    schema = "node string, parent string, weight int, born int, scattered double"
    traced_df = trace_to_roots(spark.createDataFrame(nodes, schema), [near])
    assert_same_rows(
        collect_rows(traced_df, "node", "root", "steps", "weight"),
        ((node, *path) for node, path in expected.items()),
    )
