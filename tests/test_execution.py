"""Tests for physical query plans and the storage of intermediate results."""

import re
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from ledgerlog import workspace
from ledgerlog.queries import errors, ledger, logs, losses, service
from ledgerlog.queries.inputs import Inputs
from ledgerlog.session import run_concurrently
from tests.support.compare import get_physical_plan
from tests.support.work import measured


@pytest.mark.parametrize(
    "query",
    [
        logs.parse_log_records,
        logs.extract_transactions,
        logs.extract_errors,
        logs.extract_sync_errors,
    ],
)
def test_parsing_runs_in_jvm_without_shuffle(spark, data_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(query(spark, data_dir))
    )


def test_report_uses_partial_aggregation_before_every_shuffle(spark, data_dir):
    plan_nodes = get_physical_plan(Inputs(spark, data_dir).report).splitlines()
    shuffle_inputs = [
        child
        for node, child in pairwise(plan_nodes)
        if "Exchange hashpartitioning" in node
    ]
    assert shuffle_inputs and all("partial_" in node for node in shuffle_inputs)
    assert not any("metadata" in node for node in plan_nodes)


def test_monthly_counts_read_only_time_column(spark, data_dir):
    plan = get_physical_plan(errors.errors_over_time(spark, data_dir))
    assert (
        "PushedFilters: [IsNotNull(time)], ReadSchema: struct<time:timestamp>" in plan
    )


def test_top_users_limit_is_applied_before_shuffle(spark, data_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(losses.top_loss_users(spark, data_dir)),
    )


@pytest.mark.parametrize(
    ("query", "most_scans"),
    [
        (logs.log_file_status, {"content": 1}),
        (logs.salvage_damaged_logs, {"content": 1}),
        (logs.dedupe_overlapping_exports, {"content": 1}),
        (ledger.transaction_ledger, {"user_id": 1}),
        (ledger.unmatched_sync_errors, {"user_id": 1, "message": 1}),
        (losses.loss_report_bridge, {"user_id": 2, "message": 1}),
    ],
)
def test_expensive_columns_have_no_redundant_scans(spark, data_dir, query, most_scans):
    with measured(spark) as metrics:
        query(spark, data_dir).toArrow()
    assert {column: metrics.scans_of(column) for column in most_scans} == most_scans


def test_error_context_shuffles_only_the_messages_near_an_error(spark, data_dir):
    join_subplan = get_physical_plan(service.error_context(spark, data_dir)).partition(
        "HashJoin"
    )[2]
    assert "message" in join_subplan
    assert not re.search("Aggregate|Sort|Exchange hash", join_subplan)


def test_iteration_store_keeps_only_latest_iteration(spark):
    iteration_store = workspace.IterationStore("countdown")
    df = spark.range(3, 4)
    for remaining in (2, 1, 0):
        df, has_pending = iteration_store.store(
            df.selectExpr("id - 1 AS id"), col("id") > 0
        )
        assert has_pending == bool(remaining)
    shared_dir = Path(workspace.get_shared_dir(spark).removeprefix("file:"))
    assert len(list(shared_dir.glob("countdown-*"))) == 1


def test_releasing_scratch_deletes_only_its_own_scratch_tables(spark):
    df = spark.range(3)
    shared_dir = Path(workspace.get_shared_dir(spark).removeprefix("file:"))
    existing_df = workspace.materialize_scratch_table(df, "earlier")
    with pytest.raises(ZeroDivisionError), workspace.releasing_scratch(spark):
        run_concurrently(
            spark, lambda: workspace.materialize_scratch_table(df, "released")
        )
        workspace.IterationStore("released").store(df, lit(False))
        df.write.parquet(result_dir := workspace.new_scratch_dir(spark, "result"))
        assert len(list(shared_dir.glob("released-*"))) == 2
        raise ZeroDivisionError
    assert not list(shared_dir.glob("released-*"))
    assert existing_df.count() == spark.read.parquet(result_dir).count() == 3


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_scratch_dir(
        spark, "test"
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
