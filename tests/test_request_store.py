"""Tests for the bucketed store of transactions and errors."""

import re

import pytest
from pyspark.sql.functions import col, input_file_name, raise_error

from ledgerlog.evidence.request_store import REQUEST_KEY, MIN_BUCKETS, RequestStore
from ledgerlog.queries.inputs import Inputs
from ledgerlog.session import using_settings
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.rows import table
from tests.support.work import measured


@pytest.fixture(scope="module")
def inputs(spark, data_dir) -> Inputs:
    return Inputs(spark, data_dir)


@pytest.fixture(scope="module")
def store(spark, inputs, tmp_path_factory) -> RequestStore:
    """Write the sample tables, then reopen them without catalog entries, like a new application."""
    store_dir = str(tmp_path_factory.mktemp("requests") / "it's 100% [stored]")
    RequestStore.write(inputs.transactions, inputs.errors, store_dir)
    for catalog_table in spark.catalog.listTables(pattern="ledgerlog_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")
    return RequestStore.open(spark, store_dir)


def create_input_tables(
    spark, transaction_request_ids: list, error_request_ids: list
) -> tuple:
    transactions = (
        {"request_id": request_id, "id": f"t{n}"}
        for n, request_id in enumerate(transaction_request_ids)
    )
    errors = (
        {"request_id": request_id, "message": f"e{n}"}
        for n, request_id in enumerate(error_request_ids)
    )
    return table(spark, "payment_transactions", *transactions), table(
        spark, "error_records", *errors
    )


def count_by_request_and_kind(df) -> list[tuple]:
    return collect_rows(df.groupBy("request_id", "kind", "partner_rows").count())


def test_every_row_is_stored_unchanged(inputs, store):
    assert not inputs.errors.filter("request_id IS NULL").isEmpty()
    assert_same_rows(
        collect_rows(store.transactions.drop(REQUEST_KEY)),
        collect_rows(inputs.transactions),
    )
    assert_same_rows(
        collect_rows(store.errors.drop(REQUEST_KEY)), collect_rows(inputs.errors)
    )


def test_bucketed_tables_join_without_shuffle(spark, store):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for df in (store.matched(), store.transactions.join(store.errors, REQUEST_KEY)):
            assert "Join" in get_physical_plan(
                df
            ) and "Exchange" not in get_physical_plan(df)


def test_single_request_lookup_prunes_to_one_bucket(spark, inputs, store):
    request_id = (
        inputs.errors.join(inputs.transactions, "request_id").first().request_id
    )
    with measured(spark) as metrics:
        actual = collect_rows(store.fetch([request_id, request_id, None]))
    bucket_counts = set(
        re.findall(r"SelectedBucketsCount: (\d+) out of (\d+)", "".join(metrics.plans))
    )
    assert bucket_counts == {("1", str(MIN_BUCKETS))}
    assert metrics.rows_read < inputs.transactions.count() / 8
    assert_same_rows(
        actual, collect_rows(store.matched().filter(col("request_id") == request_id))
    )


def test_bulk_lookup_does_not_shuffle_stored_rows(spark, inputs, store):
    request_ids = {
        request_id for (request_id,) in collect_rows(inputs.errors, "request_id")
    } - {None}
    with measured(spark) as metrics:
        actual = collect_rows(store.fetch(sorted(request_ids)))
    assert len(request_ids) > 4 * MIN_BUCKETS and metrics.rows_shuffled <= 2 * len(
        request_ids
    )
    assert_same_rows(
        actual,
        collect_rows(store.matched().filter(col("request_id").isin(request_ids))),
    )


def test_hot_keys_are_salted_across_buckets_and_fetched_in_full(spark, tmp_path):
    tables = create_input_tables(
        spark,
        ["busy"] * 1500 + [None] * 1500 + ["busy#1", ""],
        ["busy", "busy", None, "", "lone"],
    )
    store = RequestStore.write(*tables, str(tmp_path), buckets=16, rows_per_share=50)
    rows_per_file = [
        count
        for _, count in collect_rows(
            store.transactions.groupBy(input_file_name()).count()
        )
    ]
    assert max(rows_per_file) < 3002 / 6
    hot_key_counts = [("busy", "transaction", 2, 1500), ("busy", "error", 1500, 2)]
    other_key_counts = [
        ("busy#1", "transaction", 0, 1),
        ("", "transaction", 1, 1),
        ("", "error", 1, 1),
    ]
    unfetched_key_counts = [
        (None, "transaction", 0, 1500),
        (None, "error", 0, 1),
        ("lone", "error", 0, 1),
    ]
    assert_same_rows(
        count_by_request_and_kind(store.fetch(["busy", None, "unknown"])),
        hot_key_counts,
    )
    assert_same_rows(
        count_by_request_and_kind(store.fetch(["busy#1", ""])), other_key_counts
    )
    assert_same_rows(
        count_by_request_and_kind(store.matched()),
        hot_key_counts + other_key_counts + unfetched_key_counts,
    )
    assert store.fetch([]).isEmpty()


def test_write_replaces_both_tables_atomically(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        RequestStore.open(spark, str(tmp_path))
    for request_id in ("old", "new"):
        RequestStore.write(
            *create_input_tables(spark, [request_id], [request_id]),
            str(tmp_path),
            buckets=2,
        )
    transactions, errors = create_input_tables(spark, ["stopped"], ["stopped"])
    failing_df = errors.withColumn("message", raise_error("stopped").cast("string"))
    with pytest.raises(Exception, match="stopped"):
        RequestStore.write(transactions, failing_df, str(tmp_path), buckets=2)
    stored_df = RequestStore.open(spark, str(tmp_path)).matched()
    assert sorted(count_by_request_and_kind(stored_df)) == [
        ("new", "error", 1, 1),
        ("new", "transaction", 1, 1),
    ]
