"""Tests for jobs that persist tables across runs: reruns, failure recovery and late data."""

import pytest

from ledgerlog.operators import extraction
from ledgerlog.operators.records import parse_records
from ledgerlog.plans.latest_deliveries import LatestDeliveries
from ledgerlog.plans.log_store import LogStore
from ledgerlog.plans.parsed_logs import ParsedLogs
from ledgerlog.plans.quarantine import validate_and_quarantine
from ledgerlog.plans.running_report import RunningReport
from ledgerlog.queries import stores, stores_sql
from ledgerlog.sinks.batches import AppendTable, UpsertTable
from ledgerlog.sources.tables import read_table
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.odd_tables import write_tables
from tests.support.rows import (
    utc_time,
    format_sync_error_log,
    format_transaction_log,
    write_file,
    sync_message,
    table,
)


def stop(*_):
    raise InterruptedError


def test_ingest_recovers_from_interruption_and_loads_each_file_once(
    spark, tmp_path, monkeypatch
):
    log_dir = tmp_path / "logs"
    store = LogStore(spark, str(tmp_path / "store"))
    write_file(
        log_dir, "[$LATEST]a/0.gz", format_transaction_log("05-01", "r1", id="t1")
    )
    write_file(log_dir, "[$LATEST]a/1.gz", b"made up to be unreadable")
    assert store.ingest_new_files(str(log_dir)) == 1

    write_file(
        log_dir, "[$LATEST]b/0.gz", format_transaction_log("01-01", "r2", id="t2")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "write", stop)
        store.ingest_new_files(str(log_dir))
    assert (tmp_path / "store/transactions/batch=2/_SUCCESS").exists()
    assert collect_rows(store.read("transactions"), "id") == [("t1",)]

    write_file(
        log_dir, "[$LATEST]c/0.gz", format_transaction_log("01-01", "r2", id="t2")
    )
    assert [store.ingest_new_files(str(log_dir)) for _ in range(2)] == [2, 3]
    assert sorted(collect_rows(store.read("transactions"), "id")) == [
        ("t1",),
        ("t2",),
        ("t2",),
    ]
    assert sorted(
        collect_rows(store.handled_files(), "source_file", "status", "run_no")
    ) == [
        ("[$LATEST]a/0.gz", "read", 1),
        ("[$LATEST]a/1.gz", "bad_gzip", 1),
        ("[$LATEST]b/0.gz", "read", 2),
        ("[$LATEST]c/0.gz", "read", 2),
    ]


def test_parsed_logs_are_overwritten_and_queryable_with_sql(spark, tmp_path):
    store = ParsedLogs(spark, str(tmp_path))
    for day in ("01-01", "02-01"):
        text = "an undated error\n" + format_sync_error_log(day, "r1", "u1")
        store.replace(
            parse_records(table(spark, "log_files", {"source_file": "f", "text": text}))
        )
    assert store.register("kept_") == [
        "kept_records",
        "kept_transactions",
        "kept_errors",
    ]
    assert_same_rows(
        collect_rows(spark.sql("SELECT day FROM kept_errors")),
        [(None,), (utc_time("02-01").date(),)],
    )


def test_merged_deliveries_match_sql_over_brute_force_records(spark, any_dir, tmp_path):
    tables = {
        "log_records": brute_force.read_archived_records(any_dir),
        "payment_transactions": collect_rows(
            read_table(spark, any_dir, "payment_transactions")
        ),
    }
    merged = stores.merge_new_transactions(spark, any_dir)
    assert_matches_sql(
        merged, stores_sql.MERGED_DELIVERIES, write_tables(tmp_path, tables)
    )


def test_merge_replaces_entire_row_only_when_strictly_newer(spark, tmp_path):
    def create_deliveries(*rows):
        columns = ("id", "timestamp", "currency")
        return table(
            spark, "payment_transactions", *(dict(zip(columns, row)) for row in rows)
        )

    store = LatestDeliveries(spark, str(tmp_path))
    store.merge(
        create_deliveries(
            ("a", "01-02", "OMR"), ("a", "01-02", None), ("b", "01-02", "OMR")
        ),
        0,
    )
    batch = create_deliveries(
        ("a", "01-02", "AED"),
        ("b", "01-03", None),
        ("c", "01-01", "AED"),
        ("", "01-01", None),
        ("d", None, None),
    )
    store.merge(batch, 1)
    expected = [("a", "OMR", "kept"), ("b", None, "updated"), ("c", "AED", "inserted")]
    assert_same_rows(collect_rows(store.read(), "id", "currency", "outcome"), expected)
    assert_same_rows(collect_rows(store.quarantine.read(), "id"), [("",), ("d",)])
    store.merge(batch, 2)
    expected_after_replay = [(*row[:2], "kept") for row in expected]
    assert_same_rows(
        collect_rows(store.read(), "id", "currency", "outcome"), expected_after_replay
    )


def test_running_report_joins_across_batches_and_applies_each_once(
    spark, tmp_path, monkeypatch
):
    def create_batch(transactions=(), errors=()):
        return (
            table(spark, "payment_transactions", *transactions),
            extraction.sync_errors(table(spark, "error_records", *errors)),
        )

    debit = {
        "id": "t1",
        "request_id": "r1",
        "user_id": "u1",
        "type": "DEBIT",
        "amount": 5,
    }
    error = {"request_id": "r1", "message": sync_message("u1"), "time": "03-01"}
    report = RunningReport(spark, str(tmp_path))
    report.apply(*create_batch([{**debit, "timestamp": "02-01", "currency": "AED"}]), 1)
    assert collect_rows(report.read()) == []

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "write", stop)
        report.apply(*create_batch(errors=[error, error]), 2)
    with pytest.raises(ValueError, match="out of turn"):
        report.apply(*create_batch(), 3)
    for _ in range(2):
        report.apply(*create_batch(errors=[error, error]), 2)
    assert collect_rows(report.read()) == [
        ("u1", 1, "AED", 2, 10, 0, utc_time("03-01"), 2, 2)
    ]

    late_batch = create_batch([{**debit, "timestamp": "01-01", "currency": "OMR"}])
    original_write = UpsertTable.write
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            UpsertTable, "write", lambda *args: original_write(*args) and stop()
        )
        report.apply(*late_batch, 3)
    report.apply(*late_batch, 3)
    report.apply(*create_batch(errors=[{**error, "request_id": "r2"}]), 4)
    assert collect_rows(report.read()) == [
        ("u1", 2, "OMR", 4, 20, 0, utc_time("03-01"), 2, 3)
    ]
    assert collect_rows(report.loss_by_currency()) == [("OMR", 20, 0)]


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, odd_dir, tmp_path):
    transactions = read_table(spark, odd_dir, "payment_transactions")
    quarantined = validate_and_quarantine(transactions, str(tmp_path)).drop("reasons")
    accepted = spark.read.parquet(str(tmp_path / "accepted"))
    assert_same_rows(
        collect_rows(accepted) + collect_rows(quarantined), collect_rows(transactions)
    )
