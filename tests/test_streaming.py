"""Tests for the streaming jobs, restarting from persisted state for each input batch."""

import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ledgerlog.sinks.batches import AppendTable
from ledgerlog.sources.tables import read_table_stream
from ledgerlog.streaming.balances import OverdraftAlerts, UserBalances
from ledgerlog.streaming.base import await_queries
from ledgerlog.streaming.errors import ErrorWindows, MonthlyErrors
from ledgerlog.streaming.failures import FailedTransactions, FailureSessions
from ledgerlog.streaming.log_ingest import LogIngest
from ledgerlog.streaming.losses import LiveLosses
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import (
    utc_time,
    append_input_file,
    format_sync_error_log,
    format_transaction_log,
    write_file,
    sync_message,
    table,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends rows to an input table and reads the table as a stream."""

    def append_and_read_stream(table_name: str, *rows: dict):
        append_input_file(tmp_path / table_name, table_name, *rows)
        return read_table_stream(spark, str(tmp_path / table_name), table_name)

    return append_and_read_stream


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a helper that runs a job and fails it between the sink write and the batch commit."""

    def run_with_failure(start_job):
        original_overwrite = AppendTable.overwrite

        def overwrite_then_fail(*args):
            original_overwrite(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(AppendTable, "overwrite", overwrite_then_fail)
            await_queries(start_job())

    return run_with_failure


def error(time, loaded_at=None, request_id="r1", message=sync_message("u1")) -> dict:
    return {
        "time": time,
        "loaded_at": loaded_at or time,
        "request_id": request_id,
        "message": message,
    }


def transaction(id, timestamp, loaded_at=None, **overrides) -> dict:
    timestamps = {"timestamp": timestamp, "loaded_at": loaded_at or timestamp}
    return {"id": id, "user_id": "u1", "request_id": "r1", **timestamps, **overrides}


def count_state_rows(queries) -> int:
    await_queries(queries)
    return sum(
        operator.numRowsTotal for operator in queries[0].lastProgress.stateOperators
    )


def test_monthly_errors_include_late_rows_and_recover_from_crash(
    spark, store, arrive, crash_after_writing
):
    job = MonthlyErrors(spark, store)
    await_queries(
        job.start(
            arrive("error_records", error("01-31 23:59:59"), error(None, "02-01"))
        )
    )
    error_stream = arrive("error_records", error("06-01"), error("01-05", "06-01"))
    crash_after_writing(lambda: job.start(error_stream))
    await_queries(job.start(arrive("error_records", error("06-02"))))
    assert_same_rows(collect_rows(job.read()), [("2024-01", 2), ("2024-06", 2)])


def test_error_windows_include_rows_at_lateness_threshold_and_evict_old_state(
    spark, store, arrive
):
    job = ErrorWindows(spark, store)
    await_queries(job.start(arrive("error_records", error("01-01"), error("01-02"))))
    await_queries(job.start(arrive("error_records", error("01-02"))))
    rejected_rows = [
        error("01-01", "01-02 00:00:00.000001"),
        error(None, "01-02"),
        error("01-03", "01-02"),
    ]
    boundary_rows = [error("01-01", "01-02"), error("01-01", "01-02", message="other")]
    await_queries(
        job.start(
            arrive("error_records", *boundary_rows, *rejected_rows, error("03-01"))
        )
    )
    assert count_state_rows(job.start(arrive("error_records", error("03-01")))) == 1
    expected_counts = {"01-01": (2, 1), "01-02": (1, 1), "03-01": (1, 1)}
    assert_same_rows(
        collect_rows(job.read(), "window_start", "error_count", "sync_error_count"),
        (
            (utc_time(day) - timedelta(minutes=offset_minutes), *expected_counts[day])
            for day in expected_counts
            for offset_minutes in (0, 15, 30, 45)
        ),
    )
    assert job.set_aside.read().count() == len(rejected_rows)


def test_error_windows_process_out_of_order_files_without_data_loss(
    spark, store, arrive
):
    for row in (
        error("04-01"),
        error("03-01"),
        error("02-01"),
        error("01-01", "03-01"),
    ):
        error_stream = arrive("error_records", row)
    job = ErrorWindows(spark, store)
    await_queries(job.start(error_stream))
    assert (job.read().count(), job.set_aside.read().count()) == (3 * 4, 1)


def test_failed_transactions_join_in_either_arrival_order_and_evict_old_state(
    spark, store, arrive
):
    job = FailedTransactions(spark, store)

    def run_and_count_state_rows(transactions, errors) -> int:
        streams = arrive("payment_transactions", *transactions), arrive(
            "error_records", *errors
        )
        return count_state_rows(job.start(*streams))

    run_and_count_state_rows(
        [transaction("early", "01-01 11:45")], [error("01-01 12:00")]
    )
    in_range_txn = transaction("near", "01-01 12:15", "01-02 12:15")
    out_of_range_txn = transaction("far", "01-01 12:15:00.000001", "01-02")
    late_txn = transaction("late", "01-01 12:00", "01-02 12:01")
    run_and_count_state_rows(
        [in_range_txn, out_of_range_txn, late_txn, transaction("t", "03-01")],
        [error("01-01 11:30", "01-02"), error("03-02")],
    )
    assert run_and_count_state_rows([], [error(None, "03-02")]) == 1 + 2 * 4
    assert_same_rows(
        collect_rows(job.read(), "id", "error_time"),
        [
            ("early", utc_time("01-01 12:00")),
            ("early", utc_time("01-01 11:30")),
            ("near", utc_time("01-01 12:00")),
        ],
    )
    assert collect_rows(job.late_transactions.read(), "id") == [("late",)]
    assert collect_rows(job.late_errors.read(), "time") == [(None,)]


def test_out_of_order_error_merges_two_sessions(
    spark, store, arrive, crash_after_writing
):
    job = FailureSessions(spark, store)
    await_queries(job.start(arrive("error_records", error("01-01"), error("01-04"))))
    assert job.read().count() == 2
    error_stream = arrive(
        "error_records", error("01-03", "01-04", message=sync_message("u1", 1, -1))
    )
    crash_after_writing(lambda: job.start(error_stream))
    await_queries(job.start(arrive("error_records", error("02-01"))))
    open_session = ("u1", utc_time("02-01"), utc_time("02-01"), 1, False)
    assert_same_rows(
        collect_rows(job.read()),
        [("u1", utc_time("01-01"), utc_time("01-04"), 3, True), open_session],
    )
    assert collect_rows(job.open_sessions()) == [open_session]


def test_late_transaction_does_not_overwrite_newer_balance(spark, store, arrive):
    job = UserBalances(spark, store)
    latest_balance_txn = transaction("t2", "02-01", new_balance=5, payment_balance=4)
    for row in (
        latest_balance_txn,
        transaction("t1", "01-01", "03-01", new_balance=-1),
        transaction("t3", "04-01"),
    ):
        await_queries(job.start(arrive("payment_transactions", row)))
        assert collect_rows(job.read(), "id", "standing") == [("t2", "out_of_sync")]


def test_alert_is_emitted_immediately_and_exactly_once(
    spark, store, arrive, crash_after_writing
):
    valid_rule = {"rule_id": 1, "rule_json": '{"field": "new_balance", "below": 0}'}
    job = OverdraftAlerts(spark, store)
    rules_df = table(spark, "overdraft_rules", valid_rule, {"rule_id": 2})

    def append_overdrafts(*rows):
        return arrive(
            "payment_transactions", *(transaction(*row, new_balance=-1) for row in rows)
        )

    initial_stream = append_overdrafts(("t1", "01-01 00:00"), ("t2", "01-01 05:00"))
    crash_after_writing(lambda: job.start(initial_stream, rules_df))
    assert collect_rows(job.read(), "trigger_id") == [("t1",)]
    await_queries(
        job.start(
            append_overdrafts(
                ("t3", "01-01 23:59"), ("late", "01-02", "02-01"), ("t4", "02-01")
            ),
            rules_df,
        )
    )
    assert (
        count_state_rows(job.start(append_overdrafts(("t5", "02-01")), rules_df)) == 1
    )
    expected_alerts = [
        (utc_time("01-01").date(), "t1"),
        (utc_time("02-01").date(), "t4"),
    ]
    assert_same_rows(collect_rows(job.read(), "day", "trigger_id"), expected_alerts)
    assert collect_rows(spark.read.parquet(f"{store}/invalid_rules"), "rule_id") == [
        (2,)
    ]


def test_late_arriving_earlier_transaction_changes_loss_currency(spark, store, arrive):
    job = LiveLosses(spark, store)
    debit = {"id": "t1", "userId": "u1", "type": "DEBIT", "amount": 5}
    steps = [
        (format_sync_error_log("02-01", "r1", "u1"), []),
        (
            format_transaction_log("02-01", "r1", **debit, currency="AED"),
            [("AED", 5, 0)],
        ),
        (
            format_transaction_log("01-01", "r0", **debit, currency="OMR"),
            [("OMR", 5, 0)],
        ),
    ]
    for log_text, expected_losses in steps:
        await_queries(
            job.start(arrive("log_files", {"source_file": "f", "text": log_text}))
        )
        assert collect_rows(job.read()) == expected_losses


def test_running_log_ingest_processes_new_files(spark, store, tmp_path):
    log_dir = tmp_path / "logs"
    write_file(
        log_dir, "[$LATEST]a/0.gz", format_transaction_log("01-01", "r1", id="t1")
    )
    job = LogIngest(spark, store, interval="1 second")
    queries = job.start(str(log_dir))
    try:
        write_file(tmp_path, "landing.gz", format_sync_error_log("01-01", "r1", "u1"))
        (log_dir / "[$LATEST]a/1.gz").hardlink_to(tmp_path / "landing.gz")
        deadline = time.monotonic() + 120
        while job.store.handled_files().count() < 2 and time.monotonic() < deadline:
            time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()
    await_queries(LogIngest(spark, store).start(str(log_dir)))
    assert_same_rows(
        collect_rows(
            job.store.rows_per_file(), "source_file", "transaction_count", "error_count"
        ),
        [("[$LATEST]a/0.gz", 1, 0), ("[$LATEST]a/1.gz", 0, 1)],
    )
