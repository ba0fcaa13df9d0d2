"""Tests for the audit pipeline, using a small synthetic log with hand-computed expected reports."""

import csv
from decimal import Decimal

import pytest

from ledgerlog import cli
from ledgerlog.plans.audit import run_audit
from ledgerlog.sinks.case_files import CaseFiles
from tests.support.compare import collect_rows
from tests.support.rows import (
    utc_time,
    format_log_record,
    format_sync_error_log,
    format_transaction_log,
    write_file,
)


def _transaction(time, request_id, *values):
    keys = ("id", "userId", "currency", "amount", "type", "action")
    return format_transaction_log(time, request_id, **dict(zip(keys, values)))


TRANSACTIONS = (
    _transaction("01-31 23:59:58", "r1", "t1", "u1", "SAR", 80, "DEBIT", "DELIVERY")
    + _transaction("02-01 00:00:00", "r2", "t2", "u2", "KWD", 6.5, "DEBIT", "DELIVERY")
    + _transaction(
        "02-01 00:00:00.100", "r2", "t3", "u3", "BHD", 8.125, "CREDIT", "REFUND"
    )
    + _transaction("02-02 10:00:00", "r3", "t4", "u4", "BHD", 30)
    + _transaction("02-03 10:00:00", "r4", "t5", "u1", "QAR", 10, "CREDIT", "TOP_UP")
    + _transaction("04-01 10:00:00", "r5", "t6", "u5", "SAR", 60, "DEBIT", "DELIVERY")
)
ERRORS = (
    format_sync_error_log("01-31 23:59:59.999", "r1", "u1", 120, 0)
    + format_sync_error_log("02-01 00:00:00.050", "r2", "u2", 2.5, -3)
    + format_sync_error_log("02-01 00:00:00.150", "r2", "u3", 8.625, 9.25)
    + format_sync_error_log("02-02 10:00:00.050", "r3", "u4", 400, 800)
    + format_sync_error_log("02-03 10:00:00.050", "r4", "u1", 130, 0)
    + format_sync_error_log("02-03 10:00:00.060", "r4", "u1", 130, 0)
    + format_log_record("04-01 10:00:00.050", "r5", "INFO", "Retrying after Error")
    + format_sync_error_log("04-02 10:00:00", "r6", "u6", 5, 6)
)


def naive_time(text: str):
    return utc_time(text).replace(tzinfo=None)


@pytest.fixture
def logs(tmp_path):
    write_file(tmp_path, "logs/2024-01-31-[$LATEST]a1/000000.gz", TRANSACTIONS)
    write_file(tmp_path, "logs/deeper/2024-01-31-[$LATEST]b2/000000.gz", ERRORS)
    return tmp_path / "logs"


def collect_audit_reports(spark, logs_dir, **options) -> dict[str, list[tuple]]:
    reports = run_audit(
        spark, str(logs_dir), str(logs_dir.parent / "new" / "output"), **options
    )
    return {
        name: sorted(collect_rows(report_df)) for name, report_df in reports.items()
    }


def run(*args) -> int:
    return cli.main([*map(str, args)])


def read_csv_rows(report_dir) -> list[list[str]]:
    """Return the rows of a report's CSV part files in file name order, excluding headers."""
    parts = sorted(report_dir.glob("part-*.csv"))
    return [
        row
        for part in parts
        for row in list(csv.reader(part.read_text().splitlines()))[1:]
    ]


def test_default_rules(spark, logs):
    assert collect_audit_reports(spark, logs) == {
        "balance_sync_report": [
            ("u1", 2, "SAR", 3, 80, 20, naive_time("01-31 23:59:59.999")),
            ("u3", 1, "BHD", 1, 0, Decimal("8.125"), naive_time("02-01 00:00:00.150")),
            ("u4", 1, "BHD", 1, 0, 0, naive_time("02-02 10:00:00.050")),
        ],
        "errors_over_time": [("2024-01", 1), ("2024-02", 5), ("2024-04", 2)],
        "top_error_reasons": [("DELIVERY", 4), ("REFUND", 2), ("TOP_UP", 2)],
        "loss_by_currency": [("BHD", 0, Decimal("8.125")), ("SAR", 80, 20)],
    }


def test_corrections_include_overdrawn_users_and_match_errors_by_user(spark, logs):
    reports = collect_audit_reports(spark, logs, signed_numbers=True, same_user=True)
    assert [row[0] for row in reports["balance_sync_report"]] == [
        "u1",
        "u2",
        "u3",
        "u4",
    ]
    assert ("KWD", Decimal("6.5"), 0) in reports["loss_by_currency"]
    assert reports["top_error_reasons"] == [
        ("DELIVERY", 3),
        ("REFUND", 1),
        ("TOP_UP", 2),
    ]


def test_rerun_with_duplicate_logs_overwrites_reports_and_quadruples_losses(
    spark, logs
):
    collect_audit_reports(spark, logs)
    write_file(logs, "again.gz", TRANSACTIONS + ERRORS)
    reports = collect_audit_reports(spark, logs)
    assert reports["balance_sync_report"][0][:6] == ("u1", 4, "SAR", 12, 320, 80)
    assert reports["errors_over_time"] == [
        ("2024-01", 2),
        ("2024-02", 10),
        ("2024-04", 4),
    ]


def test_logs_without_records_produce_no_reports_but_list_skipped_files(
    spark, tmp_path
):
    write_file(tmp_path, "logs/blank.gz", "\n")
    write_file(tmp_path, "logs/plain.gz", b"not packed")
    assert collect_audit_reports(spark, tmp_path / "logs") == {}
    output_dir = tmp_path / "new" / "output"
    assert {path.name for path in output_dir.iterdir()} == {
        "unreadable_files",
        "run_summary",
    }
    skipped_df = spark.read.parquet(str(output_dir / "unreadable_files"))
    assert collect_rows(skipped_df, "source_file", "fault") == [
        ("plain.gz", "not_gzip")
    ]


def test_run_summary_marks_reports_from_previous_run_as_stale(spark, logs, tmp_path):
    (tmp_path / "no-logs").mkdir()
    for dir_name, state in [
        ("no-logs", "absent"),
        ("logs", "written"),
        ("no-logs", "stale"),
    ]:
        collect_audit_reports(spark, tmp_path / dir_name)
        summary_df = spark.read.parquet(
            str(tmp_path / "new" / "output" / "run_summary")
        )
        assert collect_rows(summary_df, "state") == [(state,)] * 4


def test_records_without_findings_produce_four_empty_reports(spark, tmp_path):
    write_file(
        tmp_path,
        "logs/quiet.gz",
        format_log_record("01-01", "r1", "INFO", "All is well"),
    )
    assert list(collect_audit_reports(spark, tmp_path / "logs").values()) == [[]] * 4


def test_cli_writes_sorted_csv(spark, logs, tmp_path):
    output_dir = tmp_path / "output"
    assert (
        run("audit", "--logs-dir", logs, "--output-dir", output_dir, "--same-user") == 0
    )
    assert read_csv_rows(output_dir / "top_error_reasons") == [
        ["DELIVERY", "3"],
        ["TOP_UP", "2"],
        ["REFUND", "1"],
    ]
    assert read_csv_rows(output_dir / "loss_by_currency") == [
        ["BHD", "0.000", "8.125"],
        ["SAR", "80.000", "20.000"],
    ]
    assert (
        read_csv_rows(output_dir / "balance_sync_report")[0][-1]
        == "2024-01-31 23:59:59.999000"
    )


@pytest.mark.parametrize("command", ["store", "ingest"])
def test_cli_writes_tables(spark, logs, tmp_path, command):
    output_dir = tmp_path / "output"
    assert run(command, "--logs-dir", logs, "--output-dir", output_dir) == 0
    counts = [
        spark.read.parquet(str(output_dir / name)).count()
        for name in ("records", "transactions", "errors")
    ]
    assert counts == [14, 6, 8]


@pytest.mark.parametrize("way", ["overdrafts", "analyse", "store", "ingest"])
def test_cli_builds_overdraft_events_and_case_files_from_logs(
    spark, logs, tmp_path, way
):
    payment = {"userId": "u9", "currency": "AED", "type": "DEBIT", "amount": 7}
    write_file(
        logs,
        "_late/.overdrawn.gz",
        format_transaction_log(
            "05-01", "r9", id="t9", newBalance=1, paymentBalance=-2.5, **payment
        )
        + format_sync_error_log("05-01 00:00:01", "r9", "u9", 1, -2.5),
    )
    write_file(logs, "broken.gz", b"made up to be unreadable")
    command = [way, "--logs-dir", logs]
    output_dir = tmp_path / "output"
    if way in ("store", "ingest"):
        assert run(*command, "--output-dir", tmp_path / "tables") == 0
        command = ["analyse", "--store-dir", tmp_path / "tables"]
    assert run(*command, "--output-dir", output_dir) == 0

    assert read_csv_rows(output_dir / "overdraft_events") == [
        [
            "t9",
            "u9",
            "2024-05-01 00:00:00.000000",
            "DEBIT",
            "AED",
            "7.000",
            "payment",
            "2.500",
        ]
    ]
    case_file = collect_rows(CaseFiles(spark, str(output_dir)).read("u9"), "kind")
    assert case_file == [("failed_transaction",), ("overdraft",), ("sync_mismatch",)]
    if "--logs-dir" in command:
        assert [row[0] for row in read_csv_rows(output_dir / "unreadable_files")] == [
            "broken.gz"
        ]


def test_cli_runs_named_queries_and_saves_their_artifacts(spark, odd_dir, tmp_path):
    query_names = ("errors_over_time", "log_file_status")
    assert (
        run("query", *query_names, "--data-dir", odd_dir, "--output-dir", tmp_path) == 0
    )
    assert all(read_csv_rows(tmp_path / name) for name in query_names)
    unreadable_df = spark.read.parquet(
        str(tmp_path / "log_file_status_files" / "unreadable_files")
    )
    assert sorted(collect_rows(unreadable_df, "status")) == [("bad_gzip",)] * 4 + [
        ("bad_text",)
    ]


@pytest.mark.parametrize("command", ["audit", "overdrafts"])
def test_cli_reports_missing_logs_dir(spark, tmp_path, caplog, command):
    missing_dir = str(tmp_path / "missing")
    assert run(command, "--logs-dir", missing_dir, "--output-dir", tmp_path) == 1
    assert f"The logs folder does not exist: {missing_dir}" in caplog.text
