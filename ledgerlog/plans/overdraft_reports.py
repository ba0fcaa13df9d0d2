"""Overdraft job that builds three reports and a case file per affected user from the logs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlog.functions import utc
from ledgerlog.operators.extraction import PAYLOAD_COLUMNS
from ledgerlog.operators.findings import select_errors, select_transactions
from ledgerlog.plans.audit import list_unreadable, read_findings
from ledgerlog.plans.ledger_reports import CASE_FILES, run_ledger_reports
from ledgerlog.schemas import MONEY
from ledgerlog.sources import log_files
from ledgerlog.sources.tables import create_empty_table

# The job's reports, each with the column renames applied before they are unioned.
REPORTS = {
    "overdraft_events": {"timestamp": "time"},
    "overdraft_onset": {"onset_id": "id", "onset_time": "time"},
    "overdraft_episodes": {"start_time": "time", "max_depth": "depth"},
    CASE_FILES: {},
}

_STACKED_SCHEMA = f"""
    report string, user_id string, id string, time timestamp, type string, currency string,
    amount {MONEY}, side string, depth {MONEY}, overdraft_count bigint,
    failures_until_onset bigint, failures_after_onset bigint, first_failure_time timestamp,
    after_repeated_failures boolean, episode_no bigint, last_time timestamp, transactions bigint,
    recovered_time timestamp, kind string, request_id string, subscription_balance {MONEY},
    payment_balance {MONEY}
"""


def read_payments(
    spark: SparkSession,
    logs_dir: str,
    output_dir: str,
    read_options: log_files.ReadOptions = log_files.GZIP_ONLY,
    file_format: str = "parquet",
) -> tuple[DataFrame, DataFrame]:
    """Read transactions (with signed numbers) and errors, and write a report of skipped files."""
    findings = read_findings(
        spark, logs_dir, read_options, signed=True, fields=PAYLOAD_COLUMNS
    )
    list_unreadable(findings, output_dir, file_format)
    return select_transactions(findings), select_errors(findings)


def run_overdraft_reports(
    spark: SparkSession,
    logs_dir: str,
    output_dir: str,
    read_options: log_files.ReadOptions = log_files.GZIP_ONLY,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Scan a log directory once, then write and return the ``REPORTS``, overwriting existing ones.

    Raises:
        FileNotFoundError: If the log directory does not exist.
    """
    payments = read_payments(spark, logs_dir, output_dir, read_options, file_format)
    return run_ledger_reports(*payments, output_dir, file_format, only=[*REPORTS])


def stack_overdraft_reports(
    spark: SparkSession, reports: dict[str, DataFrame]
) -> DataFrame:
    """Union the reports, adding a ``report`` column and restoring timezone-aware timestamps."""

    def normalize_report(name: str) -> DataFrame:
        ntz_columns = [
            column for column, dtype in reports[name].dtypes if dtype == "timestamp_ntz"
        ]
        utc_columns = {column: utc.from_wall_time(column) for column in ntz_columns}
        report = reports[name].withColumns(utc_columns | {"report": lit(name)})
        return report.withColumnsRenamed(REPORTS[name])

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name,
        map(normalize_report, reports),
        create_empty_table(spark, _STACKED_SCHEMA),
    )
