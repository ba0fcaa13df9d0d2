"""Audit job that builds four reports from a log directory, reading and parsing the logs once."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    current_timestamp,
    explode,
    expr,
    isnotnull,
    lit,
)

from ledgerlog.filesystem import exists
from ledgerlog.operators import balance_sync, extraction
from ledgerlog.operators.error_reasons import top_error_reasons
from ledgerlog.operators.error_trends import errors_over_time
from ledgerlog.operators.findings import (
    AUDITED_FIELDS,
    select_errors,
    extract_findings,
    select_transactions,
)
from ledgerlog.schemas import MONEY_TOTAL
from ledgerlog.session import run_concurrently
from ledgerlog.sinks.reports import write_report
from ledgerlog.sources import log_files
from ledgerlog.sources.tables import create_empty_table
from ledgerlog.workspace import materialize_scratch_table

logger = logging.getLogger(__name__)

# Sort keys for each audit report. A leading minus sign means descending order.
REPORT_ORDER = {
    "balance_sync_report": ("user_id",),
    "errors_over_time": ("month",),
    "top_error_reasons": ("-error_count", "action"),
    "loss_by_currency": ("currency",),
}

_STACKED_SCHEMA = f"""
    report string, group_key string, total_transactions bigint, currency string,
    total_error_transactions bigint, total_debit_loss {MONEY_TOTAL},
    total_credit_loss {MONEY_TOTAL}, first_error_time timestamp_ntz, error_count bigint
"""


def run_audit(
    spark: SparkSession,
    logs_dir: str,
    output_dir: str,
    *,
    signed_numbers: bool = False,
    same_user: bool = False,
    reading: log_files.ReadOptions = log_files.GZIP_ONLY,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Audit a log directory and return the written reports, keyed by name.

    The reports are ``balance_sync_report``, ``errors_over_time``, ``top_error_reasons`` and
    ``loss_by_currency``. Each overwrites its own subdirectory of ``output_dir``, and skipped files
    are listed alongside them in ``unreadable_files``. If the logs have no records, no reports are
    written and ``run_summary``, which is written last, marks any from a previous run as stale.

    Args:
        signed_numbers: Parse negative and fractional numbers, so overdrawn users are included.
        same_user: Attribute an error that identifies a user only to that user's transactions.
        reading: Options controlling which files are read and how.
        file_format: ``parquet`` or ``csv``.

    Raises:
        FileNotFoundError: If the log directory does not exist.
    """
    findings = read_findings(spark, logs_dir, reading, signed_numbers)
    transactions = select_transactions(findings)
    errors = select_errors(findings)
    write = partial(write_report, output_dir=output_dir, file_format=file_format)
    written = {}

    def publish(name: str, report: DataFrame) -> None:
        written[name] = write(sort_report(name, report), name=name)

    def publish_loss_reports() -> None:
        sync_errors = extraction.sync_errors(errors, signed=signed_numbers)
        publish(
            "balance_sync_report",
            balance_sync.balance_sync_report(transactions, sync_errors),
        )
        publish(
            "loss_by_currency",
            balance_sync.loss_by_currency(written["balance_sync_report"]),
        )

    tasks = [partial(list_unreadable, findings, output_dir, file_format)]
    has_records = not findings.filter(isnotnull("record_no")).isEmpty()
    if has_records:
        error_reasons = top_error_reasons(errors, transactions, same_user=same_user)
        tasks += [
            publish_loss_reports,
            partial(publish, "top_error_reasons", error_reasons),
            partial(publish, "errors_over_time", errors_over_time(errors)),
        ]
    else:
        logger.warning("No log records in %s; no reports were written", logs_dir)
    run_concurrently(spark, *tasks)
    write(
        _build_run_summary(spark, logs_dir, output_dir, has_records), name="run_summary"
    )
    return {name: written[name] for name in REPORT_ORDER if has_records}


def read_findings(
    spark: SparkSession,
    logs_dir: str,
    reading: log_files.ReadOptions,
    signed: bool,
    fields: Sequence[str] = AUDITED_FIELDS,
) -> DataFrame:
    """Extract findings in a single scan, also keeping one marker row per file read or skipped."""
    scanned = log_files.scan(log_files.list_files(spark, logs_dir), reading)
    is_file_marker = isnotnull("fault") | (col("record_no") == 1)
    metadata_columns = ("source_file", "record_no", "fault", "detail")
    findings = extract_findings(
        scanned, *metadata_columns, signed=signed, fields=fields, also=is_file_marker
    )
    return materialize_scratch_table(findings, "findings")


def list_unreadable(found: DataFrame, output_dir: str, file_format: str) -> None:
    """Write ``unreadable_files`` from the ``read_findings`` output and warn if it is not empty."""
    unreadable_files = log_files.unreadable_files(found)
    report = write_report(
        unreadable_files, output_dir, "unreadable_files", file_format=file_format
    )
    if skipped_count := report.count():
        logger.warning(
            "Skipped %d files; see %s/unreadable_files", skipped_count, output_dir
        )


def _build_run_summary(
    spark: SparkSession, logs_dir: str, output_dir: str, has_records: bool
) -> DataFrame:
    """Return each report's state: written by this run, stale from a previous run, or absent."""

    def get_state(name: str) -> str:
        if has_records:
            return "written"
        return "stale" if exists(spark, f"{output_dir}/{name}") else "absent"

    report_states = create_map(
        *(lit(item) for name in REPORT_ORDER for item in (name, get_state(name)))
    )
    return spark.range(1, numPartitions=1).select(
        explode(report_states).alias("report", "state"),
        lit(logs_dir).alias("logs_dir"),
        current_timestamp().alias("run_time"),
    )


def sort_report(name: str, report: DataFrame) -> DataFrame:
    """Sort an audit report by its keys in ``REPORT_ORDER``."""
    return report.orderBy(*map(expr, REPORT_ORDER[name]))


def stack_reports(spark: SparkSession, reports: dict[str, DataFrame]) -> DataFrame:
    """Union the audit reports, with the report name in ``report`` and its key in ``group_key``."""
    labelled_reports = (
        report.select(
            lit(name).alias("report"),
            col(report.columns[0]).alias("group_key"),
            *report.drop("user_id", "month", "action").columns,
        )
        for name, report in reports.items()
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name, labelled_reports, create_empty_table(spark, _STACKED_SCHEMA)
    )
