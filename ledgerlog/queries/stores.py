"""Queries that write tables or reports and read their results back from the output.

The merge and refresh queries always start from a new, empty store. To persist state across runs,
use ``LatestDeliveries`` or ``RunningReport`` directly.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlog.functions.ranges import range_predicates
from ledgerlog.operators import case_files, extraction, records
from ledgerlog.plans import parsed_logs, quarantine
from ledgerlog.plans.latest_deliveries import LatestDeliveries
from ledgerlog.plans.running_report import RunningReport
from ledgerlog.queries.inputs import Inputs
from ledgerlog.sinks import reports
from ledgerlog.sinks.case_files import CaseFiles
from ledgerlog.sources import log_files, tables
from ledgerlog.workspace import checkpoint, new_scratch_dir

# Ingestion time cutoffs (loaded_at) between the running report's incremental loads.
LOAD_BOUNDARIES = (datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 5, 1, tzinfo=UTC))


def export_balance_sync_report(
    spark: SparkSession, data_dir: str, *, output_dir: str = ""
) -> DataFrame:
    """Export the per-user report to CSV and Parquet, overwrite the export and read it back."""
    output_dir = output_dir or new_scratch_dir(spark, "export")
    report_df = checkpoint(Inputs(spark, data_dir).report)
    reports.export_report(
        report_df, output_dir, "balance_sync_report", order_by=["user_id"]
    )
    return reports.export_report(
        report_df, output_dir, "balance_sync_report", order_by=["user_id"]
    )


def export_user_case_files(
    spark: SparkSession, data_dir: str, *, output_dir: str = ""
) -> DataFrame:
    """Write a case file for each affected user and read the entries back."""
    output_dir = output_dir or new_scratch_dir(spark, "cases")
    inputs = Inputs(spark, data_dir)
    sink = CaseFiles(spark, output_dir)
    sink.write(
        case_files.build_case_file_entries(inputs.history, inputs.signed_sync_errors)
    )
    return sink.read()


def validate_transactions(
    spark: SparkSession, data_dir: str, *, output_dir: str = ""
) -> DataFrame:
    """Quarantine invalid transactions and return them with all their rejection reasons."""
    output_dir = output_dir or new_scratch_dir(spark, "validation")
    transactions_df = tables.read_table(
        spark, data_dir, "payment_transactions", as_stored=True
    )
    invalid_df = quarantine.validate_and_quarantine(transactions_df, output_dir)
    return invalid_df.select("id", "request_id", "user_id", "timestamp", "reasons")


def store_parsed_logs(
    spark: SparkSession, data_dir: str, *, output_dir: str = ""
) -> DataFrame:
    """Parse log text into date-partitioned tables and return their daily volumes."""
    output_dir = output_dir or new_scratch_dir(spark, "parsed-logs")
    store = parsed_logs.ParsedLogs(spark, output_dir)
    store.replace(records.parse_records(Inputs(spark, data_dir).table("log_files")))
    return parsed_logs.daily_volumes(*map(spark.table, store.register()))


def merge_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert transactions from the archived logs and return the latest delivery per ID."""
    inputs = Inputs(spark, data_dir)
    archived_records_df = log_files.select_records(
        log_files.scan(inputs.archived_files)
    )
    table = LatestDeliveries(spark, new_scratch_dir(spark, "deliveries"))
    table.merge(inputs.transactions, batch_id=0)
    table.merge(
        checkpoint(extraction.transactions(archived_records_df, signed=True)),
        batch_id=1,
    )
    return table.read()


def refresh_balance_sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-user report in three loads, tracking which added and last changed each row."""
    inputs = Inputs(spark, data_dir)
    report = RunningReport(spark, new_scratch_dir(spark, "running-report"))
    for load_no, load_filter in enumerate(
        range_predicates(col("loaded_at"), LOAD_BOUNDARIES), start=1
    ):
        sync_errors_df = extraction.sync_errors(inputs.errors.filter(load_filter))
        report.apply(inputs.transactions.filter(load_filter), sync_errors_df, load_no)
    return report.read()
