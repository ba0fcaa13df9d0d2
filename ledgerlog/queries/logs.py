"""Queries that parse log files and log text into records, transactions and errors."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlog.functions.log_format import KEYWORD_HEADER
from ledgerlog.operators import extraction, line_assembly, records
from ledgerlog.plans import ingest
from ledgerlog.queries.inputs import Inputs
from ledgerlog.sinks.reports import write_report
from ledgerlog.sources import log_files
from ledgerlog.workspace import checkpoint, new_scratch_dir, materialize_scratch_table


def log_file_status(
    spark: SparkSession, data_dir: str, *, output_dir: str = ""
) -> DataFrame:
    """Return the status of each exported file and write a report of the unreadable ones."""
    output_dir = output_dir or new_scratch_dir(spark, "file-status")
    scanned_df = log_files.scan(Inputs(spark, data_dir).archived_files)
    status_df = checkpoint(log_files.get_file_status(scanned_df))
    unreadable_df = status_df.filter("status IN ('bad_gzip', 'bad_text')")
    write_report(unreadable_df, output_dir, "unreadable_files")
    return status_df


def salvage_damaged_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover intact records from corrupt files that normal ingestion skips entirely."""
    return log_files.salvage_records(Inputs(spark, data_dir).archived_files)


def dedupe_overlapping_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived records across overlapping exports of the same log."""
    return ingest.read_deduplicated_records(Inputs(spark, data_dir).archived_files)


def split_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split log text into records, keeping each payload or stack trace with its header line."""
    log_files_df = Inputs(spark, data_dir).table("log_files")
    return records.split_records(log_files_df).withColumn(
        "line_count", records.line_count()
    )


def parse_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log text into records with typed header fields and a message."""
    return records.parse_records(Inputs(spark, data_dir).table("log_files"))


def parse_custom_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log text parsed with a header pattern that takes only keywords as categories."""
    return records.parse_records(
        Inputs(spark, data_dir).table("log_files"), KEYWORD_HEADER
    )


def assemble_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble records from log lines that were shipped individually and out of order."""
    return line_assembly.assemble_records(Inputs(spark, data_dir).table("log_lines"))


def combine_and_sort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union newly parsed and stored records and number them in time order."""
    inputs = Inputs(spark, data_dir)
    # Sorting scans its input twice (first to sample it); materializing is cheaper than reparsing.
    parsed_df = materialize_scratch_table(
        records.parse_records(inputs.table("log_files")), "parsed"
    )
    return records.union_in_time_order(log_files=parsed_df, log_records=inputs.records)


def extract_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transactions with the default patterns, which match no signs or balance decimals."""
    return extraction.transactions(Inputs(spark, data_dir).records)


def extract_transactions_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transactions, preserving signs and decimals in amounts and balances."""
    return extraction.transactions(Inputs(spark, data_dir).records, signed=True)


def extract_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract error records, identified by log level or message text."""
    return extraction.errors(Inputs(spark, data_dir).records)


def extract_sync_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sync errors with the default patterns, which do not match negative balances."""
    return extraction.sync_errors(Inputs(spark, data_dir).errors)


def extract_sync_errors_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all sync errors, preserving signs and decimals in balances."""
    return Inputs(spark, data_dir).signed_sync_errors
