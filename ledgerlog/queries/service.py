"""Service monitoring queries over log records: requests, versions, runtimes, metrics, payloads."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlog.operators import requests, telemetry
from ledgerlog.queries.inputs import Inputs
from ledgerlog.sinks.reports import write_report
from ledgerlog.workspace import checkpoint, new_scratch_dir


def request_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each request from its records, including whether its log is complete."""
    return requests.request_summaries(Inputs(spark, data_dir).records)


def queue_item_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split batched requests into queue items, each with its transaction and error count."""
    return requests.queue_item_outcomes(Inputs(spark, data_dir).records)


def fill_missing_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the active request's ID onto metric and crash records."""
    return requests.fill_missing_request_ids(Inputs(spark, data_dir).records)


def error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each error with the three records before it and the three after it."""
    return requests.error_context(Inputs(spark, data_dir).records)


def error_rate_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates by service version to find the release that introduced or fixed a bug."""
    return requests.error_rate_by_version(Inputs(spark, data_dir).records)


def daily_runtime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request durations, billed time, memory usage and cold starts by day."""
    return telemetry.runtime_profile(Inputs(spark, data_dir).records)


def daily_metric_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str = ""
) -> DataFrame:
    """Aggregate logged JSON metrics by day and write invalid document counts to a report."""
    output_dir = output_dir or new_scratch_dir(spark, "metrics")
    documents_df = checkpoint(
        telemetry.metric_documents(Inputs(spark, data_dir).records)
    )
    write_report(telemetry.metric_coverage(documents_df), output_dir, "coverage")
    return telemetry.metric_totals(documents_df)


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types by month to detect schema drift."""
    return telemetry.payload_key_drift(Inputs(spark, data_dir).records)


def metric_document_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count metric documents per day, and how many are malformed and cannot be aggregated."""
    return telemetry.metric_coverage(
        telemetry.metric_documents(Inputs(spark, data_dir).records)
    )
