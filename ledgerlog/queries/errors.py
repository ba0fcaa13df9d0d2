"""Queries for error trends and root cause analysis."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlog.operators import error_reasons, error_trends, incidents
from ledgerlog.plans.audit import sort_report
from ledgerlog.queries.inputs import Inputs


def errors_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per calendar month."""
    counts_df = error_trends.errors_over_time(Inputs(spark, data_dir).errors)
    return sort_report("errors_over_time", counts_df)


def monthly_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months whose error count is far above the baseline of earlier months."""
    return error_trends.monthly_spikes(Inputs(spark, data_dir).errors)


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors by message signature, with each signature's count and first occurrence."""
    return error_trends.group_by_signature(Inputs(spark, data_dir).errors)


def top_error_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transaction actions by the number of errors logged in the same request."""
    inputs = Inputs(spark, data_dir)
    reasons_df = error_reasons.top_error_reasons(inputs.errors, inputs.transactions)
    return sort_report("top_error_reasons", reasons_df)


def top_error_reasons_same_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank error reasons, excluding other users' transactions in a batched request."""
    inputs = Inputs(spark, data_dir)
    reasons_df = error_reasons.top_error_reasons(
        inputs.errors, inputs.transactions, same_user=True
    )
    return sort_report("top_error_reasons", reasons_df)


def errors_by_type_and_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by transaction type and action, including subtotals and unmatched errors."""
    inputs = Inputs(spark, data_dir)
    return error_reasons.errors_by_type_and_reason(inputs.errors, inputs.transactions)


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days with an unusually high sync failure rate."""
    return incidents.failure_incidents(Inputs(spark, data_dir).history)


def systemic_or_user_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each affected user's failures as systemic, user-specific or mixed."""
    return incidents.systemic_or_user_failures(Inputs(spark, data_dir).history)


def failure_cause_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction attribute combinations with a failure rate well above the overall rate."""
    return incidents.cause_patterns(Inputs(spark, data_dir).history)
