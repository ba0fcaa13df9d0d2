"""Monthly subscriber queries."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlog.operators import subscribers
from ledgerlog.queries.inputs import Inputs


def subscriber_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's monthly balances, turnover, failures and overdrafts."""
    return subscribers.monthly_statements(Inputs(spark, data_dir).history)


def subscriber_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly subscriber transitions between healthy, failing, overdrawn and inactive."""
    return subscribers.state_transitions(Inputs(spark, data_dir).history)


def failure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly user counts for cohorts defined by the month of the first sync failure."""
    return subscribers.failure_cohorts(Inputs(spark, data_dir).history)


def monthly_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly stakeholder metrics: volume, errors, failure rate and affected users."""
    inputs = Inputs(spark, data_dir)
    return subscribers.executive_summary(inputs.history, inputs.errors)
