"""Queries that measure the financial losses caused by sync failures."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlog.operators import balance_sync, losses
from ledgerlog.plans.audit import sort_report
from ledgerlog.queries.inputs import Inputs

MARKET_CURRENCIES = ("AED", "EGP", "JOD", "OMR", "TND")


def balance_sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transactions, sync failures, losses and first error time per affected user."""
    return sort_report("balance_sync_report", Inputs(spark, data_dir).report)


def loss_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the per-user report's debit and credit losses by currency."""
    totals_df = balance_sync.loss_by_currency(Inputs(spark, data_dir).report)
    return sort_report("loss_by_currency", totals_df)


def top_loss_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by loss in each currency, with their share of its total."""
    return balance_sync.top_loss_users(Inputs(spark, data_dir).report)


def loss_report_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported losses with totals that add overdrawn users and deduplicate failures."""
    inputs = Inputs(spark, data_dir)
    return losses.loss_bridge(inputs.transactions, inputs.errors)


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly failures and losses to include logs that arrived after month-end close."""
    inputs = Inputs(spark, data_dir)
    return losses.month_close_restatement(inputs.transactions, inputs.errors)


def loss_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly losses into one column per market currency."""
    return losses.loss_pivot(Inputs(spark, data_dir).history, MARKET_CURRENCIES)


def loss_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of failures, users and losses by month, source and action."""
    return losses.loss_cube(Inputs(spark, data_dir).history)
