"""Queries for the deduplicated payment ledger and its inconsistencies."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerlog.operators import failures, ledger, lineage, matching, sessions, wallets
from ledgerlog.queries.inputs import Inputs


def transaction_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated log entries and redeliveries to one row per transaction."""
    return ledger.ledger_with_counts(Inputs(spark, data_dir).transactions)


def failed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that match a sync error, with the reported balance gap."""
    inputs = Inputs(spark, data_dir)
    return failures.failed_transactions(inputs.ledger, inputs.signed_sync_errors)


def unmatched_sync_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sync errors with no matching transaction, which the loss reports therefore omit."""
    inputs = Inputs(spark, data_dir)
    return failures.unmatched_sync_errors(
        inputs.transactions, inputs.signed_sync_errors
    )


def user_failure_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's failures in order, with the time between them and cumulative losses."""
    return failures.failure_timeline(failed_transactions(spark, data_dir))


def balance_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose opening balance differs from the user's previous closing balance."""
    return ledger.chain_breaks(Inputs(spark, data_dir).ledger)


def open_balance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users whose two balances still need reconciling, with each gap's size and start time."""
    return ledger.open_gaps(Inputs(spark, data_dir).ledger)


def double_charged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders debited more than once under different transaction IDs."""
    return ledger.double_charges(Inputs(spark, data_dir).ledger)


def match_refunds_to_debits(
    spark: SparkSession, data_dir: str, *, period: timedelta = matching.REFUND_PERIOD
) -> DataFrame:
    """Match each refund to the single debit it reverses and flag whether that debit had failed."""
    inputs = Inputs(spark, data_dir)
    return matching.refunded_debits(inputs.ledger, inputs.signed_sync_errors, period)


def redelivery_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group requests linked by redelivered transactions to show how far retries propagate."""
    return lineage.redelivery_groups(Inputs(spark, data_dir).transactions)


def balance_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each balance back to its origin, including any upstream sync failures."""
    return lineage.balance_lineage(Inputs(spark, data_dir).history)


def balance_gap_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that opened, widened, narrowed, reversed or closed a wallet's gap."""
    return wallets.gap_changes(Inputs(spark, data_dir).ledger)


def balance_gap_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each balance mismatch interval with the transactions that opened and closed it."""
    return wallets.gap_spells(Inputs(spark, data_dir).ledger)


def gap_repair_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize balance gap resolution times and open gap counts per month and currency."""
    return wallets.repair_times(balance_gap_spells(spark, data_dir))


def reconcile_wallet_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each wallet's balance from its payments and report the overdrafts this reveals."""
    return wallets.replay_balances(Inputs(spark, data_dir).ledger)


def sync_error_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count balance mismatches per month, with and without a logged sync error."""
    return failures.sync_error_coverage(Inputs(spark, data_dir).history)


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions redelivered with different values, which may have been applied twice."""
    return ledger.conflicting_redeliveries(Inputs(spark, data_dir).transactions)


def failure_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's sync errors with a maximum gap of two days, including late data."""
    return sessions.merge_sessions(
        sessions.as_sessions(Inputs(spark, data_dir).signed_sync_errors)
    )
