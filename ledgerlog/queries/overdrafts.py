"""Queries for overdraft events, episodes, exposure and related sync errors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlog.operators import overdraft_rules, overdrafts, wallets
from ledgerlog.queries.inputs import Inputs
from ledgerlog.session import run_concurrently
from ledgerlog.sinks.reports import write_report
from ledgerlog.workspace import checkpoint, new_scratch_dir


def overdraft_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction that left a user overdrawn."""
    return overdrafts.events(Inputs(spark, data_dir).ledger)


def overdraft_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first overdraft and whether repeated sync failures preceded it."""
    return overdrafts.onsets(Inputs(spark, data_dir).history)


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's overdraft episodes with start time, peak amount and recovery time."""
    return overdrafts.episodes(Inputs(spark, data_dir).ledger)


def gap_overdraft_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps of balance gaps and overdrafts, with their duration and which began first."""
    columns = (
        "id",
        "user_id",
        "currency",
        "timestamp",
        "payment_balance",
        "new_balance",
    )
    balances_df = checkpoint(Inputs(spark, data_dir).ledger.select(*columns))
    gap_episodes_df, overdraft_episodes_df = run_concurrently(
        spark,
        partial(wallets.gap_spells, balances_df),
        partial(overdrafts.episodes, balances_df),
    )
    return overdrafts.overdraft_gap_overlaps(gap_episodes_df, overdraft_episodes_df)


def overdraft_preceding_sync_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each overdraft to the user's latest preceding sync error (an as-of join)."""
    inputs = Inputs(spark, data_dir)
    return overdrafts.preceding_sync_errors(inputs.ledger, inputs.signed_sync_errors)


def daily_overdraft_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total outstanding overdraft amount at the end of each day, per currency."""
    return overdrafts.daily_exposure(Inputs(spark, data_dir).ledger)


def overdraft_rule_hits(
    spark: SparkSession, data_dir: str, *, output_dir: str = ""
) -> DataFrame:
    """Return transactions that match the configured rules and write invalid rules to a report."""
    output_dir = output_dir or new_scratch_dir(spark, "rules")
    inputs = Inputs(spark, data_dir)
    rules_df = inputs.table("overdraft_rules")
    write_report(overdraft_rules.invalid_rules(rules_df), output_dir, "invalid_rules")
    return overdraft_rules.rule_hits(
        inputs.ledger, overdraft_rules.active_rules(rules_df)
    )
