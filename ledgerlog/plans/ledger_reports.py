"""Build all payment history reports in a single run.

Deduplicating transactions into a ledger and flagging failures is the expensive step of every
report. The result is materialized once, and each report reads only the columns it needs.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from ledgerlog.operators import (
    case_files,
    extraction,
    failures,
    incidents,
    ledger,
    losses,
    overdrafts,
    subscribers,
    wallets,
)
from ledgerlog.session import run_concurrently
from ledgerlog.sinks.case_files import CaseFiles
from ledgerlog.sinks.reports import write_report
from ledgerlog.workspace import materialize_scratch_table

CASE_FILES = "export_user_case_files"


def run_ledger_reports(
    transactions: DataFrame,
    errors: DataFrame,
    output_dir: str,
    file_format: str = "parquet",
    only: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Write the overdraft, failure and subscriber reports, and return them keyed by name.

    This includes the case files, which are always Parquet. ``only`` selects a subset by name.
    """
    sync_errors = materialize_scratch_table(
        extraction.sync_errors(errors, signed=True), "sync-errors"
    )
    history = materialize_scratch_table(
        failures.flag_failures(ledger.first_deliveries(transactions), sync_errors),
        "history",
    )
    failed_transactions = failures.failed_transactions(
        history.filter("failed"), sync_errors
    )
    report_builders = {
        "failed_transactions": lambda: failed_transactions,
        "user_failure_timeline": partial(
            failures.failure_timeline, failed_transactions
        ),
        "sync_error_coverage": partial(failures.sync_error_coverage, history),
        "balance_chain_breaks": partial(ledger.chain_breaks, history),
        "balance_gap_changes": partial(wallets.gap_changes, history),
        "gap_repair_times": lambda: wallets.repair_times(wallets.gap_spells(history)),
        "reconcile_wallet_balances": partial(wallets.replay_balances, history),
        "open_balance_gaps": partial(ledger.open_gaps, history),
        "double_charged_orders": partial(ledger.double_charges, history),
        "overdraft_events": partial(overdrafts.events, history),
        "overdraft_onset": partial(overdrafts.onsets, history),
        "overdraft_episodes": partial(overdrafts.episodes, history),
        "daily_overdraft_exposure": partial(overdrafts.daily_exposure, history),
        "failure_incidents": partial(incidents.failure_incidents, history),
        "systemic_or_user_failures": partial(
            incidents.systemic_or_user_failures, history
        ),
        "failure_cause_patterns": partial(incidents.cause_patterns, history),
        "loss_cube": partial(losses.loss_cube, history),
        "subscriber_monthly_statements": partial(
            subscribers.monthly_statements, history
        ),
        "subscriber_state_transitions": partial(subscribers.state_transitions, history),
        "failure_cohorts": partial(subscribers.failure_cohorts, history),
        "monthly_executive_summary": partial(
            subscribers.executive_summary, history, errors
        ),
    }

    def publish(name: str) -> DataFrame:
        if name == CASE_FILES:
            sink = CaseFiles(history.sparkSession, output_dir)
            sink.write(case_files.build_case_file_entries(history, sync_errors))
            return sink.read()
        return write_report(
            report_builders[name](), output_dir, name, file_format=file_format
        )

    names = only or [*report_builders, CASE_FILES]
    written = run_concurrently(
        history.sparkSession, *(partial(publish, name) for name in names)
    )
    return dict(zip(names, written))
