"""Every query whose result SQL can state gives what DuckDB gives."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from ledgerlog.plans.ledger_reports import CASE_FILES, run_ledger_reports
from ledgerlog.queries import (
    errors,
    errors_sql,
    evidence,
    evidence_sql,
    inputs_sql,
    ledger,
    ledger_sql,
    logs,
    logs_sql,
    losses,
    losses_sql,
    overdrafts,
    overdrafts_sql,
    service,
    service_sql,
    stores,
    stores_sql,
    subscribers,
    subscribers_sql,
)
from ledgerlog.queries.inputs import Inputs
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    collect_sql_rows,
)

SQL_BY_QUERY = {
    logs.split_log_records: logs_sql.SPLIT_RECORDS,
    logs.parse_log_records: logs_sql.PARSED_RECORDS,
    logs.parse_custom_header: logs_sql.KEYWORD_HEADER_RECORDS,
    logs.assemble_log_lines: logs_sql.ASSEMBLED_RECORDS,
    logs.combine_and_sort_records: logs_sql.RECORDS_IN_TIME_ORDER,
    logs.extract_transactions: logs_sql.TRANSACTIONS,
    logs.extract_transactions_signed: logs_sql.SIGNED_TRANSACTIONS,
    logs.extract_errors: logs_sql.ERRORS,
    logs.extract_sync_errors: inputs_sql.SYNC_ERRORS,
    logs.extract_sync_errors_signed: inputs_sql.SIGNED_SYNC_ERRORS,
    ledger.transaction_ledger: inputs_sql.LEDGER,
    ledger.failed_transactions: ledger_sql.FAILED_TRANSACTIONS,
    ledger.unmatched_sync_errors: ledger_sql.UNMATCHED_SYNC_ERRORS,
    ledger.user_failure_timeline: ledger_sql.FAILURE_TIMELINE,
    ledger.balance_chain_breaks: ledger_sql.CHAIN_BREAKS,
    ledger.open_balance_gaps: ledger_sql.OPEN_GAPS,
    ledger.double_charged_orders: ledger_sql.DOUBLE_CHARGES,
    ledger.redelivery_groups: ledger_sql.REDELIVERY_GROUPS,
    ledger.balance_lineage: ledger_sql.BALANCE_LINEAGE,
    ledger.balance_gap_changes: ledger_sql.GAP_CHANGES,
    ledger.balance_gap_spells: ledger_sql.GAP_EPISODES,
    ledger.gap_repair_times: ledger_sql.GAP_REPAIR_TIMES,
    ledger.reconcile_wallet_balances: ledger_sql.REPLAYED_BALANCES,
    ledger.sync_error_coverage: ledger_sql.SYNC_ERROR_COVERAGE,
    ledger.conflicting_redeliveries: ledger_sql.CONFLICTING_REDELIVERIES,
    ledger.failure_sessions: ledger_sql.FAILURE_SESSIONS,
    losses.balance_sync_report: losses_sql.BALANCE_SYNC_REPORT,
    losses.loss_by_currency: losses_sql.LOSS_BY_CURRENCY,
    losses.top_loss_users: losses_sql.TOP_LOSS_USERS,
    losses.loss_report_bridge: losses_sql.LOSS_BRIDGE,
    losses.month_close_restatement: losses_sql.MONTH_CLOSE_RESTATEMENT,
    losses.loss_pivot: losses_sql.LOSS_PIVOT,
    losses.loss_cube: losses_sql.LOSS_CUBE,
    overdrafts.overdraft_events: overdrafts_sql.OVERDRAFT_EVENTS,
    overdrafts.overdraft_onset: overdrafts_sql.OVERDRAFT_ONSETS,
    overdrafts.overdraft_episodes: overdrafts_sql.OVERDRAFT_EPISODES,
    overdrafts.gap_overdraft_overlaps: overdrafts_sql.GAP_OVERDRAFT_OVERLAPS,
    overdrafts.overdraft_preceding_sync_error: overdrafts_sql.PRECEDING_SYNC_ERRORS,
    overdrafts.daily_overdraft_exposure: overdrafts_sql.DAILY_EXPOSURE,
    overdrafts.overdraft_rule_hits: overdrafts_sql.RULE_HITS,
    subscribers.subscriber_monthly_statements: subscribers_sql.MONTHLY_STATEMENTS,
    subscribers.subscriber_state_transitions: subscribers_sql.STATE_TRANSITIONS,
    subscribers.failure_cohorts: subscribers_sql.FAILURE_COHORTS,
    subscribers.monthly_executive_summary: subscribers_sql.EXECUTIVE_SUMMARY,
    errors.errors_over_time: errors_sql.ERRORS_OVER_TIME,
    errors.monthly_error_spikes: errors_sql.MONTHLY_SPIKES,
    errors.error_signatures: errors_sql.ERROR_SIGNATURES,
    errors.top_error_reasons: errors_sql.ERROR_REASONS,
    errors.top_error_reasons_same_user: errors_sql.SAME_USER_ERROR_REASONS,
    errors.errors_by_type_and_reason: errors_sql.ERRORS_BY_TYPE_AND_REASON,
    errors.failure_incidents: errors_sql.FAILURE_INCIDENTS,
    errors.systemic_or_user_failures: errors_sql.SYSTEMIC_OR_USER_FAILURES,
    errors.failure_cause_patterns: errors_sql.CAUSE_PATTERNS,
    service.request_summaries: service_sql.REQUEST_SUMMARIES,
    service.queue_item_outcomes: service_sql.QUEUE_ITEM_OUTCOMES,
    service.fill_missing_request_ids: service_sql.FILLED_REQUEST_IDS,
    service.error_context: service_sql.ERROR_CONTEXT,
    service.error_rate_by_version: service_sql.ERROR_RATE_BY_VERSION,
    service.daily_runtime_profile: service_sql.RUNTIME_PROFILE,
    service.daily_metric_totals: service_sql.METRIC_TOTALS,
    service.metric_document_coverage: service_sql.METRIC_COVERAGE,
    service.payload_key_drift: service_sql.PAYLOAD_KEY_DRIFT,
    stores.export_balance_sync_report: stores_sql.EXPORTED_REPORT,
    stores.export_user_case_files: stores_sql.CASE_LINES,
    stores.validate_transactions: stores_sql.QUARANTINED_TRANSACTIONS,
    stores.store_parsed_logs: stores_sql.DAILY_VOLUMES,
    stores.refresh_balance_sync_report: stores_sql.RUNNING_REPORT,
    evidence.fetch_request_evidence: evidence_sql.REQUEST_EVIDENCE,
    evidence.search_log_messages: evidence_sql.MESSAGE_MATCHES,
    evidence.compare_ledger_loads: evidence_sql.LOAD_DIFFERENCES,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, any_dir, empty_dir):
    """The selected queries' comparisons, run side by side since small jobs mostly wait."""

    def compare(query):
        result = query(spark, any_dir)
        compared = assert_matches_sql(result, SQL_BY_QUERY[query], any_dir)
        assert (compared == 0) == (any_dir == empty_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
        )

    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    selected = dict.fromkeys(item.callspec.params["query"] for item in tests)
    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(compare, query) for query in selected}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(comparisons, query):
    comparisons[query].result()


def test_reports_written_together_equal_the_single_queries(spark, odd_dir, tmp_path):
    def as_written(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    inputs = Inputs(spark, odd_dir)
    statements = {query.__name__: sql for query, sql in SQL_BY_QUERY.items()}
    written = run_ledger_reports(
        inputs.transactions, inputs.errors, str(tmp_path), "csv"
    )
    for name, report in written.items():
        expected = collect_sql_rows(statements[name], odd_dir)
        if name != CASE_FILES:
            expected = [tuple(map(as_written, row)) for row in expected]
        assert_same_rows(collect_rows(report), expected)


def test_metric_totals_count_the_documents_that_they_leave_out(
    spark, odd_dir, tmp_path
):
    service.daily_metric_totals(spark, odd_dir, output_dir=str(tmp_path))
    coverage = spark.read.parquet(str(tmp_path / "coverage"))
    assert assert_matches_sql(coverage, service_sql.METRIC_COVERAGE, odd_dir) > 0


def test_rule_hits_list_the_invalid_rules(spark, odd_dir, tmp_path):
    overdrafts.overdraft_rule_hits(spark, odd_dir, output_dir=str(tmp_path))
    listed = collect_rows(spark.read.parquet(str(tmp_path / "invalid_rules")), "faults")
    faults = [
        "bad_enabled",
        "bad_below",
        "bad_currency",
        "bad_field",
        *["not_a_json_object"] * 4,
    ]
    assert_same_rows(listed, zip(faults))
