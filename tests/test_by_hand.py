"""Tests on small synthetic datasets with hand-computed expected results."""

from decimal import Decimal

from pyspark.sql.functions import col

from ledgerlog.models.templates import TRUNCATION_MARKER, learn_templates
from ledgerlog.operators import (
    extraction,
    failures,
    incidents,
    ledger,
    losses,
    overdraft_rules,
    overdrafts,
    sessions,
    telemetry,
    wallets,
)
from ledgerlog.operators.records import parse_records
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import utc_time, format_log_record, sync_message, table

DAY_MS = 86_400_000


def history(spark, columns: str, *rows: tuple):
    """Build transactions that default to one user, IDs t1, t2, ... and consecutive January days."""
    defaults = (
        {
            "id": f"t{n}",
            "request_id": f"r{n}",
            "timestamp": f"01-{n:02}",
            "user_id": "u1",
        }
        for n in range(1, 32)
    )
    merged_rows = (
        default | dict(zip(columns.split(), row))
        for default, row in zip(defaults, rows)
    )
    return table(spark, "payment_transactions", *merged_rows)


def errors(spark, *rows: tuple):
    error_rows = (
        {"request_id": request_id, "message": sync_message(*args)}
        for request_id, *args in rows
    )
    return table(spark, "error_records", *error_rows)


def records(spark, *lines: str):
    return parse_records(
        table(spark, "log_files", {"source_file": "f", "text": "".join(lines)})
    )


def test_redelivery_conflicts_include_changed_balances_and_nulled_values(spark):
    deliveries_df = history(
        spark,
        "id currency amount old_balance",
        *[("same", None, 5, 10)] * 2,
        ("moved", "AED", 5, 10),
        ("moved", "AED", 5, 99),
        ("lost", "AED", 5, 10),
        ("lost", None, None, 10),
    )
    assert_same_rows(
        collect_rows(ledger.conflicting_redeliveries(deliveries_df), "id", "conflicts"),
        [("moved", "old_balance"), ("lost", "currency,amount")],
    )


def test_ledger_keeps_first_delivery_and_counts_duplicates(spark):
    rows = [("a", "r9", 1), ("a", "r1", 2), ("a", "r1", 3), ("a", None, 4)]
    deliveries_df = history(spark, "id request_id amount", *rows)
    actual = collect_rows(
        ledger.ledger_with_counts(deliveries_df), "amount", "copies", "requests"
    )
    assert actual == [(1, 4, 2)]


def test_gaps_are_tracked_per_currency_and_across_sign_changes(spark):
    gaps = [
        ("AED", 5),
        ("AED", -5),
        ("EGP", 0),
        ("AED", -8),
        ("AED", -1),
        ("AED", 0),
        ("AED", 2),
    ]
    df = history(
        spark, "currency payment_balance new_balance", *((*gap, 0) for gap in gaps)
    )
    assert sorted(collect_rows(wallets.gap_changes(df), "id", "kind", "change")) == [
        ("t1", "opened", 5),
        ("t2", "reversed", -10),
        ("t4", "widened", -3),
        ("t5", "narrowed", 7),
        ("t6", "closed", 1),
        ("t7", "opened", 2),
    ]
    intervals = collect_rows(
        wallets.gap_spells(df), "opened_by", "repaired_by", "repair_ms"
    )
    assert_same_rows(intervals, [("t1", "t6", 5 * DAY_MS), ("t7", None, None)])


def test_repair_times_are_exact_and_exclude_open_gaps(spark):
    gaps = [1, 0, 1, 1, 0, 1, 1, 1, 1, 1, 1, 0, 1]
    df = history(spark, "payment_balance new_balance", *((gap, 0) for gap in gaps))
    assert collect_rows(wallets.repair_times(wallets.gap_spells(df))) == [
        ("2024-01", "0", 4, 3, 1, 2 * DAY_MS, 6 * DAY_MS, 3 * DAY_MS, 6 * DAY_MS)
    ]


def test_balance_replay_detects_overdraft_hidden_by_stale_read(spark):
    df = history(
        spark,
        "type amount vat old_balance new_balance payment_balance",
        ("DEBIT", 100, None, None, None, None),
        ("DEBIT", 9, 1, 10, 2, 2),
        ("DEBIT", 7, None, 10, 3, 3),
        ("debit", 50, None, 3, 4, None),
    )
    replayed = collect_rows(wallets.replay_balances(df))
    assert replayed == [("u1", "0", 10, 3, -4, 8, None, 2, utc_time("01-03"))]
    assert collect_rows(ledger.chain_breaks(df), "id", "jump", "kind") == [
        ("t3", 8, "stale_read")
    ]


def test_overdraft_events_episodes_onsets_and_daily_exposure(spark):
    balances = [(5, 5), (-2, 1), (-1, -3), (None, None), (0, 0), (4, -6)]
    df = history(spark, "payment_balance new_balance", *balances)
    assert sorted(collect_rows(overdrafts.events(df), "id", "side", "depth")) == [
        ("t2", "payment", 2),
        ("t3", "both", 3),
        ("t6", "subscription", 6),
    ]
    assert sorted(collect_rows(overdrafts.episodes(df))) == [
        ("u1", 1, utc_time("01-02"), utc_time("01-03"), 2, 3, utc_time("01-05")),
        ("u1", 2, utc_time("01-06"), utc_time("01-06"), 1, 6, None),
    ]
    onsets_df = overdrafts.onsets(
        df.withColumn("failed", col("id").isin("t1", "t2", "t5"))
    )
    assert collect_rows(onsets_df) == [
        ("u1", "t2", utc_time("01-02"), 3, 2, 1, utc_time("01-01"), True)
    ]
    exposure = collect_rows(overdrafts.daily_exposure(df), "day", "exposure")
    assert sorted((day.day, amount) for day, amount in exposure) == [
        (2, 2),
        (3, 3),
        (6, 6),
    ]


def test_unmatched_errors_get_a_reason_and_losses_are_reconciled(spark):
    debits_df = history(
        spark, "currency type amount", ("AED", "DEBIT", 10), ("EGP", "DEBIT", 3)
    )
    errors_df = errors(
        spark,
        *[("r1", "u1")] * 2,
        ("r2", "u1", 1, -1),
        ("r1", "u2"),
        ("r7", "u1"),
        (None, "u1"),
    )
    unmatched_df = failures.unmatched_sync_errors(
        debits_df, extraction.sync_errors(errors_df, signed=True)
    )
    assert_same_rows(
        collect_rows(unmatched_df, "request_id", "reason"),
        [
            ("r1", "user_not_in_request"),
            ("r7", "unknown_request"),
            (None, "no_request_id"),
        ],
    )
    assert sorted(collect_rows(losses.loss_bridge(debits_df, errors_df))) == [
        ("AED", "DEBIT", 20, 23, 10, 10),
        ("EGP", "DEBIT", 0, 0, 3, -3),
    ]


def test_consecutive_high_failure_days_form_one_incident(spark):
    failed_rows = [
        ("01-10", "u1", "FEE"),
        ("01-10", "u2", "FEE"),
        ("01-11", "u2", "REFILL"),
    ]
    failed_rows += [("01-20", "u2", None), ("01-20", "u3", None)]
    df = history(
        spark, "timestamp user_id action", *failed_rows, *[("01-20", "u3", None)] * 15
    )
    df = df.withColumn("failed", col("id").isin("t1", "t2", "t3", "t4", "t5"))
    assert collect_rows(incidents.failure_incidents(df)) == [
        (utc_time("01-10").date(), utc_time("01-11").date(), 3, 3, 2, "FEE")
    ]
    verdicts = dict(
        collect_rows(incidents.systemic_or_user_failures(df), "user_id", "verdict")
    )
    assert verdicts == {"u1": "systemic", "u2": "mixed", "u3": "user_specific"}


def test_rule_matches_exactly_the_balances_below_its_threshold(spark):
    balances = [Decimal(text) for text in ("-0.001", "0", "0.001", "7")]
    thresholds = [
        "1e-30",
        "-1e-30",
        "0",
        "0.001",
        "7." + "0" * 29 + "1",
        "-0.000" + "9" * 30,
        "1e99",
    ]
    rules = (
        {
            "rule_id": rule_id,
            "rule_json": f'{{"field": "new_balance", "below": {threshold}}}',
        }
        for rule_id, threshold in enumerate(thresholds)
    )
    active_rules_df = overdraft_rules.active_rules(
        table(spark, "overdraft_rules", *rules)
    )
    hits_df = overdraft_rules.rule_hits(
        history(spark, "new_balance", *zip(balances)), active_rules_df
    )
    assert sorted(collect_rows(hits_df, "rule_id", "balance")) == [
        (rule_id, balance)
        for rule_id, threshold in enumerate(thresholds)
        for balance in balances
        if balance < Decimal(threshold)
    ]


def test_metric_document_allows_duplicate_nested_keys(spark):
    meta = '"meta":{"a":1,"a":2,"metrics":[{"name":"gap","u":1,"u":2},{"name":"text"}]}'
    fields = r'"x":{"k":1,"k":2},"gap":1.5,"text":"7","service":"a\"b"'
    line = f"2024-01-01T00:00:00Z {{{meta},{fields}}}\n"
    documents_df = telemetry.metric_documents(records(spark, line, line[:-3] + "\n"))
    totals = collect_rows(
        telemetry.metric_totals(documents_df), "service", "metric", "readings", "total"
    )
    assert totals == [('a"b', "gap", 1, 1.5)]
    assert collect_rows(telemetry.metric_coverage(documents_df).drop("day")) == [(2, 1)]


def test_new_template_is_flagged_despite_future_timestamp_outlier(spark):
    lines = [
        *(
            format_log_record(f"0{1 + n % 3}-01", "r1", "INFO", f"Item {n} done")
            for n in range(200)
        ),
        "2024-02-01T00:00:00Z APP\t2024-02-01T00:00:00Z\tr1\tINFO\tItem 7 done\n",
        '2024-01-01T00:00:00Z {"meta":{"at\n2024-01-01T00:00:00Z {"meta":{"at":1},"serv\n',
        format_log_record("02-28", "r1", "WARN", "Ledger is read-only"),
        format_log_record("12-24", "r1", "INFO", "Item 9 done"),
    ]
    assert_same_rows(
        collect_rows(
            learn_templates(records(spark, *lines)), "template", "records", "is_new"
        ),
        [
            ("Item <*> done", 202, False),
            (TRUNCATION_MARKER, 2, False),
            ("Ledger is read-only", 1, True),
        ],
    )


def test_coverage_distinguishes_unreported_mismatches_from_false_positives(spark):
    df = history(
        spark, "payment_balance new_balance", (1, 2), (1, 3), (4, 4), (None, 1), (0, 9)
    )
    flagged_df = df.withColumn("failed", col("id").isin("t1", "t3", "t4"))
    assert_same_rows(
        collect_rows(failures.sync_error_coverage(flagged_df)),
        [("2024-01", 3, 2, 1, 1 / 3)],
    )


def test_session_ends_after_more_than_two_days_of_inactivity(spark):
    balances = {"01-01": 1, "01-03": -1, "01-05 00:00:00.000001": 1, None: -1}
    rows = (
        {"time": time, "message": sync_message("u1", balance)}
        for time, balance in balances.items()
    )
    sync_errors_df = extraction.sync_errors(
        table(spark, "error_records", *rows), signed=True
    )
    second_session_start = utc_time("01-05 00:00:00.000001")
    assert sorted(
        collect_rows(sessions.merge_sessions(sessions.as_sessions(sync_errors_df)))
    ) == [
        ("u1", utc_time("01-01"), utc_time("01-03"), 2, True),
        ("u1", second_session_start, second_session_start, 1, False),
    ]


def test_truncated_metric_document_counts_as_invalid(spark):
    valid_json = '{"meta":{"metrics":[{"name":"a"}]},"a":1}'
    text = "".join(
        f"2024-01-01T00:00:00.000Z {line}\n\n"
        for line in (valid_json, valid_json[:-1], "END")
    )
    records_df = parse_records(
        table(spark, "log_files", {"source_file": "f", "text": text})
    )
    coverage_df = telemetry.metric_coverage(telemetry.metric_documents(records_df))
    assert collect_rows(coverage_df) == [(utc_time("01-01").date(), 2, 1)]
