"""Tests for extracting transactions, errors and JSON from synthetic log messages."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from ledgerlog.functions import strict_json
from ledgerlog.operators import extraction, overdraft_rules, validation
from tests.support.compare import collect_rows
from tests.support.rows import sync_message, table


def create_message_table(spark, *messages: str, name: str = "log_records"):
    return table(spark, name, *({"message": message} for message in messages))


@pytest.mark.parametrize(
    ("number", "balance", "amount", "signed"),
    [
        ("12.75", "12", "12.75", "12.75"),
        ("-5", None, None, "-5"),
        ("6.1235", "6", "6.124", "6.124"),
        ("-6.1235", None, None, "-6.124"),
        ("12.299999999999997", "12", "12.3", "12.3"),
        ("1.25e+3", "1", "1.25", "1250"),
        ("-3.5e-15", None, None, "0"),
        ("1e-999999999", "1", "1", "0"),
        ("0e99", "0", "0", "0"),
        ("1e999999999", "1", "1", None),
        ("1000000000000000", None, None, None),
        ("undefined", None, None, None),
    ],
)
def test_number_parsing(spark, number, balance, amount, signed):
    records_df = create_message_table(
        spark, f"id: 't1', amount: {number}, oldBalance: {number}"
    )
    balance, amount, signed = (
        text and Decimal(text) for text in (balance, amount, signed)
    )
    columns = ("old_balance", "amount")
    assert collect_rows(extraction.transactions(records_df), *columns) == [
        (balance, amount)
    ]
    assert collect_rows(extraction.transactions(records_df, signed=True), *columns) == [
        (signed, signed)
    ]


def test_key_patterns_are_unanchored_and_distinguish_empty_from_missing(spark):
    records_df = create_message_table(
        spark, "uuid: 'x'", "userId: 'y'", "id: '', action: ''", "id: 'a b' id: 'c'"
    )
    assert collect_rows(extraction.transactions(records_df), "id", "action") == [
        ("x", None),
        ("", ""),
        ("a b", None),
    ]


def test_errors_are_matched_by_keyword(spark):
    errors = ["gateway-error", "Error: x", "line one\n  ERROR", "\N{GREEN SALAD}error"]
    non_errors = [
        "0 errors",
        "TypeError",
        "error_code",
        "\N{MATHEMATICAL BOLD CAPITAL A}error",
    ]
    errors_df = extraction.errors(create_message_table(spark, *errors, *non_errors))
    assert [message for (message,) in collect_rows(errors_df, "message")] == errors


def test_errors_matched_by_level_do_not_fall_back_to_platform_request_id(spark):
    records_df = table(
        spark, "log_records", {"level": "eRRor", "req_id": "r1", "message": "x"}
    )
    assert collect_rows(extraction.errors(records_df)) == [(None, None, "x")]


def test_default_rules_miss_the_sync_errors_of_overdrawn_users(spark):
    reordered = "userId: 'u3', paymentBalance: 1, subscriptionBalance: 2"
    messages = (
        sync_message("u1", 8.625, 9),
        sync_message("u2", 1, -3),
        sync_message(""),
        reordered,
    )
    errors_df = create_message_table(spark, *messages, name="error_records")
    columns = ("user_id", "subscription_balance", "payment_balance")
    assert collect_rows(extraction.sync_errors(errors_df), *columns) == [("u1", 8, 9)]
    assert collect_rows(extraction.sync_errors(errors_df, signed=True), *columns) == [
        ("u1", Decimal("8.625"), 9),
        ("u2", 1, -3),
    ]


def test_only_well_formed_json_objects_are_parsed(spark):
    expected = {
        ' {"k": "a"}\n': "a",
        '{"k": "a", "k": "b"}': "b",
        '{"k": 1}': None,
        '{"k": "a"} x': None,
        '{"k": "a"}}': None,
        '{"k": "a"}, "more": 1': None,
        '{"k": "a", "n": NaN}': None,
        '{"k": "a", "n": 01}': None,
        '{"k": "a",}': None,
        '[{"k": "a"}]': None,
        "{'k': 'a'}": None,
        "": None,
    }
    value = strict_json.as_string(strict_json.parse_object(col("message"), "k")["k"])
    assert (
        dict(
            collect_rows(
                create_message_table(spark, *expected).select("message", value)
            )
        )
        == expected
    )


def test_invalid_rules_report_all_validation_errors(spark):
    expected_faults = {
        '{"field": "new_balance", "below": 0, "enabled": false, "type": null}': None,
        '{"field": "amount"}': "bad_field,bad_below",
        '{"field": "new_balance", "below": 0, "type": 1, "enabled": 1}': "bad_type,bad_enabled",
        '{"field": "new_': "not_a_json_object",
        None: "not_a_json_object",
    }
    rules_df = table(
        spark,
        "overdraft_rules",
        *({"rule_json": rule_json} for rule_json in expected_faults),
    )
    actual = dict(
        collect_rows(overdraft_rules.invalid_rules(rules_df), "rule_json", "faults")
    )
    assert actual == {
        rule_json: fault for rule_json, fault in expected_faults.items() if fault
    }


def test_validation_reports_missing_columns_and_type_mismatches(spark):
    invalid_df = (
        table(spark, "payment_transactions").drop("vat").withColumn("amount", lit(1.5))
    )
    with pytest.raises(
        ValueError, match="amount should be .* but is double; vat .* is missing"
    ):
        validation.with_rejection_reasons(invalid_df)
