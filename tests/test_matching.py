"""Tests for one-to-one matching of refunds to debits."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from ledgerlog.operators import extraction, matching
from ledgerlog.queries import inputs_sql, ledger
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.rows import sync_message, table


def compute_greedy_matches(history: list[dict], lookback: timedelta) -> list[tuple]:
    """Reference implementation: match each refund to the latest eligible unmatched debit."""
    unmatched_debits, matches = defaultdict(list), []
    for row in sorted(history, key=lambda row: (row["timestamp"], row["id"])):
        key = row["user_id"], row["currency"], row["amount"]
        if row["type"] == "DEBIT" and None not in key:
            unmatched_debits[key].append(
                (row["id"], row["timestamp"], row["has_failed"])
            )
        elif (row["type"], row["action"]) == ("CREDIT", "ORDER_REFUND"):
            matched_debit = (None, None, None)
            if candidates := [
                debit
                for debit in unmatched_debits[key]
                if row["timestamp"] - debit[1] <= lookback
            ]:
                unmatched_debits[key].remove(matched_debit := candidates[-1])
            matches.append((row["id"], row["timestamp"], *key, *matched_debit))
    return matches


def make_payment(payment_id: str, timestamp: str, kind: str, **overrides) -> dict:
    types = {
        "debit": ("DEBIT", None),
        "refund": ("CREDIT", "ORDER_REFUND"),
        "gift": ("CREDIT", ""),
    }
    defaults = {
        "id": payment_id,
        "request_id": payment_id,
        "user_id": "u",
        "currency": "AED",
        "amount": 5,
    }
    return (
        defaults
        | dict(zip(("type", "action"), types[kind]))
        | {"timestamp": timestamp}
        | overrides
    )


def create_sync_errors(spark, *request_ids: str):
    errors = (
        {"request_id": request_id, "message": sync_message("u")}
        for request_id in request_ids
    )
    return extraction.sync_errors(table(spark, "error_records", *errors), signed=True)


def test_query_matches_greedy_reference(spark, any_dir):
    history = run_sql(inputs_sql.HISTORY, any_dir).to_pylist()
    actual = collect_rows(ledger.match_refunds_to_debits(spark, any_dir))
    assert_same_rows(actual, compute_greedy_matches(history, timedelta(days=30)))


@pytest.mark.parametrize("days", [0, 2, 400])
def test_competing_refunds_match_greedy_reference_without_reusing_debits(spark, days):
    rng = random.Random(days)
    rows = (
        make_payment(
            f"t{n}",
            f"0{rng.randint(1, 3)}-{rng.randint(10, 28)}",
            rng.choice(["debit", "refund"] * 5 + ["gift"]),
            currency=rng.choice(["AED", "AED", "aed", None]),
            amount=rng.choice([5, 5, 5.001, None]),
        )
        for n in range(2000)
    )
    payments = table(spark, "payment_transactions", *rows)
    actual = collect_rows(
        matching.refunded_debits(payments, create_sync_errors(spark), timedelta(days))
    )
    history = payments.withColumn("has_failed", lit(False)).toArrow().to_pylist()
    assert_same_rows(actual, compute_greedy_matches(history, timedelta(days)))
    assert set(Counter(row[5] for row in actual if row[5]).values()) == {1}


def test_refunds_match_latest_unmatched_debit_within_lookback(spark):
    payments = table(
        spark,
        "payment_transactions",
        make_payment("before any debit", "01-01", "refund"),
        make_payment("expired", "01-01 23:59:59.999999", "debit"),
        make_payment("older", "01-02", "debit"),
        make_payment("newer", "01-03", "debit"),
        make_payment("r1", "01-04", "refund"),
        make_payment("r2", "02-01", "refund"),
        make_payment("r3", "02-01", "refund"),
    )
    matched = matching.refunded_debits(
        payments, create_sync_errors(spark, "older", "expired", "r1")
    )
    assert sorted(collect_rows(matched, "refund_id", "debit_id", "debit_failed")) == [
        ("before any debit", None, None),
        ("r1", "newer", False),
        ("r2", "older", True),
        ("r3", None, None),
    ]


def test_lifo_matching_distributes_deeply_nested_hot_key_across_partitions(spark):
    df = spark.range(40_000).withColumn("key", lit("busy"))
    matched = matching.match_lifo(df, ["key"], ["id"], col("id") >= 20_000, col("id"))
    actual = collect_rows(matched.select("id", "partner", spark_partition_id()))
    assert Counter(row_id + partner_id for row_id, partner_id, _ in actual) == {
        39_999: 20_000
    }
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values()) < 20_000 / 4
    )
