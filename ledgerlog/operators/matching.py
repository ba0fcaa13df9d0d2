"""One-to-one LIFO matching of reversals to earlier rows, such as refunds to debits.

Matching each closing row to the latest unmatched opening row is equivalent to bracket matching. A
running sum gives each row its nesting depth. Opening and closing rows alternate at each depth, so a
closing row matches the previous row at that depth. This takes two ordered passes regardless of the
number of candidates or the nesting depth, and never generates candidate pairs.

Applying a time limit to a match does not affect other matches. An opening row that has expired for
one closing row has also expired for all later ones, as have all unmatched rows before it.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from ledgerlog.functions import money, utc
from ledgerlog.operators.failures import flag_failures
from ledgerlog.operators.ledger import HISTORY_ORDER
from ledgerlog.operators.lookup import lookup_join
from ledgerlog.operators.running import with_running_columns
from ledgerlog.workspace import checkpoint

REFUND_PERIOD = timedelta(days=30)

_PAYMENT_MATCH_KEYS = ("user_id", "currency", "amount")


def match_lifo(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    closes: Column,
    partner: Column,
) -> DataFrame:
    """Match each closing row, in order, to the latest preceding unmatched opening row in its group.

    Args:
        df: Opening and closing rows. Null keys form a group like any other.
        keys: Grouping columns.
        order_by: Sort columns, which must uniquely order the rows in each group.
        closes: Condition that is true for closing rows. Must not be null.
        partner: Value to return from the opening row, such as a struct. Must not be null.

    Returns:
        The closing rows with a ``partner`` column, which is null for unmatched rows.
    """
    depth_delta = when(closes, -1).otherwise(1)
    with_depth = with_running_columns(
        df, keys, order_by, totals={"_depth": depth_delta}
    ).withColumn("_depth", col("_depth") + closes.cast("int"))
    # An unmatched closing row has a lower depth than any preceding row, so its partner is null.
    partner_columns = {"partner": when(~closes, partner)}
    matched = with_running_columns(
        with_depth, [*keys, "_depth"], order_by, previous=partner_columns
    )
    return matched.filter(closes).drop("_depth")


def refunded_debits(
    ledger: DataFrame, sync_errors: DataFrame, period: timedelta = REFUND_PERIOD
) -> DataFrame:
    """Match each refund to the debit it reverses, if any, and flag whether that debit failed.

    The match is the user's latest unmatched debit with the same currency and amount, at most
    ``period`` before the refund. Refunds with a null currency or amount stay unmatched.
    """
    is_refund = (col("type") == money.CREDIT) & (col("action") == "ORDER_REFUND")
    payments = checkpoint(
        ledger.filter(is_refund | (col("type") == money.DEBIT)).select(
            *_PAYMENT_MATCH_KEYS,
            *HISTORY_ORDER,
            "request_id",
            is_refund.alias("is_refund"),
        )
    )
    refunds = payments.filter("is_refund")
    debits = payments.filter("NOT is_refund")
    # Most debits have no refund of the same amount, so filter them out before sorting.
    candidate_debits = lookup_join(
        debits,
        refunds.select(*_PAYMENT_MATCH_KEYS).distinct(),
        _PAYMENT_MATCH_KEYS,
        "semi",
    )
    is_within_period = (
        utc.micros_between("partner.timestamp", "timestamp")
        <= period // period.resolution
    )
    debit = when(is_within_period, col("partner"))
    matched = match_lifo(
        refunds.unionByName(candidate_debits),
        _PAYMENT_MATCH_KEYS,
        HISTORY_ORDER,
        closes=col("is_refund"),
        partner=struct(*HISTORY_ORDER, "request_id"),
    ).select(
        col("id").alias("refund_id"),
        col("timestamp").alias("refund_time"),
        *_PAYMENT_MATCH_KEYS,
        debit["id"].alias("debit_id"),
        debit["timestamp"].alias("debit_time"),
        debit["request_id"].alias("request_id"),
    )
    return (
        flag_failures(matched, sync_errors)
        .withColumn("debit_failed", when(isnotnull("debit_id"), col("failed")))
        .drop("request_id", "failed")
    )
