"""Match sync errors to ledger transactions and identify unmatched errors.

A transaction has failed if a sync error matches its request and user. Unlike in the per-user
report, transactions and errors are deduplicated, so each counts once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from ledgerlog.functions import money, utc
from ledgerlog.functions.ordering import nulls_last
from ledgerlog.operators.balance_sync import SYNC_KEY
from ledgerlog.operators.extraction import SYNC_ERROR_COLUMNS
from ledgerlog.operators.lookup import lookup_join
from ledgerlog.operators.running import with_running_columns


def flag_failures(ledger: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """Add a ``failed`` flag to the ledger, producing the history used by user-level analyses."""
    failed_keys = (
        sync_errors.select(*SYNC_KEY).distinct().withColumn("failed", lit(True))
    )
    return lookup_join(ledger, failed_keys, SYNC_KEY).select(
        *ledger.columns, isnotnull("failed").alias("failed")
    )


def failed_transactions(ledger: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """Return one row per failed transaction, with the time and balance gap of its first error."""
    error_sort_key = nulls_last(
        "time", "subscription_balance", "payment_balance", "gap"
    )
    error_summary = (
        sync_errors.select(*SYNC_ERROR_COLUMNS)
        .distinct()
        .withColumn("gap", money.reported_gap())
        .groupBy(*SYNC_KEY)
        .agg(count("*").alias("error_count"), F.min(error_sort_key).alias("first"))
    )
    return lookup_join(ledger, error_summary, SYNC_KEY, "inner").select(
        "id",
        "user_id",
        "request_id",
        "timestamp",
        "type",
        "action",
        "currency",
        "amount",
        "error_count",
        col("first.time").alias("error_time"),
        "first.gap",
    )


def unmatched_sync_errors(transactions: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """Return distinct sync errors with no matching transaction, each with a ``reason``."""

    def explode_user_keys(df: DataFrame) -> DataFrame:
        # Sync errors never have an empty user id, so "" is a wildcard for any user in the request.
        return df.withColumn("who", explode(array("user_id", lit(""))))

    distinct_errors = sync_errors.groupBy(*SYNC_ERROR_COLUMNS).agg(
        count("*").alias("copies")
    )
    transaction_keys = (
        explode_user_keys(transactions)
        .select("request_id", "who", lit(1).alias("seen"))
        .distinct()
    )
    reason = (
        when(isnull("request_id"), "no_request_id")
        .when(count("seen") == 0, "unknown_request")
        .when(count("seen") == 1, "user_not_in_request")
    )
    return (
        lookup_join(
            explode_user_keys(distinct_errors), transaction_keys, ["request_id", "who"]
        )
        .groupBy(*distinct_errors.columns)
        .agg(reason.alias("reason"))
        .filter(isnotnull("reason"))
    )


def sync_error_coverage(history: DataFrame) -> DataFrame:
    """Compute the monthly fraction of balance mismatches that were reported by a sync error.

    The loss reports cover only logged errors. ``unreported`` counts the mismatches they miss, and
    ``false_alarms`` counts failed transactions whose two balances match.
    """
    is_mismatch = money.balance_gap() != 0
    failed = col("failed")
    return (
        history.groupBy(utc.month("timestamp").alias("month"))
        .agg(
            count_if(is_mismatch).alias("mismatches"),
            count_if(is_mismatch & ~failed).alias("unreported"),
            count_if(~is_mismatch & failed).alias("false_alarms"),
        )
        .withColumn("coverage", 1 - try_divide("unreported", "mismatches"))
    )


def failure_timeline(failed: DataFrame) -> DataFrame:
    """Number each user's ``failed_transactions``, with time between them and running losses."""
    timeline = with_running_columns(
        failed.select("user_id", "id", "error_time", "type", "amount"),
        ["user_id"],
        [asc_nulls_last("error_time"), "id"],
        totals={
            "failure_no": lit(1),
            "debits": money.amount_for_types(money.DEBIT),
            "credits": money.amount_for_types(money.CREDIT),
        },
        previous={"previous_time": col("error_time")},
    )
    return timeline.select(
        "user_id",
        "failure_no",
        "id",
        "error_time",
        utc.millis_between("previous_time", "error_time").alias("ms_since_previous"),
        money.zero_if_null("debits").alias("running_debit_loss"),
        money.zero_if_null("credits").alias("running_credit_loss"),
    )
