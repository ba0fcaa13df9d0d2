"""Accounting loss reports: reconciliation, month-end restatement, pivot and cube."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    inline,
    isnotnull,
    lit,
    posexplode,
    regexp_extract,
    struct,
    when,
)

from ledgerlog.functions import messages, money, utc
from ledgerlog.functions.money import CREDIT, DEBIT
from ledgerlog.operators import extraction
from ledgerlog.operators.balance_sync import SYNC_KEY, currency_sort_key
from ledgerlog.operators.failures import flag_failures
from ledgerlog.operators.ledger import first_deliveries
from ledgerlog.operators.lookup import lookup_join
from ledgerlog.workspace import checkpoint


def _error_counts(errors: DataFrame) -> DataFrame:
    """Count sync ``errors`` (default rules) and ``signed_errors`` per request and user."""
    user_ids = (
        regexp_extract("message", messages.sync_error_pattern(signed), 1)
        for signed in (False, True)
    )
    return (
        errors.select(
            "request_id", posexplode(array(*user_ids)).alias("signed", "user_id")
        )
        .filter("user_id != ''")
        .groupBy(*SYNC_KEY)
        .agg(
            F.sum(1 - col("signed")).alias("errors"),
            F.sum("signed").alias("signed_errors"),
        )
    )


def loss_bridge(transactions: DataFrame, errors: DataFrame) -> DataFrame:
    """Compare three loss measures per currency and transaction type.

    ``reported_loss`` matches the standard report. ``signed_loss`` adds the overdrawn users that
    report omits. ``distinct_loss`` counts each failed transaction once, in its own currency.
    """
    error_counts = checkpoint(_error_counts(errors))
    failures = (
        transactions.groupBy(*SYNC_KEY)
        .agg(
            F.min(currency_sort_key()).alias("first_currency"),
            *(
                money.total(money.amount_for_types(txn_type)).alias(txn_type)
                for txn_type in (DEBIT, CREDIT)
            ),
        )
        .join(error_counts, [*SYNC_KEY], "left")
    )

    def sum_losses(txn_type: str) -> Column:
        return struct(
            lit(txn_type).alias("type"),
            money.total(money.times(col(txn_type), col("errors"))).alias(
                "reported_loss"
            ),
            money.total(money.times(col(txn_type), col("signed_errors"))).alias(
                "signed_loss"
            ),
        )

    reported_losses = (
        failures.groupBy("user_id")
        .agg(
            money.reporting_currency(F.min("first_currency")["currency"]).alias(
                "currency"
            ),
            array(sum_losses(DEBIT), sum_losses(CREDIT)).alias("losses"),
        )
        .select("currency", inline("losses"))
    )
    distinct_losses = (
        flag_failures(
            first_deliveries(transactions), error_counts.filter("signed_errors > 0")
        )
        .filter(col("failed") & col("type").isin(DEBIT, CREDIT))
        .select(
            money.reporting_currency().alias("currency"),
            "type",
            col("amount").alias("distinct_loss"),
        )
    )
    measures = ("reported_loss", "signed_loss", "distinct_loss")
    return (
        reported_losses.unionByName(distinct_losses, allowMissingColumns=True)
        .groupBy("currency", "type")
        .agg(*(money.total(measure).alias(measure) for measure in measures))
        .filter(greatest(*map(F.abs, measures)) > 0)
        .withColumn("overstatement", col("reported_loss") - col("distinct_loss"))
    )


def month_close_restatement(transactions: DataFrame, errors: DataFrame) -> DataFrame:
    """Compare each month's failures and losses at month-end close with their current values.

    Both inputs require ``loaded_at``. Transaction-error pairs are counted as in the per-user report
    and attributed to the month of the error.
    """
    loaded_month = utc.month_start("loaded_at")
    transaction_totals = transactions.groupBy(
        *SYNC_KEY,
        money.reporting_currency().alias("currency"),
        loaded_month.alias("loaded_month"),
    ).agg(
        count("*").alias("transactions"),
        money.total(money.amount_for_types(DEBIT, CREDIT)).alias("amount"),
    )
    error_counts = (
        extraction.sync_errors(errors.filter(isnotnull("time")), keep=["loaded_at"])
        .withColumn("error_month", utc.month_start("time"))
        .groupBy(*SYNC_KEY, "error_month")
        .agg(
            count("*").alias("errors"),
            count_if(loaded_month <= col("error_month")).alias("errors_at_close"),
        )
    )
    is_loaded_by_close = col("loaded_month") <= col("error_month")
    errors_at_close = when(is_loaded_by_close, col("errors_at_close")).otherwise(0)
    errors_to_date = col("errors")
    return (
        lookup_join(transaction_totals, error_counts, SYNC_KEY, "inner")
        .groupBy(utc.month_label("error_month").alias("month"), "currency")
        .agg(
            F.sum(col("transactions") * errors_at_close).alias("closed_failures"),
            F.sum(col("transactions") * errors_to_date).alias("final_failures"),
            money.total(money.times(col("amount"), errors_at_close)).alias(
                "closed_loss"
            ),
            money.total(money.times(col("amount"), errors_to_date)).alias("final_loss"),
        )
        .withColumn("restated_by", col("final_loss") - col("closed_loss"))
    )


def loss_pivot(history: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """Pivot losses per month and type on ``currencies``, and count failures in all others."""
    currency = col("currency")
    currency_totals = [
        money.total(when(currency == code, col("amount"))).alias(code.lower())
        for code in currencies
    ]
    is_other = currency.isNull() | ~currency.isin(*currencies)
    return (
        history.filter(col("failed") & col("type").isin(DEBIT, CREDIT))
        .groupBy(utc.month("timestamp").alias("month"), "type")
        .agg(*currency_totals, count_if(is_other).alias("other_transactions"))
    )


def loss_cube(history: DataFrame) -> DataFrame:
    """Aggregate failures, users and losses per currency over a cube of month, source and action.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (month = 4, source = 2, action = 1). It
    distinguishes subtotals from groups whose dimension value is actually null.
    """
    dimensions = ("month", "source", "action")
    per_user = (
        history.filter("failed")
        .withColumns(
            {"currency": money.reporting_currency(), "month": utc.month("timestamp")}
        )
        .groupBy("currency", *dimensions, "user_id")
        .agg(
            count("*").alias("failed"),
            F.sum(money.amount_for_types(DEBIT)).alias("debit_loss"),
            F.sum(money.amount_for_types(CREDIT)).alias("credit_loss"),
        )
    )
    grouping_sets = [
        ["currency", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    measures = {
        "failed": F.sum("failed"),
        "affected_users": count_distinct("user_id"),
        "debit_loss": money.total("debit_loss"),
        "credit_loss": money.total("credit_loss"),
    }
    return (
        per_user.groupingSets(grouping_sets, "currency", *dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .select("currency", "rolled_up", *dimensions, *measures)
    )
