"""The per-user sync failure report and the loss metrics derived from it.

The report has many-to-many join semantics on request and user, with no deduplication: m
transactions and n sync errors count as m * n failures. To avoid materialising the pairs, both
sides are pre-aggregated by the join key and the aggregates are multiplied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from ledgerlog.functions import money
from ledgerlog.functions.money import CREDIT, DEBIT
from ledgerlog.operators.lookup import lookup_join
from ledgerlog.workspace import checkpoint

# Join key between sync errors and transactions.
SYNC_KEY = ("request_id", "user_id")


def aggregate_transactions(transactions: DataFrame) -> DataFrame:
    """Count transactions and sum debits and credits per request and user."""
    return transactions.groupBy(*SYNC_KEY).agg(
        count("*").alias("transactions"),
        money.total(money.amount_for_types(DEBIT)).alias("debits"),
        money.total(money.amount_for_types(CREDIT)).alias("credits"),
    )


def aggregate_errors(sync_errors: DataFrame) -> DataFrame:
    """Return the sync error count and earliest error time per request and user."""
    return sync_errors.groupBy(*SYNC_KEY).agg(
        count("*").alias("errors"), F.min("time").alias("first_error_time")
    )


def failure_contributions(
    transaction_totals: DataFrame, error_totals: DataFrame
) -> DataFrame:
    """Join the aggregates to get each request's contribution to its user's ``failure_totals``."""
    error_count = col("errors")
    return transaction_totals.join(error_totals, [*SYNC_KEY]).select(
        "user_id",
        (col("transactions") * error_count).alias("total_error_transactions"),
        money.times(col("debits"), error_count).alias("total_debit_loss"),
        money.times(col("credits"), error_count).alias("total_credit_loss"),
        "first_error_time",
    )


def failure_totals() -> list[Column]:
    """Return aggregate expressions over ``failure_contributions`` or previous totals."""
    return [
        F.sum("total_error_transactions").alias("total_error_transactions"),
        money.total("total_debit_loss").alias("total_debit_loss"),
        money.total("total_credit_loss").alias("total_credit_loss"),
        F.min("first_error_time").alias("first_error_time"),
    ]


def currency_sort_key() -> Column:
    """Wrap the currency in a struct that sorts earliest first, or return null if it is missing."""
    sort_key = struct(
        isnull("timestamp").alias("is_undated"), "timestamp", "id", "currency"
    )
    return when(isnotnull("currency"), sort_key)


def activity_contributions(transactions: DataFrame) -> DataFrame:
    """Return each transaction's contribution to its user's ``activity_totals``, failed or not."""
    return transactions.filter(isnotnull("user_id")).select(
        "user_id",
        lit(1).alias("total_transactions"),
        currency_sort_key().alias("first_currency"),
    )


def activity_totals() -> list[Column]:
    """Return aggregate expressions over ``activity_contributions`` or previous totals."""
    return [
        F.sum("total_transactions").alias("total_transactions"),
        F.min("first_currency").alias("first_currency"),
    ]


def report_columns() -> list[Column | str]:
    """Return the report columns to select from the per-user totals."""
    return [
        "user_id",
        "total_transactions",
        money.reporting_currency("first_currency.currency").alias("currency"),
        "total_error_transactions",
        "total_debit_loss",
        "total_credit_loss",
        "first_error_time",
    ]


def balance_sync_report(transactions: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """Return counts, losses and the first error time for each user with a failed transaction.

    A loss is the amount of a failed transaction. Each user is reported under one currency, the
    earliest non-null one in their transactions.
    """
    failures = failure_contributions(
        aggregate_transactions(transactions), aggregate_errors(sync_errors)
    )
    user_failures = failures.groupBy("user_id").agg(*failure_totals())
    user_activity = (
        activity_contributions(transactions).groupBy("user_id").agg(*activity_totals())
    )
    return user_activity.join(user_failures, "user_id").select(*report_columns())


def loss_by_currency(report: DataFrame) -> DataFrame:
    """Sum the report's debit and credit losses per currency, without conversion."""
    return report.groupBy("currency").agg(
        money.total("total_debit_loss").alias("total_debit_loss"),
        money.total("total_credit_loss").alias("total_credit_loss"),
    )


def top_loss_users(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` users by loss per currency, with their share of its positive losses."""
    loss = col("total_debit_loss") + col("total_credit_loss")
    losses = checkpoint(
        report.select("currency", "user_id", loss.alias("loss")).filter("loss > 0")
    )
    # Spark applies the rank limit within each input partition, before the window's shuffle.
    rank_window = Window.partitionBy("currency").orderBy(desc("loss"), "user_id")
    top_users = losses.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    totals = losses.groupBy("currency").agg(
        F.sum("loss").cast("double").alias("currency_loss")
    )
    share = col("loss").cast("double") / col("currency_loss")
    return lookup_join(top_users, totals, ["currency"], "inner").select(
        "currency", "place", "user_id", "loss", share.alias("share")
    )
