"""Deduplicate transactions into a ledger and run consistency checks on each user's history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnotnull, isnull, struct, when

from ledgerlog.functions import money, strict_json
from ledgerlog.functions.ordering import nulls_last
from ledgerlog.functions.text import pushdown_barrier, is_non_empty
from ledgerlog.operators.extraction import TRANSACTION_COLUMNS
from ledgerlog.operators.lookup import lookup_join
from ledgerlog.operators.running import with_running_columns
from ledgerlog.workspace import checkpoint

# Sort order of a user's history. Neither column is null in the ledger, and ids are unique.
HISTORY_ORDER = ("timestamp", "id")


def _filter_valid_transactions(transactions: DataFrame) -> DataFrame:
    return transactions.filter(
        is_non_empty("id") & is_non_empty("user_id") & isnotnull("timestamp")
    )


def _delivery_sort_key() -> Column:
    """Build a sort key that orders by timestamp and breaks ties on the remaining columns."""
    leading = ("timestamp", "request_id")
    remaining = [name for name in TRANSACTION_COLUMNS if name not in ("id", *leading)]
    return nulls_last(*leading, *remaining)


def first_deliveries(transactions: DataFrame) -> DataFrame:
    """Build the ledger from the earliest row of each transaction with an id, user and timestamp.

    Ties are broken on the remaining columns, so the result does not depend on input order.
    """
    return (
        _filter_valid_transactions(transactions)
        .groupBy("id")
        .agg(F.min(_delivery_sort_key()).alias("first"))
        .select("id", "first.*")
        .select(*TRANSACTION_COLUMNS)
    )


def ledger_with_counts(transactions: DataFrame) -> DataFrame:
    """Build the ledger with the row count and distinct request count of each transaction."""
    return (
        _filter_valid_transactions(transactions)
        .groupBy("id", "request_id")
        .agg(F.min(_delivery_sort_key()).alias("first"), count("*").alias("copies"))
        .groupBy("id")
        .agg(
            F.min("first").alias("first"),
            F.sum("copies").alias("copies"),
            count("request_id").alias("requests"),
        )
        .select("id", "first.*", "copies", "requests")
        .select(*TRANSACTION_COLUMNS, "copies", "requests")
    )


def conflicting_redeliveries(transactions: DataFrame) -> DataFrame:
    """Find transactions with conflicting deliveries, which deduplication hides in the ledger.

    ``conflicts`` lists the columns that have multiple values, or both a value and a null. A payment
    balance that changed between deliveries suggests that the transaction was applied twice.
    """
    balance_columns = ("payment_balance", "old_balance", "new_balance")
    compared_columns = ("user_id", "type", "currency", "amount", *balance_columns)

    def label_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    return (
        _filter_valid_transactions(transactions)
        .groupBy("id")
        .agg(
            count("*").alias("copies"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            concat_ws(",", *map(label_conflict, compared_columns)).alias("conflicts"),
            (F.max("payment_balance") - F.min("payment_balance")).alias(
                "payment_balance_spread"
            ),
        )
        .filter("conflicts != ''")
    )


def chain_breaks(ledger: DataFrame) -> DataFrame:
    """Find transactions whose opening balance differs from the user's previous closing balance.

    A break is a ``currency_change``, a ``stale_read`` (both have the same opening balance) or
    ``unexplained``, which usually means that logs are missing.
    """
    compared_columns = ("id", "currency", "old_balance", "new_balance")
    with_previous = with_running_columns(
        ledger.select("user_id", "timestamp", *compared_columns),
        ["user_id"],
        HISTORY_ORDER,
        previous={"before": struct(*compared_columns)},
    )
    previous = col("before")
    old_balance = col("old_balance")
    break_type = (
        when(col("currency") != previous["currency"], "currency_change")
        .when(old_balance == previous["old_balance"], "stale_read")
        .otherwise("unexplained")
    )
    return with_previous.filter(old_balance != previous["new_balance"]).select(
        "id",
        "user_id",
        "timestamp",
        "old_balance",
        previous["id"].alias("previous_id"),
        previous["new_balance"].alias("expected_balance"),
        (old_balance - previous["new_balance"]).alias("jump"),
        break_type.alias("kind"),
    )


def open_gaps(ledger: DataFrame) -> DataFrame:
    """Find users whose two balances still differ and summarize the rows since they last matched."""
    gaps = checkpoint(
        ledger.select(
            "user_id",
            struct(*HISTORY_ORDER).alias("place"),
            "currency",
            money.balance_gap().alias("gap"),
        ).filter(isnotnull("gap"))
    )
    last_in_sync = (
        gaps.filter("gap = 0")
        .groupBy("user_id")
        .agg(F.max("place").alias("last_agreed"))
    )
    return (
        lookup_join(gaps.filter("gap != 0"), last_in_sync, ["user_id"])
        .filter(isnull("last_agreed") | (col("place") > col("last_agreed")))
        .groupBy("user_id")
        .agg(
            F.max(struct("place", "currency", "gap")).alias("last"),
            F.min("place.timestamp").alias("open_since"),
            count("*").alias("transactions"),
            F.max(F.abs("gap")).alias("widest_gap"),
        )
        .select(
            "user_id",
            "last.currency",
            "last.gap",
            col("last.place.timestamp").alias("as_of"),
            "open_since",
            "transactions",
            "widest_gap",
        )
    )


def double_charges(ledger: DataFrame) -> DataFrame:
    """Find orders debited under multiple transaction ids and compute the overcharged amount."""
    order_ref = strict_json.parse_object(col("metadata"), "orderRef")["orderRef"]
    return (
        ledger.filter((col("type") == money.DEBIT) & (col("action") == "ORDER_CHARGE"))
        .withColumn("order_ref", pushdown_barrier(order_ref))
        .withColumn("order_ref", strict_json.as_string(col("order_ref")))
        .filter(is_non_empty("order_ref"))
        .groupBy("user_id", "order_ref")
        .agg(
            count("*").alias("charges"),
            F.min(struct(*HISTORY_ORDER, "amount")).alias("first"),
            F.max("timestamp").alias("last_time"),
            F.sum("amount").alias("charged"),
        )
        .filter("charges > 1")
        .select(
            "user_id",
            "order_ref",
            "charges",
            col("first.id").alias("first_id"),
            col("first.timestamp").alias("first_time"),
            "last_time",
            (money.zero_if_null("charged") - money.zero_if_null("first.amount")).alias(
                "excess_amount"
            ),
        )
    )
