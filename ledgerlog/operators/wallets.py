"""Wallet balance analysis. A wallet is one user's ordered transactions in one currency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ledgerlog.functions import money, utc
from ledgerlog.operators.ledger import HISTORY_ORDER
from ledgerlog.operators.lookup import lookup_join
from ledgerlog.operators.running import with_running_columns
from ledgerlog.schemas import MONEY_TOTAL
from ledgerlog.workspace import checkpoint

WALLET_KEY = ("user_id", "currency")


def _select_wallet_columns(ledger: DataFrame, *columns: Column | str) -> DataFrame:
    currency = money.reporting_currency().alias("currency")
    return ledger.select("id", "user_id", "timestamp", currency, *columns)


def gap_changes(ledger: DataFrame) -> DataFrame:
    """Return the transactions that changed the gap between a wallet's balances, with the delta.

    Once the two balances diverge, every later transaction also fails to sync. This separates the
    transactions that caused or repaired a gap from those that only carried it forward. Wallets are
    assumed to start with a zero gap, and a gap that changes sign is labelled ``reversed``.
    """
    gap, prev_gap = col("gap"), col("gap_before")
    gaps = _select_wallet_columns(ledger, money.balance_gap().alias("gap")).filter(
        gap.isNotNull()
    )
    change_kind = (
        when(prev_gap == 0, "opened")
        .when(gap == 0, "closed")
        .when((gap > 0) != (prev_gap > 0), "reversed")
        .when(F.abs(gap) < F.abs(prev_gap), "narrowed")
        .otherwise("widened")
    )
    return (
        with_running_columns(
            gaps, WALLET_KEY, HISTORY_ORDER, previous={"gap_before": gap}
        )
        .withColumn("gap_before", zeroifnull(prev_gap))
        .filter(gap != prev_gap)
        .withColumns({"change": gap - prev_gap, "kind": change_kind})
    )


def gap_spells(ledger: DataFrame) -> DataFrame:
    """Return each continuous balance mismatch with its opening transaction and repair, if any."""
    boundaries = gap_changes(ledger).filter("kind IN ('opened', 'closed')")
    # Open and close events alternate, so in descending order an opening's previous row repairs it.
    newest_first = [desc(name) for name in HISTORY_ORDER]
    with_repairs = with_running_columns(
        boundaries,
        WALLET_KEY,
        newest_first,
        previous={"repair": struct(*HISTORY_ORDER)},
    )
    return with_repairs.filter("kind = 'opened'").select(
        *WALLET_KEY,
        col("id").alias("opened_by"),
        col("timestamp").alias("opened_at"),
        col("gap").alias("opening_gap"),
        col("repair.id").alias("repaired_by"),
        col("repair.timestamp").alias("repaired_at"),
        utc.millis_between("timestamp", "repair.timestamp").alias("repair_ms"),
    )


def repair_times(
    gap_intervals: DataFrame, percentiles: Sequence[int] = (50, 90)
) -> DataFrame:
    """Aggregate repair counts and durations from ``gap_spells`` by opening month and currency."""
    group_keys = ["month", "currency"]
    duration = col("repair_ms")
    histogram = gap_intervals.groupBy(
        utc.month("opened_at").alias("month"), "currency", duration
    ).agg(count("*").alias("gaps"), count(duration).alias("repairs"))
    ranked = with_running_columns(
        histogram, group_keys, ["repair_ms"], totals={"rank": col("repairs")}
    )
    repair_counts = ranked.groupBy(*group_keys).agg(F.sum("repairs").alias("repaired"))

    def percentile(percent: int) -> Column:
        reaches_percentile = col("rank") * 100 >= col("repaired") * percent
        return F.min(when(reaches_percentile, duration)).alias(f"p{percent}_ms")

    total_duration = F.sum(duration.cast("double") * col("repairs"))
    return (
        lookup_join(ranked, repair_counts, group_keys, "inner")
        .groupBy(*group_keys)
        .agg(
            F.sum("gaps").alias("opened"),
            F.sum("repairs").alias("repaired"),
            F.sum(col("gaps") - col("repairs")).alias("still_open"),
            *map(percentile, percentiles),
            try_divide(total_duration, F.sum("repairs")).alias("mean_ms"),
            F.max(duration).alias("max_ms"),
        )
    )


def _balance_delta() -> Column:
    """Return the expected balance change, falling back to the logged change and then to zero."""
    net = col("amount") - zeroifnull("vat")
    expected_delta = when(col("type") == money.CREDIT, net).when(
        col("type") == money.DEBIT, -net
    )
    return zeroifnull(coalesce(expected_delta, col("new_balance") - col("old_balance")))


def replay_balances(ledger: DataFrame) -> DataFrame:
    """Replay each wallet from its first non-null old balance and reconcile with logged balances.

    An overdraft counts as hidden if the replayed balance is negative but neither logged balance is.
    """
    transactions = checkpoint(
        _select_wallet_columns(
            ledger,
            "old_balance",
            "new_balance",
            "payment_balance",
            _balance_delta().alias("movement"),
        )
    )
    sort_key = struct(*HISTORY_ORDER)
    opening_balances = (
        transactions.filter(isnotnull("old_balance"))
        .groupBy(*WALLET_KEY)
        .agg(F.min(struct(sort_key.alias("place"), "old_balance")).alias("opening"))
    )
    replay_rows = lookup_join(
        transactions, opening_balances, WALLET_KEY, "inner"
    ).filter(sort_key >= col("opening.place"))
    replayed_balance = col("opening.old_balance") + col("moved")
    is_hidden_overdraft = (replayed_balance < 0) & ~money.is_overdrawn()
    balance_snapshot = struct(
        *HISTORY_ORDER,
        replayed_balance.alias("replayed"),
        "new_balance",
        "payment_balance",
    )

    def diff_from_replayed(balance_column: str) -> Column:
        return (col("last")[balance_column] - col("last.replayed")).cast(MONEY_TOTAL)

    return (
        with_running_columns(
            replay_rows, WALLET_KEY, HISTORY_ORDER, totals={"moved": col("movement")}
        )
        .groupBy(*WALLET_KEY, col("opening.old_balance").alias("opening_balance"))
        .agg(
            count("*").alias("transactions"),
            F.max(balance_snapshot).alias("last"),
            count_if(is_hidden_overdraft).alias("hidden_overdrafts"),
            F.min(when(is_hidden_overdraft, col("timestamp"))).alias(
                "first_hidden_time"
            ),
        )
        .select(
            *WALLET_KEY,
            "opening_balance",
            "transactions",
            col("last.replayed").cast(MONEY_TOTAL).alias("replayed_balance"),
            diff_from_replayed("new_balance").alias("subscription_diff"),
            diff_from_replayed("payment_balance").alias("payment_diff"),
            "hidden_overdrafts",
            "first_hidden_time",
        )
    )
