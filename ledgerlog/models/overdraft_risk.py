"""Predict next-month overdraft risk for users who are not overdrawn at month end."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_diff,
    greatest,
    last_day,
    lead,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ledgerlog.functions import money, utc
from ledgerlog.models.classifier import Classifier
from ledgerlog.operators.ledger import HISTORY_ORDER
from ledgerlog.workspace import checkpoint

LABEL = "overdrawn_next_month"

# Pseudocount added to the denominator of cumulative rates, so a single event cannot dominate them.
_PRIOR_TRANSACTIONS = 3


def _user_months(history: DataFrame) -> DataFrame:
    gap = money.balance_gap()
    balance = money.lowest_balance()
    gap_sort_key = when(gap.isNotNull(), struct(*HISTORY_ORDER, gap.alias("gap")))
    return history.groupBy("user_id", utc.month_start("timestamp").alias("month")).agg(
        count("*").alias("transactions"),
        count_if("failed").alias("failed"),
        count_if(money.is_overdrawn()).alias("overdrawn"),
        count_if(col("type") == money.CREDIT).alias("credits"),
        F.sum(F.abs("amount")).alias("turnover"),
        F.min(balance).alias("lowest"),
        F.max(struct(*HISTORY_ORDER, balance.alias("balance"))).alias("last"),
        F.max(gap_sort_key)["gap"].alias("gap"),
    )


def _features() -> dict[str, Column]:
    """Build per-user feature expressions as of month end, from the current and earlier months.

    Balances are normalised by the user's average amounts, which makes currencies comparable.
    """
    user_window = Window.partitionBy("user_id").orderBy("month")
    running_transactions = F.sum("transactions").over(user_window)
    running_turnover = F.sum("turnover").over(user_window).cast("double")
    avg_amount = running_turnover / running_transactions
    avg_monthly_turnover = running_turnover / count("*").over(user_window)

    def cumulative_rate(name: str) -> Column:
        return F.sum(name).over(user_window) / (
            running_transactions + _PRIOR_TRANSACTIONS
        )

    def log_scale(amount: Column, unit: Column = avg_amount) -> Column:
        return money.signed_log(try_divide(amount.cast("double"), unit))

    return {
        "activity": log("transactions"),
        "idle_days": date_diff(last_day("month"), utc.day("last.timestamp")),
        "failed_share": col("failed") / col("transactions"),
        "overdrawn_share": col("overdrawn") / col("transactions"),
        "failed_share_so_far": cumulative_rate("failed"),
        "overdrawn_share_so_far": cumulative_rate("overdrawn"),
        "credit_share_so_far": cumulative_rate("credits"),
        "ever_overdrawn": cumulative_rate("overdrawn") > 0,
        "closing_cushion": log_scale(col("last.balance")),
        "lowest_cushion": log_scale(col("lowest")),
        "months_covered": log_scale(col("last.balance"), avg_monthly_turnover),
        "closing_gap": log_scale(col("gap")),
        "payment_side_shortfall": log_scale(greatest(-col("gap"), lit(0))),
    }


def build_overdraft_examples(history: DataFrame) -> DataFrame:
    """Build the label and features for each user-month that did not end overdrawn.

    The ledger's last month is excluded, since its labels depend on the following month.
    """
    user_months = checkpoint(_user_months(history))
    features = _features()
    overdrawn_month = when(col("overdrawn") > 0, col("month"))
    next_overdrawn = lead(overdrawn_month).over(
        Window.partitionBy("user_id").orderBy("month")
    )
    return (
        user_months.withColumns(
            {LABEL: next_overdrawn.eqNullSafe(add_months("month", 1)), **features}
        )
        .filter(zeroifnull("last.balance") >= 0)
        .filter(col("month") < user_months.agg(F.max("month")).scalar())
        .select("user_id", "month", LABEL, *features)
    )


def predict_overdraft_risk(
    history: DataFrame, train_before: date, model_dir: str
) -> DataFrame:
    """Train on months that start before ``train_before`` and score the remaining examples."""
    classifier = Classifier([*_features()], LABEL, model_dir)
    scored = classifier.train_and_test(
        build_overdraft_examples(history), col("month") < train_before
    )
    return scored.select(
        "user_id",
        utc.month_label("month").alias("month"),
        LABEL,
        col("score").alias("risk"),
    )
