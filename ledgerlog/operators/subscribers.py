"""Monthly subscriber reports, built on the history (the ledger with a ``failed`` column).

Every window here runs over rows already aggregated to one per user and month, or one per month, so
its size is bounded by the number of months rather than by a user's transaction volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from ledgerlog.functions import money, utc
from ledgerlog.operators.ledger import HISTORY_ORDER


def _balance_sort_key(balance_col: str) -> Column:
    return when(isnotnull(balance_col), struct(*HISTORY_ORDER, balance_col))


def monthly_statements(history: DataFrame) -> DataFrame:
    """Aggregate balances, turnover, failures and overdrafts per user, month and currency."""
    return history.groupBy(
        "user_id",
        utc.month("timestamp").alias("month"),
        money.reporting_currency().alias("currency"),
    ).agg(
        F.min(_balance_sort_key("old_balance"))["old_balance"].alias("opening_balance"),
        F.max(_balance_sort_key("new_balance"))["new_balance"].alias("closing_balance"),
        count("*").alias("transactions"),
        money.total(money.amount_for_types(money.DEBIT)).alias("debits"),
        money.total(money.amount_for_types(money.CREDIT)).alias("credits"),
        money.total("vat").alias("vat"),
        count_if("failed").alias("failed"),
        count_if(money.is_overdrawn()).alias("overdrawn"),
    )


def _user_months(history: DataFrame) -> DataFrame:
    return history.groupBy("user_id", utc.month_start("timestamp").alias("month")).agg(
        count("*").alias("transactions"),
        count_if("failed").alias("failed"),
        bool_or(money.is_overdrawn()).alias("overdrawn"),
    )


def _first_failing_month() -> Column:
    return F.min(when(col("failed") > 0, col("month"))).over(
        Window.partitionBy("user_id")
    )


def state_transitions(history: DataFrame) -> DataFrame:
    """Count monthly user transitions between new, healthy, failing, overdrawn and inactive."""
    state = (
        when(col("overdrawn"), "overdrawn")
        .when(col("failed") > 0, "failing")
        .otherwise("healthy")
    )
    user_window = Window.partitionBy("user_id").orderBy("month")
    prev_active_month = lag("month").over(user_window)
    prev_state = (
        when(prev_active_month.isNull(), "new")
        .when(
            prev_active_month == add_months("month", -1), lag(state).over(user_window)
        )
        .otherwise("inactive")
    )
    last_month = F.max("month").over(Window.partitionBy())
    # An interval is an active month plus the inactive months after it. Count users per distinct
    # interval before exploding the inactive months.
    intervals = (
        _user_months(history)
        .select(
            "month",
            prev_state.alias("came_from"),
            state.alias("state"),
            add_months(lead("month").over(user_window), -1).alias("idle_until"),
        )
        .groupBy("month", "came_from", "state", "idle_until")
        .agg(count("*").alias("users"))
        .withColumn("idle_until", coalesce("idle_until", last_month))
    )
    months_inactive = col("idle_for")
    from_state = (
        when(months_inactive == 0, col("came_from"))
        .when(months_inactive == 1, col("state"))
        .otherwise("inactive")
    )
    month_offsets = sequence(lit(0), utc.months_between("month", "idle_until"))
    return (
        intervals.withColumn("idle_for", explode(month_offsets))
        .groupBy(
            utc.month_label(add_months("month", months_inactive)).alias("month"),
            from_state.alias("from_state"),
            when(months_inactive == 0, col("state"))
            .otherwise("inactive")
            .alias("to_state"),
        )
        .agg(F.sum("users").alias("users"))
    )


def failure_cohorts(history: DataFrame) -> DataFrame:
    """Count monthly active, failing and overdrawn users, in cohorts by month of first failure."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        _user_months(history)
        .withColumn("cohort", _first_failing_month())
        .filter("month >= cohort")
        .groupBy(
            utc.month_label("cohort").alias("cohort_month"),
            utc.months_between("cohort", "month").alias("months_since"),
        )
        .agg(
            count("*").alias("active_users"),
            count_if(col("failed") > 0).alias("failing_users"),
            count_if("overdrawn").alias("overdrawn_users"),
        )
        .select(
            "cohort_month",
            "months_since",
            first("active_users").over(cohort_window).alias("cohort_users"),
            "active_users",
            "failing_users",
            "overdrawn_users",
        )
    )


def executive_summary(history: DataFrame, errors: DataFrame) -> DataFrame:
    """Summarize monthly volume, errors, affected users, and current and prior failure rates."""
    activity = (
        _user_months(history)
        .withColumn("is_newly_affected", col("month") == _first_failing_month())
        .groupBy("month")
        .agg(
            F.sum("transactions").alias("transactions"),
            count("*").alias("active_users"),
            F.sum("failed").alias("failed"),
            count_if(col("failed") > 0).alias("affected_users"),
            count_if("is_newly_affected").alias("newly_affected_users"),
            count_if("overdrawn").alias("overdrawn_users"),
        )
    )
    error_counts = (
        errors.filter(isnotnull("time"))
        .groupBy(utc.month_start("time").alias("month"))
        .agg(count("*").alias("error_count"))
    )
    month_window = Window.orderBy("month")
    has_prev_month = lag("month").over(month_window) == add_months("month", -1)
    return (
        error_counts.join(activity, "month", "full")
        .fillna(0)
        .withColumn("failure_rate", try_divide("failed", "transactions"))
        .withColumn(
            "previous_failure_rate",
            when(has_prev_month, lag("failure_rate").over(month_window)),
        )
        .withColumn("month", utc.month_label("month"))
    )
