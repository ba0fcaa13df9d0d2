"""Root cause analysis of sync failures by day, user and transaction attributes."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    isnotnull,
    isnull,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from ledgerlog.functions import utc
from ledgerlog.workspace import checkpoint

# An incident day has a failure rate of at least this multiple of the overall rate.
INCIDENT_LIFT = Fraction(2)

PATTERN_ATTRIBUTES = ("source", "action", "currency", "update_payment_balance")


def _has_lift(
    lift: Fraction, total_failed: Column, total_transactions: Column
) -> Column:
    """Check in exact arithmetic for a failure rate of at least ``lift`` times the overall rate."""
    decimal_type = "decimal(38,0)"
    scaled_rate = (
        col("failed").cast(decimal_type) * total_transactions * lift.denominator
    )
    scaled_threshold = (
        total_failed.cast(decimal_type) * col("transactions") * lift.numerator
    )
    return (col("failed") > 0) & (scaled_rate >= scaled_threshold)


def _counts() -> list[Column]:
    return [count("*").alias("transactions"), count_if("failed").alias("failed")]


def _summed_counts() -> list[Column]:
    return [
        F.sum("transactions").alias("transactions"),
        F.sum("failed").alias("failed"),
    ]


def _incident_days(counts: DataFrame, lift: Fraction) -> DataFrame:
    """Return incident days with one id per consecutive run. The windows process one row per day."""
    all_days = Window.partitionBy()
    is_incident = _has_lift(
        lift, F.sum("failed").over(all_days), F.sum("transactions").over(all_days)
    )
    incident_id = unix_date("day") - row_number().over(Window.orderBy("day"))
    return (
        counts.groupBy("day")
        .agg(*_summed_counts())
        .withColumn("is_bad", is_incident)
        .filter("is_bad")
        .select("day", incident_id.alias("incident"))
    )


def failure_incidents(history: DataFrame, lift: Fraction = INCIDENT_LIFT) -> DataFrame:
    """Summarize each run of incident days, with its affected user count and top failing action."""
    failed = col("failed")
    counts = checkpoint(
        history.groupBy(
            utc.day("timestamp").alias("day"),
            when(failed, col("user_id")).alias("failed_user"),
            when(failed, col("action")).alias("failed_action"),
        ).agg(*_counts())
    )
    # Safe to broadcast: at most one row per calendar day.
    incident_counts = counts.join(broadcast(_incident_days(counts, lift)), "day")
    top_actions = (
        incident_counts.filter(isnotnull("failed_action"))
        .groupBy("incident", "failed_action")
        .agg((-F.sum("failed")).alias("rank"))
        .groupBy("incident")
        .agg(
            F.min(struct("rank", "failed_action"))["failed_action"].alias("top_action")
        )
    )
    return (
        incident_counts.groupBy("incident")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            *_summed_counts(),
            count_distinct("failed_user").alias("affected_users"),
        )
        .join(top_actions, "incident", "left")
        .drop("incident")
    )


def incident_users(history: DataFrame, lift: Fraction = INCIDENT_LIFT) -> DataFrame:
    """Return the incident ``start_day`` and affected ``user_id``, one row per user and day."""
    failed_user = when(col("failed"), col("user_id")).alias("user_id")
    counts = checkpoint(
        history.groupBy(utc.day("timestamp").alias("day"), failed_user).agg(*_counts())
    )
    start_day = F.min("day").over(Window.partitionBy("incident"))
    days = _incident_days(counts, lift).withColumn("start_day", start_day)
    # Safe to broadcast: at most one row per calendar day.
    return counts.dropna().join(broadcast(days), "day").select("start_day", "user_id")


def systemic_or_user_failures(
    history: DataFrame, lift: Fraction = INCIDENT_LIFT
) -> DataFrame:
    """Classify users with failures by whether they failed during incidents, outside, or both."""
    counts = checkpoint(
        history.groupBy("user_id", utc.day("timestamp").alias("day")).agg(*_counts())
    )
    is_normal_day = isnull("incident")
    classification = (
        when(col("calm_failures") == 0, "systemic")
        .when(col("incident_failures") == 0, "user_specific")
        .otherwise("mixed")
    )
    # Safe to broadcast: at most one row per calendar day.
    return (
        counts.join(broadcast(_incident_days(counts, lift)), "day", "left")
        .groupBy("user_id")
        .agg(
            F.sum(when(~is_normal_day, col("failed")).otherwise(0)).alias(
                "incident_failures"
            ),
            F.sum(when(is_normal_day, col("failed")).otherwise(0)).alias(
                "calm_failures"
            ),
            F.sum(when(is_normal_day, col("transactions")).otherwise(0)).alias(
                "calm_transactions"
            ),
        )
        .filter("incident_failures + calm_failures > 0")
        .withColumns(
            {
                "calm_failure_rate": try_divide("calm_failures", "calm_transactions"),
                "verdict": classification,
            }
        )
    )


def cause_patterns(
    history: DataFrame,
    attributes: Sequence[str] = PATTERN_ATTRIBUTES,
    min_lift: Fraction = Fraction(3, 2),
    min_support: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Find combinations of attribute values whose failure rate is well above the overall rate.

    A pattern is kept if it covers at least ``min_support`` of all failures and reaches
    ``min_lift``. Attributes that are not part of the pattern are null.
    """
    has_no_null_keys = reduce(
        and_, ((grouping(name) == 1) | isnotnull(name) for name in attributes)
    )
    # Pre-aggregate before the cube expands each row into every grouping set.
    patterns = checkpoint(
        history.groupBy(*attributes)
        .agg(*_counts())
        .cube(*attributes)
        .agg(
            *_summed_counts(),
            has_no_null_keys.alias("is_pattern"),
            (grouping_id() == 2 ** len(attributes) - 1).alias("is_whole"),
        )
        .filter("is_pattern")
    )
    grand_total = (
        patterns.filter("is_whole").select(struct("transactions", "failed")).scalar()
    )
    total_failed = col("whole.failed")
    total_transactions = col("whole.transactions")
    failure_rate = col("failed") / col("transactions")
    return (
        patterns.filter("NOT is_whole")
        .withColumn("whole", grand_total)
        .filter(
            col("failed") * min_support.denominator
            >= total_failed * min_support.numerator
        )
        .filter(_has_lift(min_lift, total_failed, total_transactions))
        .select(
            *attributes,
            "transactions",
            "failed",
            failure_rate.alias("failure_rate"),
            (failure_rate / (total_failed / total_transactions)).alias("lift"),
        )
    )
