"""Sessionize each user's sync errors into failure sessions separated by an inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    least,
    lit,
)

from ledgerlog.functions import utc

GAP_SECONDS = 48 * utc.SECONDS_PER_HOUR


def as_sessions(sync_errors: DataFrame) -> DataFrame:
    """Convert each timestamped sync error into a single-event session."""
    is_negative = least("subscription_balance", "payment_balance") < 0
    return sync_errors.filter(isnotnull("time")).select(
        "user_id",
        col("time").alias("first_time"),
        col("time").alias("last_time"),
        lit(1).cast("bigint").alias("error_count"),
        coalesce(is_negative, lit(False)).alias("went_negative"),
    )


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        sessions.withColumn("group", group_key)
        .groupBy("user_id", "group")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("error_count").alias("error_count"),
            bool_or("went_negative").alias("went_negative"),
        )
        .drop("group")
    )


def merge_sessions(sessions: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Merge a user's sessions that overlap or are at most ``gap_seconds`` apart."""
    # Sessions that start in the same gap-sized time bucket always merge. Pre-aggregating them
    # limits the window to one row per bucket, however many errors a user has.
    buckets = _aggregate_sessions(
        sessions, utc.period_number("first_time", gap_seconds)
    )
    user_window = Window.partitionBy("user_id").orderBy("first_time")
    prev_end = F.max("last_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        utc.micros_between(prev_end, "first_time") > gap_seconds * utc.MICROS_PER_SECOND
    )
    return _aggregate_sessions(
        buckets.withColumn("follows_pause", is_new_session),
        count_if("follows_pause").over(user_window),
    )
