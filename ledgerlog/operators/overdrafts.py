"""Overdrafts: when they happened, how long they lasted, and what led up to them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from ledgerlog.functions import money, utc
from ledgerlog.functions.ordering import nulls_last
from ledgerlog.operators.intervals import Intervals, overlap_join
from ledgerlog.operators.ledger import HISTORY_ORDER
from ledgerlog.operators.lookup import lookup_join
from ledgerlog.operators.running import with_running_columns
from ledgerlog.workspace import checkpoint


def events(ledger: DataFrame) -> DataFrame:
    """Return transactions that left a negative balance, with the overdraft's side and depth."""
    payment_overdrawn = col("payment_balance") < 0
    subscription_overdrawn = col("new_balance") < 0
    side = (
        when(payment_overdrawn & subscription_overdrawn, "both")
        .when(payment_overdrawn, "payment")
        .otherwise("subscription")
    )
    return ledger.filter(money.is_overdrawn()).select(
        "id",
        "user_id",
        "timestamp",
        "type",
        "currency",
        "amount",
        side.alias("side"),
        money.overdraft_depth().alias("depth"),
    )


def event_request_ids(ledger: DataFrame) -> DataFrame:
    """Return the ``request_id`` of each overdraft event."""
    return ledger.filter(money.is_overdrawn()).select("request_id")


def onsets(history: DataFrame, repeated_from: int = 2) -> DataFrame:
    """Return each overdrawn user's first overdraft and sync failure counts before and after it."""
    failed_or_overdrawn = checkpoint(
        history.select(
            "user_id",
            struct(*HISTORY_ORDER).alias("place"),
            "failed",
            money.is_overdrawn().alias("overdrawn"),
        ).filter("failed OR overdrawn")
    )
    first_overdrafts = (
        failed_or_overdrawn.filter("overdrawn")
        .groupBy("user_id")
        .agg(F.min("place").alias("onset"))
    )
    failed = col("failed")
    is_after_onset = col("place") > col("onset")
    return (
        lookup_join(failed_or_overdrawn, first_overdrafts, ["user_id"], "inner")
        .groupBy(
            "user_id",
            col("onset.id").alias("onset_id"),
            col("onset.timestamp").alias("onset_time"),
        )
        .agg(
            count_if("overdrawn").alias("overdraft_count"),
            count_if(failed & ~is_after_onset).alias("failures_until_onset"),
            count_if(failed & is_after_onset).alias("failures_after_onset"),
            F.min(when(failed, col("place.timestamp"))).alias("first_failure_time"),
        )
        .withColumn(
            "after_repeated_failures", col("failures_until_onset") >= repeated_from
        )
    )


def episodes(ledger: DataFrame) -> DataFrame:
    """Group each user's consecutive overdrawn transactions into episodes with recovery times."""
    depth = col("depth")
    not_overdrawn = depth.isNull().cast("int")
    transactions = with_running_columns(
        ledger.filter(money.lowest_balance().isNotNull()).select(
            "user_id", *HISTORY_ORDER, money.overdraft_depth().alias("depth")
        ),
        ["user_id"],
        HISTORY_ORDER,
        totals={"sound_so_far": not_overdrawn},
        previous={"follows_overdraft": depth.isNotNull()},
    )
    # Gaps and islands: an episode's rows and its recovery row are all preceded by the same number
    # of non-overdrawn rows.
    runs = (
        transactions.filter(depth.isNotNull() | col("follows_overdraft"))
        .groupBy("user_id", (col("sound_so_far") - not_overdrawn).alias("run"))
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max(when(depth.isNotNull(), col("timestamp"))).alias("last_time"),
            count(depth).alias("transactions"),
            F.max(depth).alias("max_depth"),
            F.max(when(depth.isNull(), col("timestamp"))).alias("recovered_time"),
        )
    )
    return with_running_columns(
        runs, ["user_id"], ["run"], totals={"episode_no": lit(1)}
    ).select(
        "user_id",
        "episode_no",
        "start_time",
        "last_time",
        "transactions",
        "max_depth",
        "recovered_time",
    )


def overdraft_gap_overlaps(
    gap_intervals: DataFrame, user_episodes: DataFrame
) -> DataFrame:
    """Return the intervals where a user's ``gap_spells`` and overdraft ``episodes`` overlap.

    An earlier gap may have masked the overdraft; an earlier overdraft may have caused the gap.
    The end time and duration are null while both are open. Currency is not part of the join key.
    """
    gaps = gap_intervals.select(
        "user_id", "opened_by", "currency", "opened_at", "repaired_at"
    )
    overdrafts = user_episodes.select(
        "user_id", "episode_no", "start_time", "recovered_time"
    )
    began_first = (
        when(col("opened_at") < col("start_time"), "gap")
        .when(col("opened_at") > col("start_time"), "overdraft")
        .otherwise("together")
    )
    return overlap_join(
        Intervals(gaps, "opened_at", "repaired_at"),
        Intervals(overdrafts, "start_time", "recovered_time"),
        ["user_id"],
    ).select(
        "user_id",
        col("opened_by").alias("gap_id"),
        "currency",
        "episode_no",
        "overlap_start",
        "overlap_end",
        utc.millis_between("overlap_start", "overlap_end").alias("overlap_ms"),
        began_first.alias("began_first"),
    )


def preceding_sync_errors(ledger: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """Match each overdraft to the user's latest sync error strictly before it, if any.

    This as-of join unions both inputs into one timeline, which avoids pairing each overdraft with
    all of its user's errors.
    """
    tie_break = nulls_last(
        "request_id", "subscription_balance", "payment_balance", "gap", "time"
    )
    errors = (
        sync_errors.filter(isnotnull("time"))
        .withColumn("gap", money.reported_gap())
        .groupBy("user_id", col("time").alias("timestamp"))
        .agg(F.min(tie_break).alias("error"))
    )
    overdrafts = events(ledger).select("id", "user_id", "timestamp", "depth")
    # Errors have a null id, so they sort after overdrafts with the same timestamp.
    timeline = with_running_columns(
        overdrafts.unionByName(errors, allowMissingColumns=True),
        ["user_id"],
        ["timestamp", asc_nulls_last("id")],
        previous={"latest": col("error")},
    )
    return timeline.filter(isnotnull("id")).select(
        *overdrafts.columns,
        col("latest.time").alias("error_time"),
        col("latest.request_id").alias("error_request_id"),
        col("latest.gap").alias("error_gap"),
        utc.millis_between("latest.time", "timestamp").alias("lag_ms"),
    )


def _exposure_change(state: Column, sign: int) -> Column:
    return struct(
        money.reporting_currency(state["currency"]).alias("currency"),
        when(state["depth"].isNotNull(), sign).otherwise(0).alias("users"),
        (state["depth"] * sign).alias("amount"),
    )


def daily_exposure(ledger: DataFrame) -> DataFrame:
    """Compute the end-of-day overdrawn user count and total amount owed, per currency.

    A user's state carries forward until their next transaction. Instead of forward-filling it to
    every day, each new state emits deltas that add it and reverse the previous one, and the deltas
    are summed cumulatively by date. Each window partition has at most one row per day.
    """
    state = struct(*HISTORY_ORDER, "currency", money.overdraft_depth().alias("depth"))
    closing_states = (
        ledger.groupBy("user_id", utc.day("timestamp").alias("day"))
        .agg(F.max(state).dropFields(*HISTORY_ORDER).alias("standing"))
        .withColumn(
            "before", lag("standing").over(Window.partitionBy("user_id").orderBy("day"))
        )
    )
    deltas = array(
        _exposure_change(col("standing"), 1), _exposure_change(col("before"), -1)
    )
    daily_deltas = checkpoint(
        closing_states.select("day", inline(deltas))
        .groupBy("currency", "day")
        .agg(F.sum("users").alias("users"), money.total("amount").alias("amount"))
    )
    currency_window = Window.partitionBy("currency").orderBy("day")
    last_day = daily_deltas.agg(F.max("day")).scalar()
    unchanged_until = coalesce(date_sub("next_change", 1), last_day)
    return (
        daily_deltas.select(
            "currency",
            "day",
            lead("day").over(currency_window).alias("next_change"),
            F.sum("users").over(currency_window).alias("overdrawn_users"),
            F.sum("amount").over(currency_window).alias("exposure"),
        )
        .filter("overdrawn_users > 0")
        .withColumn("days", sequence("day", unchanged_until))
        .select(explode("days").alias("day"), "currency", "overdrawn_users", "exposure")
    )
