"""Predict which transactions will end in a sync failure.

Failures are concentrated in users whose balances have diverged and in hours when the service is
degraded, so the features cover the user's history and recent service health. All are computed as
of the start of the transaction's request. Transactions in a request fail together, so this
prevents target leakage from the same request.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    isnull,
    lit,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from ledgerlog.functions import money, utc
from ledgerlog.models.classifier import Classifier
from ledgerlog.operators.lookup import lookup_join
from ledgerlog.operators.running import with_running_columns
from ledgerlog.workspace import checkpoint

_ATTRIBUTES = ("type", "source", "action", "currency", "update_payment_balance")
_RECENT_HOURS = (3, 24)
FEATURES = (
    *_ATTRIBUTES,
    "user_odds",
    "user_experience",
    "last_outcome",
    *(f"service_odds_{hours}h" for hours in _RECENT_HOURS),
)


def _log_odds(failed_count: Column, total_count: Column) -> Column:
    """Return the log odds of failure, smoothed towards a prior rate of 1/6 for small samples."""
    failed_count = zeroifnull(failed_count)
    total_count = zeroifnull(total_count)
    return log((failed_count + 1) / (total_count - failed_count + 5))


def _service_health(history: DataFrame) -> DataFrame:
    """Compute the log odds of failure over the hours preceding each hour with transactions.

    The unpartitioned windows process only one row per calendar hour.
    """
    hour = utc.period_number("timestamp", utc.SECONDS_PER_HOUR)
    hourly_counts = history.groupBy(hour.alias("hour")).agg(
        count("*").alias("transactions"), count_if("failed").alias("failed")
    )
    odds_columns = []
    for hours in _RECENT_HOURS:
        window = Window.orderBy("hour").rangeBetween(-hours, -1)
        recent_odds = _log_odds(
            F.sum("failed").over(window), F.sum("transactions").over(window)
        )
        odds_columns.append(recent_odds.alias(f"service_odds_{hours}h"))
    return hourly_counts.select("hour", *odds_columns)


def build_failure_examples(history: DataFrame) -> DataFrame:
    """Return each transaction's ``id``, ``timestamp``, ``failed`` label and ``FEATURES``."""
    # Treat a transaction without a request id as its own request, to avoid skew on null keys.
    request_key = struct(
        "request_id", when(isnull("request_id"), col("id")).alias("id")
    )
    history = checkpoint(
        history.select(
            "id",
            "user_id",
            request_key.alias("request"),
            "timestamp",
            "failed",
            *_ATTRIBUTES,
            (money.balance_gap() != 0).alias("left_gap"),
        )
    )
    request_starts = history.groupBy("request").agg(F.min("timestamp").alias("began"))
    prediction_events = lookup_join(
        history, request_starts, ["request"], "inner"
    ).select(
        "user_id",
        "id",
        col("began").alias("moment"),
        lit(False).alias("is_outcome"),
        struct("timestamp", "failed", *_ATTRIBUTES).alias("case"),
    )
    outcome_events = history.select(
        "user_id",
        "id",
        col("timestamp").alias("moment"),
        lit(True).alias("is_outcome"),
        "failed",
        "left_gap",
    )
    enriched_events = with_running_columns(
        prediction_events.unionByName(outcome_events, allowMissingColumns=True),
        ["user_id"],
        ["moment", "is_outcome", "id"],
        totals={
            "seen": col("is_outcome").cast("int"),
            "seen_failed": col("failed").cast("int"),
        },
        previous={"last_failed": col("failed"), "gap_is_open": col("left_gap")},
    )
    examples = enriched_events.filter("NOT is_outcome").select(
        "id",
        "case.*",
        _log_odds(col("seen_failed"), col("seen")).alias("user_odds"),
        log1p("seen").alias("user_experience"),
        format_string("failed %s, gap %s", "last_failed", "gap_is_open").alias(
            "last_outcome"
        ),
        utc.period_number("moment", utc.SECONDS_PER_HOUR).alias("hour"),
    )
    return lookup_join(examples, _service_health(history), ["hour"], "inner").drop(
        "hour"
    )


def predict_sync_failure(
    history: DataFrame, train_before: date, model_dir: str
) -> DataFrame:
    """Train on transactions before the UTC date ``train_before`` and score the rest."""
    classifier = Classifier(FEATURES, "failed", model_dir)
    scored = classifier.train_and_test(
        build_failure_examples(history), utc.day("timestamp") < train_before
    )
    return scored.select("id", "failed", "score")
