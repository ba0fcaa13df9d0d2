"""Approximate and model-based queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlog.models import (
    anomalies,
    forecast,
    overdraft_risk,
    segments,
    sync_failure,
    templates,
)
from ledgerlog.operators import incidents, sketches
from ledgerlog.queries.inputs import Inputs
from ledgerlog.sinks.reports import write_report
from ledgerlog.workspace import new_scratch_dir

# Models are trained on data before this date and evaluated on data from this date onward.
HOLDOUT_START_DATE = date(2024, 6, 1)

# Overdraft labels come from the following month, so this holdout starts one month earlier.
RISK_HOLDOUT_START_DATE = date(2024, 5, 1)


def approx_affected_users(
    spark: SparkSession, data_dir: str, *, output_dir: str = ""
) -> DataFrame:
    """Estimate distinct users and requests with sync errors from stored daily sketches."""
    output_dir = output_dir or new_scratch_dir(spark, "sketches")
    summaries_df = sketches.daily_summaries(Inputs(spark, data_dir).signed_sync_errors)
    stored_df = write_report(summaries_df, output_dir, "daily_summaries")
    return sketches.affected_users(stored_df)


def approx_shared_incident_users(
    spark: SparkSession, data_dir: str, *, output_dir: str = ""
) -> DataFrame:
    """Estimate the user overlap of each pair of incidents from one stored sketch per incident."""
    output_dir = output_dir or new_scratch_dir(spark, "sketches")
    users_df = incidents.incident_users(Inputs(spark, data_dir).history)
    stored_df = write_report(
        sketches.incident_summaries(users_df), output_dir, "incident_summaries"
    )
    return sketches.estimate_user_overlap(stored_df)


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the gap between the two balances, per currency and month."""
    return sketches.gap_quantiles(Inputs(spark, data_dir).ledger)


def approx_frequent_error_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users who account for a large share of all sync errors."""
    return sketches.frequent_error_users(Inputs(spark, data_dir).signed_sync_errors)


def predict_sync_failure(
    spark: SparkSession, data_dir: str, *, output_dir: str = ""
) -> DataFrame:
    """Predict the probability of a sync failure for each held-out transaction."""
    output_dir = output_dir or new_scratch_dir(spark, "sync-failure")
    history_df = Inputs(spark, data_dir).history
    return sync_failure.predict_sync_failure(history_df, HOLDOUT_START_DATE, output_dir)


def predict_overdraft_risk(
    spark: SparkSession, data_dir: str, *, output_dir: str = ""
) -> DataFrame:
    """Predict the probability of an overdraft next month for each held-out user and month."""
    output_dir = output_dir or new_scratch_dir(spark, "overdraft-risk")
    history_df = Inputs(spark, data_dir).history
    return overdraft_risk.predict_overdraft_risk(
        history_df, RISK_HOLDOUT_START_DATE, output_dir
    )


def segment_subscribers(
    spark: SparkSession, data_dir: str, *, output_dir: str = ""
) -> DataFrame:
    """Cluster subscribers into five behavioural segments and write a segment profile report."""
    output_dir = output_dir or new_scratch_dir(spark, "segments")
    segmented_df = segments.segment_subscribers(Inputs(spark, data_dir).history)
    write_report(segments.segment_profiles(segmented_df), output_dir, "profiles")
    return segmented_df


def forecast_daily_errors(
    spark: SparkSession, data_dir: str, *, output_dir: str = ""
) -> DataFrame:
    """Return actual and forecast error counts per held-out day and write an accuracy report."""
    output_dir = output_dir or new_scratch_dir(spark, "forecast")
    forecasts_df = forecast.forecast_daily_errors(
        Inputs(spark, data_dir).errors, HOLDOUT_START_DATE
    )
    write_report(forecast.evaluate_forecasts(forecasts_df), output_dir, "quality")
    return forecasts_df.drop("week_before")


def learn_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine message templates from the log records and flag rare and new ones."""
    return templates.learn_templates(Inputs(spark, data_dir).records)


def score_unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's anomaly score against its user and currency baselines."""
    return anomalies.score_unusual_transactions(Inputs(spark, data_dir).ledger)
