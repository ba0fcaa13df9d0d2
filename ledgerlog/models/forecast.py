"""One-day-ahead forecasts of the daily error count.

A forecast is a day-of-week seasonal factor times a level. The level is the trailing four-week
median, which is robust to incidents, plus an autoregressive term for the previous day. Its
coefficient is fitted separately for normal days and days after a spike, since incidents tend to
persist. Every step after the daily aggregation operates on one row per calendar day.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    struct,
    weekday,
    when,
    zeroifnull,
)

from ledgerlog.functions import utc
from ledgerlog.workspace import checkpoint

LEVEL_DAYS = 28

# Grid search candidates for the coefficient on the previous day's deviation from the level.
AUTOREGRESSION_GRID = [step / 10 for step in range(11)]

# Round to this precision so that floating-point summation order cannot change a forecast.
_DECIMAL_PLACES = 6


def _daily_counts(errors: DataFrame, forecast_start: date) -> DataFrame:
    """Count errors per day, zero-filled from ``forecast_start`` or earlier to the last error."""
    counted_day = col("counted_day")
    gap_start = date_add(lag(counted_day).over(Window.orderBy(counted_day)), 1)
    calendar_start = least(counted_day, lit(forecast_start))
    error_count = when(col("day") == counted_day, col("errors")).otherwise(0)
    return (
        errors.filter(isnotnull("time"))
        .groupBy(utc.day("time").alias("counted_day"))
        .agg(F.count("*").alias("errors"))
        .withColumn("since", coalesce(gap_start, calendar_start))
        .withColumn("day", explode(sequence("since", counted_day)))
        .select("day", error_count.alias("error_count"))
        .withColumn("is_training", col("day") < forecast_start)
    )


def _with_predictors(daily_counts: DataFrame) -> DataFrame:
    """Add the fitted day-of-week ``factor`` and lagged features from preceding days."""
    count = col("error_count")
    level = col("level")
    day_window = Window.orderBy("day")
    weekday_window = Window.partitionBy(weekday("day"))
    global_window = Window.partitionBy()
    # Averaging square roots limits the effect of a single outlier on its weekday's factor.
    sqrt_count = when(col("is_training"), sqrt(count + 0.25))
    factor = (
        avg(sqrt_count).over(weekday_window) / avg(sqrt_count).over(global_window)
    ) ** 2
    adjusted = count / col("factor")
    rolling_median = percentile(adjusted, 0.5).over(
        day_window.rowsBetween(-LEVEL_DAYS, -1)
    )
    return (
        daily_counts.withColumn(
            "factor", F.round(coalesce(factor, lit(1.0)), _DECIMAL_PLACES)
        )
        .withColumn("level", zeroifnull(rolling_median))
        .withColumn("departure", zeroifnull(lag(adjusted).over(day_window)) - level)
        .withColumn("after_surge", col("departure") > level + 2 * sqrt(level + 1))
        .withColumn("week_before", lag(count, 7, 0).over(day_window))
    )


def forecast_daily_errors(errors: DataFrame, forecast_start: date) -> DataFrame:
    """Fit on dates before ``forecast_start`` and forecast each remaining date one day ahead.

    The output includes ``forecast``, ``residual`` and ``week_before``, the count seven days earlier.
    """
    daily_features = checkpoint(_with_predictors(_daily_counts(errors, forecast_start)))
    adjusted_level = col("level") + zeroifnull("carry_over") * col("departure")
    forecast = F.round(
        col("factor") * greatest(adjusted_level, lit(0.0)), _DECIMAL_PLACES
    )
    residual = col("error_count") - forecast
    coefficients = (
        daily_features.filter("is_training")
        .withColumn("carry_over", explode(lit(AUTOREGRESSION_GRID)))
        .groupBy("after_surge", "carry_over")
        .agg(F.round(F.sum(F.abs(residual)), _DECIMAL_PLACES).alias("miss"))
        .groupBy("after_surge")
        .agg(F.min(struct("miss", "carry_over"))["carry_over"].alias("carry_over"))
    )
    return (
        daily_features.filter("NOT is_training")
        .join(coefficients, "after_surge", "left")
        .withColumns({"forecast": forecast, "residual": residual})
        .select("day", "error_count", "forecast", "residual", "week_before")
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the MAE of the forecasts and of a weekly seasonal naive baseline."""
    return forecasts.agg(
        F.count("*").alias("days"),
        avg(F.abs("residual")).alias("forecast_error"),
        avg(F.abs(col("error_count") - col("week_before"))).alias("week_before_error"),
    )
