"""Monthly error counts, spike detection and error signatures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lead,
    lit,
    regexp_replace,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from ledgerlog.functions import utc
from ledgerlog.functions.text import first_line

# (pattern, placeholder) pairs that mask the variable parts of a message to form its signature.
# The masks are applied in this order.
SIGNATURE_MASKS = (
    (r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", "<id>"),
    (r"'[^']*'", "<text>"),
    (r"-?[0-9]+(?:\.[0-9]+)?(?:e[+-][0-9]+)?", "<n>"),
)


def errors_over_time(errors: DataFrame) -> DataFrame:
    """Count all errors per UTC month. Supports streaming DataFrames."""
    return (
        errors.filter(isnotnull("time"))
        .groupBy(utc.month_start("time").alias("month"))
        .agg(count("*").alias("error_count"))
        .withColumn("month", utc.month_label("month"))
    )


def monthly_spikes(
    errors: DataFrame, z_threshold: float = 3.0, min_months: int = 3
) -> DataFrame:
    """Flag monthly spikes against the mean and standard deviation of all preceding months.

    Months without errors count as 0. The baseline is null until ``min_months`` have passed.
    """
    month_window = Window.orderBy("month")
    months_to_next = utc.months_between("month", lead("month").over(month_window))
    month_offset = col("ahead")
    monthly_counts = (
        errors_over_time(errors)
        .withColumn("month", col("month").cast("date"))
        .withColumn("span", coalesce(months_to_next, lit(1)))
        .withColumn("ahead", explode(sequence(lit(0), col("span") - 1)))
        .select(
            add_months("month", month_offset).alias("month"),
            when(month_offset == 0, col("error_count"))
            .otherwise(0)
            .alias("error_count"),
        )
    )
    prior_months = month_window.rowsBetween(Window.unboundedPreceding, -1)
    has_baseline = count("*").over(prior_months) >= min_months
    excess = col("error_count") - col("baseline_mean")
    stddev = col("baseline_deviation")
    return monthly_counts.withColumns(
        {
            "baseline_mean": when(has_baseline, avg("error_count").over(prior_months)),
            "baseline_deviation": when(
                has_baseline, stddev_samp("error_count").over(prior_months)
            ),
        }
    ).withColumns(
        {
            "month": utc.month_label("month"),
            "z_score": try_divide(excess, stddev),
            "is_spike": coalesce(excess > stddev * z_threshold, lit(False)),
        }
    )


def group_by_signature(errors: DataFrame) -> DataFrame:
    """Group errors by their first line, with ids, quoted text and numbers masked."""
    signature = first_line(col("message"))
    for pattern, mask in SIGNATURE_MASKS:
        signature = regexp_replace(signature, pattern, mask)
    return errors.groupBy(signature.alias("signature")).agg(
        count("*").alias("error_count"),
        count_distinct("request_id").alias("requests"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
