"""Service telemetry derived from the logs: runtime statistics, metrics and payload schema drift.

As in the other operators, rows are deduplicated by source file and record number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
    zip_with,
)

from ledgerlog.functions import strict_json, utc
from ledgerlog.functions.text import pushdown_barrier, first_capture
from ledgerlog.operators.lookup import lookup_join
from ledgerlog.operators.records import RECORD_KEY
from ledgerlog.operators.running import with_running_columns
from ledgerlog.workspace import checkpoint

# Patterns for the fields of a REPORT line. The leading "Duration" is parsed as part of the header.
DURATION = r"\A: ([0-9]+(?:\.[0-9]+)?) ms"
BILLED_DURATION = r"Billed Duration: ([0-9]+) ms"
MEMORY_USED = r"Max Memory Used: ([0-9]+) MB"
COLD_START = "Init Duration:"

# The start marker of a transaction payload, and the pattern for one of its key-value lines.
PAYLOAD_PREFIX = "transaction: {"
PAYLOAD_ENTRY = r"(?md)^    ([A-Za-z]+): (.*?),?$"


def runtime_profile(
    records: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return daily requests, cold starts, exact duration percentiles, billed ms and peak memory."""
    message = col("message")
    histogram = (
        records.filter(
            (col("category") == "REPORT") & isnotnull("time") & message.rlike(DURATION)
        )
        .select(
            *RECORD_KEY,
            utc.day("time").alias("day"),
            first_capture(message, DURATION).cast("double").alias("duration"),
            first_capture(message, BILLED_DURATION).try_cast("bigint").alias("billed"),
            first_capture(message, MEMORY_USED).try_cast("bigint").alias("memory"),
            message.contains(COLD_START).alias("is_cold"),
        )
        .distinct()
        .groupBy("day", "duration")
        .agg(
            count("*").alias("reports"),
            count_if("is_cold").alias("cold_starts"),
            F.sum("billed").alias("billed"),
            F.max("memory").alias("memory"),
        )
    )
    ranked = with_running_columns(
        histogram, ["day"], ["duration"], totals={"rank": col("reports")}
    )
    daily_counts = ranked.groupBy("day").agg(F.sum("reports").alias("day_size"))

    def percentile(percent: int) -> Column:
        reaches_percentile = col("rank") * 100 >= col("day_size") * percent
        return F.min(when(reaches_percentile, col("duration"))).alias(f"p{percent}_ms")

    # Safe to broadcast: there is only one row per calendar day.
    return (
        ranked.join(broadcast(daily_counts), "day")
        .groupBy("day")
        .agg(
            F.sum("reports").alias("reports"),
            F.sum("cold_starts").alias("cold_starts"),
            *map(percentile, percentiles),
            F.sum("billed").alias("billed_ms"),
            F.max("memory").alias("max_memory_mb"),
        )
    )


def _metric_readings(document: Column) -> Column:
    """Extract the metrics declared under ``meta.metrics`` that have a numeric value."""

    def get_nested_member(value: Column, key: str) -> Column:
        return strict_json.member(strict_json.member_as_object(value), key)

    declared_metrics = strict_json.member_as_list(
        get_nested_member(strict_json.member(document, "meta"), "metrics")
    )
    metric_names = transform(
        declared_metrics,
        lambda entry: strict_json.member_as_string(get_nested_member(entry, "name")),
    )
    readings = transform(
        array_distinct(metric_names),
        lambda name: struct(
            name.alias("metric"),
            strict_json.member_as_number(strict_json.member(document, name)).alias(
                "value"
            ),
        ),
    )
    return F.filter(readings, lambda reading: reading["value"].isNotNull())


def metric_documents(records: DataFrame) -> DataFrame:
    """Parse each logged metric document into a row with its day, validity, service and readings."""
    # Reassemble the JSON: header parsing stores the text before the first space as the category.
    json_text = concat_ws(" ", "category", "message")
    document = col("document")
    return (
        records.filter(isnotnull("time") & col("category").startswith("{"))
        .withColumn("document", pushdown_barrier(strict_json.parse_members(json_text)))
        .select(
            *RECORD_KEY,
            utc.day("time").alias("day"),
            document.isNotNull().alias("is_valid"),
            strict_json.member_as_string(strict_json.member(document, "service")).alias(
                "service"
            ),
            _metric_readings(document).alias("readings"),
        )
        .distinct()
    )


def metric_totals(documents: DataFrame) -> DataFrame:
    """Aggregate ``metric_documents`` readings (count, sum, max) by day, service and metric."""
    return (
        documents.select("day", "service", inline("readings"))
        .groupBy("day", "service", "metric")
        .agg(
            count("*").alias("readings"),
            F.sum("value").alias("total"),
            F.max("value").alias("peak"),
        )
    )


def metric_coverage(documents: DataFrame) -> DataFrame:
    """Count all and invalid ``metric_documents`` per day. The metric totals omit invalid ones."""
    return documents.groupBy("day").agg(
        count("*").alias("documents"),
        count_if(~col("is_valid")).alias("invalid_documents"),
    )


def _describe_entry(key: Column, value: Column) -> Column:
    value_kind = (
        when(value.startswith("'"), "text")
        .when(value.isin("true", "false"), "boolean")
        .when(value.isin("null", "undefined"), "missing")
        .when(value.startswith("-"), "negative")
        .when(value.rlike(r"\A[0-9]+\z"), "whole")
        .when(value.rlike(r"\A[0-9]"), "fraction")
        .otherwise("other")
    )
    return struct(key.alias("payload_key"), value_kind.alias("value_kind"))


def payload_key_drift(records: DataFrame) -> DataFrame:
    """Compute the monthly share of transaction payloads containing each key and value type."""
    keys, values = (
        regexp_extract_all("message", lit(PAYLOAD_ENTRY), group) for group in (1, 2)
    )
    schema_counts = checkpoint(
        records.filter(isnotnull("time") & col("message").contains(PAYLOAD_PREFIX))
        .select(
            *RECORD_KEY,
            utc.month("time").alias("month"),
            array_distinct(zip_with(keys, values, _describe_entry)).alias("entries"),
        )
        .distinct()
        .groupBy("month", "entries")
        .agg(count("*").alias("payloads"))
    )
    entry_counts = (
        schema_counts.select("month", "payloads", inline("entries"))
        .groupBy("month", "payload_key", "value_kind")
        .agg(F.sum("payloads").alias("payloads"))
    )
    monthly_counts = schema_counts.groupBy("month").agg(
        F.sum("payloads").alias("month_size")
    )
    return lookup_join(entry_counts, monthly_counts, ["month"], "inner").select(
        *entry_counts.columns, (col("payloads") / col("month_size")).alias("share")
    )
