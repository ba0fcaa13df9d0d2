"""Reconstruct service requests from their log records.

A record table may contain duplicates; rows with the same file and record number count once.
Messages are reduced to a few flags before deduplication to avoid shuffling log text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    sequence,
    struct,
    substr,
    when,
)

from ledgerlog.functions import messages
from ledgerlog.functions.ordering import nulls_last
from ledgerlog.functions.text import first_line
from ledgerlog.operators.lookup import broadcast_if_small, lookup_join
from ledgerlog.operators.records import RECORD_KEY
from ledgerlog.operators.running import with_position, with_running_columns

QUEUE_ITEM_PREFIX = "Handling queue item "


def request_summaries(records: DataFrame) -> DataFrame:
    """Return one row per request with record, transaction and error counts and its status."""
    category = col("category")
    count_conditions = {
        "start_count": category == "START",
        "end_count": category == "END",
        "transaction_count": messages.is_transaction(),
        "error_count": messages.is_error(),
    }
    status = (
        when(col("start_count") == 0, "no_start")
        .when(col("end_count") < col("start_count"), "unfinished")
        .when(col("start_count") > 1, "retried")
        .otherwise("complete")
    )
    return (
        records.select(
            *RECORD_KEY,
            coalesce("req_id", "secondary_req_id").alias("request_id"),
            "time",
            *(cond.alias(name) for name, cond in count_conditions.items()),
        )
        .filter(isnotnull("request_id"))
        .distinct()
        .groupBy("request_id")
        .agg(
            count("*").alias("record_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            *(count_if(name).alias(name) for name in count_conditions),
        )
        .withColumn("status", status)
    )


def queue_item_outcomes(records: DataFrame) -> DataFrame:
    """Return one row per queue item delivery, with the transaction and errors that followed it."""
    message = col("message")
    is_item_start = message.startswith(QUEUE_ITEM_PREFIX)
    item_id = substr(first_line(message), lit(len(QUEUE_ITEM_PREFIX) + 1))
    events = (
        records.filter(isnotnull("secondary_req_id"))
        .filter(is_item_start | messages.is_transaction() | messages.is_error())
        .select(
            *RECORD_KEY,
            col("secondary_req_id").alias("request_id"),
            when(is_item_start, item_id).alias("item_id"),
            messages.payload_text("id").alias("transaction_id"),
            messages.is_error().alias("is_error"),
            (messages.is_error() & messages.is_sync_error(signed=True)).alias(
                "is_sync_error"
            ),
        )
        .distinct()
    )
    start_record_no = when(isnotnull("item_id"), col("record_no"))
    transaction_record_no = when(isnotnull("transaction_id"), col("record_no"))
    outcome = (
        when(bool_or("is_sync_error"), "out_of_sync")
        .when(bool_or("is_error"), "error")
        .when(count("transaction_id") > 0, "synced")
        .otherwise("skipped")
    )
    return (
        with_running_columns(
            events,
            ["source_file", "request_id"],
            ["record_no"],
            previous={"opened_at": start_record_no},
        )
        .withColumn("opened_at", coalesce(start_record_no, "opened_at"))
        .filter(isnotnull("opened_at"))
        .groupBy("source_file", "opened_at", "request_id")
        .agg(
            F.max("item_id").alias("item_id"),
            min_by("transaction_id", transaction_record_no).alias("transaction_id"),
            count_if("is_error").alias("error_count"),
            outcome.alias("outcome"),
        )
        .withColumnRenamed("opened_at", "record_no")
    )


def fill_missing_request_ids(records: DataFrame) -> DataFrame:
    """Return records with no request id, each attributed to the request active in its file."""
    is_orphan = isnull("req_id") & isnull("secondary_req_id")
    is_marker = col("category").isin("START", "END", "REPORT")
    active_request_id = when(col("category") == "START", col("req_id")).alias(
        "request_id"
    )
    events = (
        records.filter(is_orphan | is_marker)
        .select(
            *RECORD_KEY,
            "time",
            is_orphan.alias("is_orphan"),
            (is_orphan & messages.is_error()).alias("is_error"),
            when(is_marker, struct(active_request_id)).alias("marker"),
        )
        .distinct()
    )
    return (
        with_running_columns(
            events, ["source_file"], ["record_no"], previous={"nearest": col("marker")}
        )
        .filter("is_orphan")
        .select(*RECORD_KEY, "time", "nearest.request_id", "is_error")
    )


def error_context(records: DataFrame, context_size: int = 3) -> DataFrame:
    """Return each error with up to ``context_size`` records before and after it in its file."""
    flags = records.select(
        *RECORD_KEY, messages.is_error().alias("is_error")
    ).distinct()
    positions = with_position(flags, RECORD_KEY, "place")
    context_positions = (
        positions.filter("is_error")
        .withColumn(
            "distance", explode(sequence(lit(-context_size), lit(context_size)))
        )
        .select(
            "source_file",
            col("record_no").alias("error_record_no"),
            "distance",
            (col("place") + col("distance")).alias("place"),
        )
    )
    detail_cols = ("time", "level", "message")
    context_keys = broadcast_if_small(
        context_positions.join(positions, ["source_file", "place"])
    )
    # Deduplicate last, when only the messages near an error remain.
    return (
        lookup_join(
            records.select(*RECORD_KEY, *detail_cols), context_keys, RECORD_KEY, "inner"
        )
        .select("source_file", "error_record_no", "distance", "record_no", *detail_cols)
        .distinct()
    )


def error_rate_by_version(records: DataFrame) -> DataFrame:
    """Compute the fraction of requests with an error, by the service version they started on."""
    starts = records.filter(col("category") == "START").select(
        col("req_id").alias("request_id"), nulls_last("time", "ver").alias("start")
    )
    errors = records.filter(messages.is_error()).select(
        col("secondary_req_id").alias("request_id"),
        messages.is_sync_error(signed=True).alias("out_of_sync"),
    )
    requests = (
        starts.unionByName(errors, allowMissingColumns=True)
        .filter(isnotnull("request_id"))
        .groupBy("request_id")
        .agg(F.min("start").alias("start"), bool_or("out_of_sync").alias("out_of_sync"))
        .filter(isnotnull("start"))
    )
    return (
        requests.groupBy("start.ver")
        .agg(
            count("*").alias("requests"),
            F.min("start.time").alias("first_seen"),
            F.max("start.time").alias("last_seen"),
            count("out_of_sync").alias("failing_requests"),
            count_if("out_of_sync").alias("out_of_sync_requests"),
        )
        .withColumn("error_rate", col("failing_requests") / col("requests"))
    )
