"""Extract transactions, errors and sync errors from log records without a shuffle.

Numbers are parsed in one of two modes. The default does not match negative numbers and truncates
balances to integers, so it misses exactly the users who are overdrawn. With ``signed=True``, the
sign, fraction and exponent are all parsed. The schema is the same in both modes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, regexp_replace, split, substring_index

from ledgerlog.functions import log_format, messages
from ledgerlog.functions.money import parse_signed_money
from ledgerlog.functions.text import pushdown_barrier
from ledgerlog.schemas import MONEY

PAYLOAD_COLUMNS = tuple(column for _, column, _ in log_format.PAYLOAD_FIELDS)
TRANSACTION_COLUMNS = (*PAYLOAD_COLUMNS, "request_id", "timestamp")
SYNC_ERROR_COLUMNS = (
    "request_id",
    "user_id",
    "subscription_balance",
    "payment_balance",
    "time",
)


def _parse_money_column(name: str, signed: bool) -> Column:
    return parse_signed_money(col(name)) if signed else col(name).try_cast(MONEY)


def with_payload(records: DataFrame, *, signed: bool = False) -> DataFrame:
    """Add a typed column per payload key, using its first value that matches the expected format."""
    value_patterns = {
        "flag": log_format.FLAG,
        "balance": log_format.SIGNED_NUMBER if signed else log_format.WHOLE_NUMBER,
        "amount": log_format.SIGNED_NUMBER if signed else log_format.UNSIGNED_NUMBER,
    }
    captured, typed = {}, {}
    for key, column, kind in log_format.PAYLOAD_FIELDS:
        if kind == "text":
            captured[column] = messages.payload_text(key)
        else:
            captured[column] = messages.payload_value(key, value_patterns[kind])
            typed[column] = (
                col(column) == "true"
                if kind == "flag"
                else _parse_money_column(column, signed)
            )
    return records.withColumns(captured).withColumns(typed)


def transactions(
    records: DataFrame, *, signed: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one typed row per record with a transaction id, plus the columns in ``keep``."""
    return with_payload(
        records.filter(messages.is_transaction()), signed=signed
    ).select(
        *PAYLOAD_COLUMNS,
        col("secondary_req_id").alias("request_id"),
        col("time").alias("timestamp"),
        *keep,
    )


def errors(records: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """Return records at level ERROR or with the word "error", plus the columns in ``keep``."""
    return records.filter(messages.is_error()).select(
        "time", col("secondary_req_id").alias("request_id"), "message", *keep
    )


def sync_errors(
    error_records: DataFrame, *, signed: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Return errors that report both of a user's balances, plus the columns in ``keep``."""
    balances = ("subscription_balance", "payment_balance")
    # Extract all three values in one regex pass by rewriting the message to end with them,
    # quote-delimited. This is safe because none of the values can contain a quote.
    rewritten = regexp_replace(
        "message", messages.sync_error_pattern(signed) + ".*", "'$1'$2'$3"
    )
    values = split(substring_index(rewritten, "'", -3), "'")
    return (
        error_records.filter(messages.is_sync_error(signed))
        .withColumn("_values", pushdown_barrier(values))
        .withColumns(
            {name: get("_values", n) for n, name in enumerate(("user_id", *balances))}
        )
        .withColumns({name: _parse_money_column(name, signed) for name in balances})
        .select(*SYNC_ERROR_COLUMNS, *keep)
    )
