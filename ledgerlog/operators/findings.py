"""Extract the data the reports need into one narrow findings table.

Transactions and errors come from the same records. Extracting them separately would parse the logs
twice, and persisting the parsed records would store their full text. The findings table provides
both in a single pass and is much smaller to persist.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from ledgerlog.functions import messages
from ledgerlog.functions.text import pushdown_barrier
from ledgerlog.operators.extraction import PAYLOAD_COLUMNS, with_payload

# Payload fields used by the audit reports.
AUDITED_FIELDS = ("id", "type", "action", "user_id", "currency", "amount")


def extract_findings(
    records: DataFrame,
    *extra_columns: str,
    signed: bool = False,
    fields: Sequence[str] = AUDITED_FIELDS,
    also: Column | None = None,
) -> DataFrame:
    """Return one row per record that is a transaction, an error or both, plus ``extra_columns``.

    Only the payload fields in ``fields`` are extracted. Rows matching the ``also`` predicate are
    included even if they are neither transactions nor errors.
    """
    is_relevant = col("is_error") | messages.is_transaction()
    relevant_records = records.withColumn(
        "is_error", pushdown_barrier(messages.is_error())
    ).filter(is_relevant if also is None else also | is_relevant)
    return with_payload(relevant_records, signed=signed).select(
        "time",
        col("secondary_req_id").alias("request_id"),
        *fields,
        when(col("is_error"), col("message")).alias("error_message"),
        *extra_columns,
    )


def select_transactions(findings: DataFrame) -> DataFrame:
    """Select the transactions from ``findings``, with the payload fields that were extracted."""
    fields = [name for name in PAYLOAD_COLUMNS if name in findings.columns]
    return findings.filter(isnotnull("id")).select(
        *fields, "request_id", col("time").alias("timestamp")
    )


def select_errors(findings: DataFrame) -> DataFrame:
    """Select the errors from ``findings``."""
    return findings.filter(isnotnull("error_message")).select(
        "time", "request_id", col("error_message").alias("message")
    )
