"""Maintain a table of the latest delivery of each transaction using upserts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, unix_micros, when

from ledgerlog import schemas
from ledgerlog.functions.ordering import nulls_last
from ledgerlog.functions.text import is_non_empty
from ledgerlog.operators.extraction import TRANSACTION_COLUMNS
from ledgerlog.schemas import MONEY
from ledgerlog.sinks.batches import AppendTable, UpsertTable
from ledgerlog.workspace import checkpoint

# Stored value columns, in tie-breaking order for deliveries with the same timestamp.
_VALUE_COLUMNS = (
    "request_id",
    "user_id",
    "currency",
    "amount",
    "payment_balance",
    "new_balance",
)

_SCHEMA = f"""
    id string, timestamp timestamp, request_id string, user_id string, currency string,
    amount {MONEY}, payment_balance {MONEY}, new_balance {MONEY}, outcome string, merged_in bigint
"""


def _is_mergeable() -> Column:
    return is_non_empty("id") & isnotnull("timestamp")


def latest_deliveries(transactions: DataFrame) -> DataFrame:
    """Return the latest row for each transaction, ignoring rows with no ID or no timestamp."""
    return (
        transactions.filter(_is_mergeable())
        .withColumn("age", -unix_micros("timestamp"))
        .groupBy("id")
        .agg(F.min(nulls_last("age", *_VALUE_COLUMNS, "timestamp")).alias("latest"))
        .select("id", "latest.*")
        .select("id", "timestamp", *_VALUE_COLUMNS)
    )


class LatestDeliveries:
    """The ``deliveries`` table in ``store_dir``, plus a ``quarantine`` table for rejected rows."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._table = UpsertTable(spark, f"{store_dir}/deliveries", _SCHEMA, ["id"])
        self.quarantine = AppendTable(
            spark, f"{store_dir}/quarantine", schemas.TRANSACTIONS
        )

    def merge(self, transactions: DataFrame, batch_id: int) -> None:
        """Upsert a batch: insert new transactions and update those with a strictly later timestamp.

        Only changed rows are written, and they are committed atomically. Batch IDs must increase;
        replaying one is a no-op. ``transactions`` is read twice.
        """
        self.quarantine.write(
            transactions.filter(~_is_mergeable()).select(*TRANSACTION_COLUMNS), batch_id
        )
        incoming = checkpoint(latest_deliveries(transactions))
        existing = self._table.read(only=incoming).select(
            "id", col("timestamp").alias("stored_at")
        )
        outcome = when(isnull("stored_at"), "inserted").otherwise("updated")
        changes = (
            incoming.join(existing, "id", "left")
            .filter("stored_at IS NULL OR timestamp > stored_at")
            .withColumns(
                {"outcome": outcome, "merged_in": lit(batch_id).cast("bigint")}
            )
            .drop("stored_at")
        )
        self._table.write(changes, batch_id)

    def read(self) -> DataFrame:
        """Read the table with each row's outcome in the last merge: inserted, updated or kept."""
        in_last_merge = col("merged_in") == self._table.last_id()
        outcome = when(in_last_merge, col("outcome")).otherwise("kept")
        return self._table.read().withColumn("outcome", outcome).drop("merged_in")
