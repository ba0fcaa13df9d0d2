"""Build case file entries for users affected by sync failures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from ledgerlog.functions import money
from ledgerlog.operators.extraction import SYNC_ERROR_COLUMNS
from ledgerlog.operators.lookup import lookup_join
from ledgerlog.workspace import checkpoint


def build_case_file_entries(history: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """Return sync mismatches, failed transactions and overdrafts for each user with a failure."""
    entry_kinds = array_compact(
        array(
            when(col("failed"), "failed_transaction"),
            when(money.is_overdrawn(), "overdraft"),
        )
    )
    ledger_entries = checkpoint(
        history.filter(col("failed") | money.is_overdrawn()).select(
            "user_id",
            explode(entry_kinds).alias("kind"),
            col("timestamp").alias("time"),
            "request_id",
            "id",
            "currency",
            "amount",
            col("new_balance").alias("subscription_balance"),
            "payment_balance",
        )
    )
    mismatches = (
        sync_errors.select(*SYNC_ERROR_COLUMNS)
        .distinct()
        .withColumn("kind", lit("sync_mismatch"))
    )
    affected_users = (
        ledger_entries.filter("kind = 'failed_transaction'")
        .select("user_id")
        .distinct()
    )
    entries = ledger_entries.unionByName(mismatches, allowMissingColumns=True)
    return lookup_join(entries, affected_users, ["user_id"], "semi")
