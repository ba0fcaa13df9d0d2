"""Queries that build and read evidence stores for investigations.

Each call rebuilds its store. For repeated lookups, use the classes in ``ledgerlog.evidence``.
"""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlog.evidence import snapshots
from ledgerlog.evidence.message_index import MessageIndex
from ledgerlog.evidence.request_store import RequestStore
from ledgerlog.operators import overdrafts
from ledgerlog.operators.ledger import first_deliveries
from ledgerlog.queries.inputs import Inputs
from ledgerlog.session import run_concurrently
from ledgerlog.sinks.reports import write_report
from ledgerlog.streaming.base import is_on_time
from ledgerlog.workspace import new_scratch_dir

# Match slow retries, declined cards, charges that overdraw, two keywords from customer notes,
# overlong numbers, and deadlocks or dead letters.
SAVED_SEARCH_PATTERNS = (
    r"gave up after [0-9]{4} ms \(attempt [23]",
    r"(?i)card refused|gateway-error",
    r"(?s)ORDER_CHARGE.*paymentBalance: -",
    r"größe|玄関",
    r"[0-9]{20}",
    r"dead(lock|letter)",
)

YEAR_END = datetime(2024, 9, 1, tzinfo=UTC)


def fetch_request_evidence(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DataFrame | Iterable[str] | None = None,
    output_dir: str = "",
) -> DataFrame:
    """Fetch all transactions and errors for ``requests``, by default those that overdrew a user."""
    inputs = Inputs(spark, data_dir)
    store_dir = output_dir or new_scratch_dir(spark, "requests")
    store = RequestStore.write(inputs.transactions, inputs.errors, store_dir)
    return store.fetch(
        overdrafts.event_request_ids(inputs.ledger) if requests is None else requests
    ).select(
        *("request_id", "kind", "time", "loaded_at", "id", "user_id", "type", "action"),
        *(
            "currency",
            "amount",
            "payment_balance",
            "new_balance",
            "message",
            "partner_rows",
        ),
    )


def search_log_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[str] = SAVED_SEARCH_PATTERNS,
    output_dir: str = "",
) -> DataFrame:
    """Return the records matching each pattern and write each one's scan ratio to a report."""
    output_dir = output_dir or new_scratch_dir(spark, "search")
    index = MessageIndex.write(Inputs(spark, data_dir).records, f"{output_dir}/index")
    matches_df, scan_stats_df = index.search(patterns)
    write_report(scan_stats_df, output_dir, "effort")
    return matches_df


def compare_ledger_loads(
    spark: SparkSession, data_dir: str, *, output_dir: str = ""
) -> DataFrame:
    """Diff the live ledger (on-time rows only) against the year-end ledger.

    Also writes a report with the fraction of rows that had to be compared.
    """
    output_dir = output_dir or new_scratch_dir(spark, "loads")
    transactions_df = Inputs(spark, data_dir).transactions

    def write_snapshot(name: str, load_filter: Column) -> snapshots.LedgerSnapshot:
        ledger_df = first_deliveries(transactions_df.filter(load_filter))
        return snapshots.LedgerSnapshot.write(ledger_df, f"{output_dir}/{name}")

    live_snapshot, year_end_snapshot = run_concurrently(
        spark,
        partial(write_snapshot, "live", is_on_time("timestamp")),
        partial(write_snapshot, "year_end", col("loaded_at") < YEAR_END),
    )
    comparison = snapshots.compare(live_snapshot, year_end_snapshot)
    write_report(comparison.effort, output_dir, "effort")
    return comparison.differences(shown=("user_id", "timestamp", "amount"))
