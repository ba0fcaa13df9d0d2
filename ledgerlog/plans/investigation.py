"""Build and query an investigation directory: a message index, request store and ledger snapshot.

Each query function returns its reports keyed by name.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlog.evidence import snapshots
from ledgerlog.evidence.message_index import MessageIndex
from ledgerlog.evidence.request_store import RequestStore
from ledgerlog.evidence.snapshots import LedgerSnapshot
from ledgerlog.operators.ledger import first_deliveries
from ledgerlog.session import run_concurrently


def build_stores(
    records: DataFrame, transactions: DataFrame, errors: DataFrame, index_dir: str
) -> None:
    """Build all three stores in ``index_dir``, overwriting any existing ones."""
    run_concurrently(
        records.sparkSession,
        partial(MessageIndex.write, records, f"{index_dir}/messages"),
        partial(RequestStore.write, transactions, errors, f"{index_dir}/requests"),
        partial(
            LedgerSnapshot.write, first_deliveries(transactions), f"{index_dir}/ledger"
        ),
    )


def search(
    spark: SparkSession, index_dir: str, patterns: Sequence[str]
) -> dict[str, DataFrame]:
    """Find the records whose messages match the given regular expressions."""
    return MessageIndex.open(spark, f"{index_dir}/messages").search(patterns)._asdict()


def fetch(
    spark: SparkSession, index_dir: str, requests: Sequence[str]
) -> dict[str, DataFrame]:
    """Fetch all transactions and errors for the given request IDs."""
    return {
        "evidence": RequestStore.open(spark, f"{index_dir}/requests").fetch(requests)
    }


def compare(
    spark: SparkSession, index_dir: str, other_dir: str
) -> dict[str, DataFrame]:
    """List the transactions that differ between two ledger snapshots."""
    ledgers = (
        LedgerSnapshot.open(spark, f"{folder}/ledger")
        for folder in (index_dir, other_dir)
    )
    comparison = snapshots.compare(*ledgers)
    return {"differences": comparison.differences(), "effort": comparison.effort}
