"""Input tables in a data directory and derived tables shared across queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlog.operators import extraction
from ledgerlog.operators.balance_sync import balance_sync_report
from ledgerlog.operators.failures import flag_failures
from ledgerlog.operators.ledger import first_deliveries
from ledgerlog.sources import log_files
from ledgerlog.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    """Lazy DataFrames over ``data_dir``; nothing is read until a query runs."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def archived_files(self) -> DataFrame:
        """The exported log files, as bytes."""
        return log_files.archived_files(self.table("log_archives"))

    @cached_property
    def records(self) -> DataFrame:
        """The stored table of parsed log records."""
        return self.table("log_records")

    @cached_property
    def transactions(self) -> DataFrame:
        """All logged transactions, including duplicates and redeliveries."""
        return self.table("payment_transactions")

    @cached_property
    def errors(self) -> DataFrame:
        """All logged errors."""
        return self.table("error_records")

    @cached_property
    def signed_sync_errors(self) -> DataFrame:
        """Sync errors, including those with negative balances."""
        return extraction.sync_errors(self.errors, signed=True)

    @cached_property
    def report(self) -> DataFrame:
        """The per-user balance sync report with default settings."""
        return balance_sync_report(
            self.transactions, extraction.sync_errors(self.errors)
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """The deduplicated ledger, with one row per transaction."""
        return first_deliveries(self.transactions)

    @cached_property
    def history(self) -> DataFrame:
        """The ledger with a ``failed`` flag column."""
        return flag_failures(self.ledger, self.signed_sync_errors)
