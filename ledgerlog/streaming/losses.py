"""Incrementally update the per-user report and per-currency losses from a stream of log text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlog.operators import extraction
from ledgerlog.operators.findings import (
    select_errors,
    extract_findings,
    select_transactions,
)
from ledgerlog.operators.records import parse_records
from ledgerlog.plans.running_report import RunningReport
from ledgerlog.streaming.base import StreamJob
from ledgerlog.workspace import cached


class LiveLosses(StreamJob):
    """Updates both reports on each micro-batch to match a batch audit of all text so far.

    An error and its transaction can arrive arbitrarily far apart, so no watermark could bound a
    stream-stream join. State is kept in the tables of a ``RunningReport`` instead.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, interval: str | None = None
    ):
        super().__init__(spark, store_dir, interval)
        self.report = RunningReport(spark, store_dir)

    def start(
        self, log_texts: DataFrame, *, signed: bool = False
    ) -> list[StreamingQuery]:
        """Start processing a stream with ``source_file`` and ``text`` columns."""

        def update_report(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                sync_errors = extraction.sync_errors(
                    select_errors(batch_df), signed=signed
                )
                self.report.apply(select_transactions(batch_df), sync_errors, batch_id)

        findings = extract_findings(parse_records(log_texts), signed=signed)
        return [self._for_each_batch(findings, "losses", update_report)]

    def read(self) -> DataFrame:
        """Return the current losses per currency."""
        return self.report.loss_by_currency()
