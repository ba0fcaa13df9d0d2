"""Streaming error counts by month and by sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    sha2,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerlog.functions import messages
from ledgerlog.operators.error_trends import errors_over_time
from ledgerlog.schemas import INPUT_TABLES
from ledgerlog.streaming.base import StreamJob, deduplicate_stream, is_on_time
from ledgerlog.workspace import checkpoint

_WINDOWS_SCHEMA = """
    window_start timestamp, window_end timestamp, error_count bigint, sync_error_count bigint
"""


class MonthlyErrors(StreamJob):
    """Counts errors per month, including arbitrarily late rows. State is one count per month."""

    def __init__(
        self, spark: SparkSession, store_dir: str, interval: str | None = None
    ):
        super().__init__(spark, store_dir, interval)
        self._counts = self._upsert_table(
            "months", "month string, error_count bigint", "month"
        )

    def start(self, errors: DataFrame) -> list[StreamingQuery]:
        """Start processing an error stream."""
        return [
            self._write_to(self._counts, errors_over_time(errors), "months", "update")
        ]

    def read(self) -> DataFrame:
        """Return the current monthly error counts."""
        return self._counts.read()


class ErrorWindows(StreamJob):
    """Counts distinct errors per sliding window. Late and null-timestamp rows go to ``set_aside``.

    Open windows are upserted so that the latest counts are visible immediately. Counts are stored
    only in the table; streaming state holds just the errors that could still get on-time duplicates.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, interval: str | None = None
    ):
        super().__init__(spark, store_dir, interval)
        self._windows = self._upsert_table("windows", _WINDOWS_SCHEMA, "window_start")
        self.set_aside = self._append_table("set_aside", INPUT_TABLES["error_records"])

    def start(
        self,
        errors: DataFrame,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
    ) -> list[StreamingQuery]:
        """Start processing an error stream that arrives in ``loaded_at`` order."""
        # Hash the message to keep stack traces out of the state store.
        dedup_keys = ["time", "request_id", sha2("message", 256).alias("digest")]
        is_sync_error = bool_or(messages.is_sync_error(signed=True)).alias(
            "is_sync_error"
        )
        new_errors = deduplicate_stream(
            errors.filter(is_on_time("time")), "time", dedup_keys, is_sync_error
        )

        def merge_window_counts(batch: DataFrame) -> DataFrame:
            deltas = checkpoint(
                batch.groupBy(window("time", window_duration, slide_duration))
                .agg(
                    count("*").alias("errors"),
                    count_if("is_sync_error").alias("sync_errors"),
                )
                .withColumn("window_start", col("window.start"))
            )
            return deltas.join(
                self._windows.read(only=deltas), "window_start", "left"
            ).select(
                "window_start",
                col("window.end").alias("window_end"),
                (zeroifnull("error_count") + col("errors")).alias("error_count"),
                (zeroifnull("sync_error_count") + col("sync_errors")).alias(
                    "sync_error_count"
                ),
            )

        return [
            self._write_to(
                self._windows, new_errors, "windows", "update", merge_window_counts
            ),
            self._write_to(
                self.set_aside, errors.filter(~is_on_time("time")), "set_aside"
            ),
        ]

    def read(self) -> DataFrame:
        """Return all windows with at least one error, including open windows."""
        return self._windows.read()
