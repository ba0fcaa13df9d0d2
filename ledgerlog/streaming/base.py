"""Shared storage layout, trigger configuration and late-data handling for streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from ledgerlog.functions import utc
from ledgerlog.session import (
    SHUFFLE_PARTITIONS_SETTING,
    get_shuffle_partitions,
    using_settings,
)
from ledgerlog.sinks.batches import AppendTable, UpsertTable

# A row is on time if it arrives within this many seconds of its event time.
ALLOWED_DELAY_SECONDS = 24 * utc.SECONDS_PER_HOUR

# Spark drops rows exactly at the watermark, so add one second to the allowed delay. On-time rows
# are then never dropped, provided that rows arrive in ``loaded_at`` order.
WATERMARK_DELAY = f"{ALLOWED_DELAY_SECONDS + 1} seconds"


def is_on_time(event_time_col: str) -> Column:
    """Check that ``loaded_at`` is within the allowed delay after the event time. False on nulls."""
    delay = utc.micros_between(event_time_col, "loaded_at")
    return coalesce(
        delay.between(0, ALLOWED_DELAY_SECONDS * utc.MICROS_PER_SECOND), lit(False)
    )


def deduplicate_stream(
    df: DataFrame, event_time_col: str, keys: Sequence[Column | str], *agg_exprs: Column
) -> DataFrame:
    """Emit each key once, in its first micro-batch, with ``agg_exprs`` computed over that batch.

    The keys must include ``event_time_col`` or a window over it so that Spark can evict state, and
    the query must run in update mode. ``dropDuplicates`` would send all rows of a hot key to one
    task, whereas partial aggregation reduces them before the shuffle. The aggregation re-emits a
    key whenever it recurs, so keys whose rows span multiple batches are filtered out.
    """
    return (
        df.withWatermark(event_time_col, WATERMARK_DELAY)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"), *agg_exprs)
        .filter("is_new")
        .drop("is_new")
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = queries
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


class StreamJob:
    """Base class for jobs that can be stopped at any time and resumed from the same ``store_dir``.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped. Without one, it
    processes the available data and terminates, which suits scheduled runs.
    """

    # No-data micro-batches are only needed when output depends on the watermark advancing.
    waits_for_watermark = False

    def __init__(
        self, spark: SparkSession, store_dir: str, interval: str | None = None
    ):
        self.spark = spark
        self.store_dir = store_dir
        self.interval = interval

    def _append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.store_dir}/{name}", schema)

    def _upsert_table(self, name: str, schema: str, *keys: str) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.store_dir}/{name}", schema, keys)

    def _for_each_batch(
        self,
        df: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each batch to ``process_batch``, which must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        settings = {
            SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(self.spark)),
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.waits_for_watermark
            ).lower(),
        }
        with using_settings(self.spark, settings):
            return writer.start(
                checkpointLocation=f"{self.store_dir}/checkpoints/{name}"
            )

    def _write_to(
        self,
        table: AppendTable | UpsertTable,
        df: DataFrame,
        name: str,
        mode: str = "append",
        transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    ) -> StreamingQuery:
        """Start a query that transforms each batch and writes it to ``table`` exactly once."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if not table.write(transform(batch), batch_id):
                # Written before a restart, but Spark's state may lack it, so evaluate it anyway.
                batch.write.save(format="noop", mode="append")

        return self._for_each_batch(df, name, write_batch, mode)
