"""Alert on wallets whose two balances stay mismatched too long, even if no more rows arrive.

On-time arrivals can still reorder a day of rows, and a single wallet may produce a third of them.
To avoid skew, the state in ``waiting_room`` is not keyed by wallet: a hot wallet's one-minute
buckets are hashed across all keys. The state emits only finalized events, which are applied to each
wallet's stored state. A timer event raises an alert if the mismatch it was set for is still open.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ledgerlog import filesystem
from ledgerlog.functions import money, utc
from ledgerlog.functions.text import is_non_empty
from ledgerlog.operators.running import with_running_columns
from ledgerlog.operators.wallets import WALLET_KEY
from ledgerlog.schemas import INPUT_TABLES, MONEY_DIFFERENCE
from ledgerlog.session import get_shuffle_partitions
from ledgerlog.streaming.base import ALLOWED_DELAY_SECONDS, StreamJob, is_on_time
from ledgerlog.streaming.waiting_room import (
    EVENTS_SCHEMA,
    NOT_DELAYED,
    STATE_SCHEMA,
    EventBuffer,
)
from ledgerlog.workspace import cached

REPAIR_TIMEOUT = timedelta(hours=48)

_BUCKET_SECONDS = 60
_BUFFER_HOURS = ALLOWED_DELAY_SECONDS // utc.SECONDS_PER_HOUR + 1

# Event times the watermark can represent, in microseconds (1970 to 2262).
_EVENT_TIME_RANGE_MICROS = (2, 2**63 // 1_000)

_WALLET_STATE_SCHEMA = (
    "user_id string, currency string, time bigint, id string, gap bigint"
)

_ALERTS_SCHEMA = f"""
    user_id string, currency string, opened_at timestamp, opening_id string, due_at timestamp,
    gap {MONEY_DIFFERENCE}
"""


def _is_on_time_and_in_range() -> Column:
    return is_on_time("timestamp") & unix_micros("timestamp").between(
        *_EVENT_TIME_RANGE_MICROS
    )


def _with_exact_watermark(df: DataFrame) -> DataFrame:
    """Set the watermark to just before the earliest ``time`` an on-time row can still have.

    Spark's watermark has millisecond precision, so microseconds are passed as milliseconds. The
    resulting timestamps are out of range for pandas, so the watermark column becomes an integer.
    """
    delay_micros = ALLOWED_DELAY_SECONDS * utc.MICROS_PER_SECOND + 1
    watermarked_df = df.withColumn("clock", timestamp_millis("time")).withWatermark(
        "clock", f"{delay_micros} milliseconds"
    )
    metadata = watermarked_df.schema["clock"].metadata
    return watermarked_df.select(
        *df.columns, unix_micros("clock").alias("clock", metadata=metadata)
    )


def get_finalized_events(
    transactions: DataFrame, patience: timedelta, num_shards: int
) -> DataFrame:
    """Return a stream of gap changes and timers (``EVENTS_SCHEMA``), each emitted once when final.

    Each hour has its own ``num_shards`` state keys, so a batch leaves most hours' state untouched.
    """
    gap = (money.balance_gap() * 1_000).cast("bigint")
    currency = money.reporting_currency()
    time_bucket = utc.period_number("timestamp", _BUCKET_SECONDS)
    keyed_df = transactions.where(
        is_non_empty("user_id") & gap.isNotNull() & _is_on_time_and_in_range()
    ).select(
        "user_id",
        currency.alias("currency"),
        unix_micros("timestamp").alias("time"),
        "id",
        gap.alias("gap"),
        lit(NOT_DELAYED).cast("bigint").alias("delayed"),
        (utc.period_number("timestamp", utc.SECONDS_PER_HOUR) % _BUFFER_HOURS).alias(
            "hour"
        ),
        pmod(xxhash64("user_id", currency, time_bucket), lit(num_shards)).alias("lane"),
    )
    event_buffer = EventBuffer(
        patience // timedelta.resolution, _BUCKET_SECONDS * utc.MICROS_PER_SECOND
    )
    return (
        _with_exact_watermark(keyed_df)
        .groupBy("hour", "lane")
        .applyInPandasWithState(
            event_buffer.update,
            from_arrow_schema(EVENTS_SCHEMA),
            STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def update_wallet_states(
    events: DataFrame, wallet_states: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of finalized events and return the new alerts and updated wallet states.

    A wallet state holds the ``time`` and ``id`` that opened the wallet's most recent mismatch, plus
    the latest ``gap``. It summarizes all earlier rows.
    """
    gap = col("gap")
    gap_before = zeroifnull("gap_before")
    is_timer = col("delayed") != NOT_DELAYED
    timeline = events.withColumn("gap", when(~is_timer, gap)).unionByName(
        wallet_states.withColumn("delayed", lit(NOT_DELAYED))
    )
    order_by = ["time", "delayed", "id", "gap"]
    relevant_events = with_running_columns(
        timeline, WALLET_KEY, order_by, previous={"gap_before": gap}
    ).where(when(is_timer, gap_before != 0).otherwise(gap != gap_before))
    mismatch_start = when(gap_before == 0, struct("time", "id"))
    mismatch_events = with_running_columns(
        relevant_events, WALLET_KEY, order_by, previous={"spell": mismatch_start}
    )

    is_for_open_mismatch = is_timer & (
        col("time") - col("delayed") == col("spell.time")
    )
    alerts = mismatch_events.where(is_for_open_mismatch).select(
        *WALLET_KEY,
        timestamp_micros("spell.time").alias("opened_at"),
        col("spell.id").alias("opening_id"),
        timestamp_micros("time").alias("due_at"),
        (gap_before.cast("decimal(19,0)") / 1_000).cast(MONEY_DIFFERENCE).alias("gap"),
    )
    latest = F.max(
        struct(*order_by, coalesce(mismatch_start, "spell").alias("spell"))
    ).alias("latest")
    updated_states = mismatch_events.where(~is_timer).groupBy(*WALLET_KEY).agg(latest)
    return alerts, updated_states.select(*WALLET_KEY, "latest.spell.*", "latest.gap")


class UnrepairedGapAlerts(StreamJob):
    """Emits one alert for each balance mismatch that is not repaired by its due time.

    An alert is appended as soon as no on-time row can prevent it, and reports the gap at the due
    time. Late rows and rows with a null or pre-1970 timestamp are quarantined in ``set_aside``.
    """

    waits_for_watermark = True

    def __init__(
        self, spark: SparkSession, store_dir: str, interval: str | None = None
    ):
        super().__init__(spark, store_dir, interval)
        self._alerts = self._append_table("alerts", _ALERTS_SCHEMA)
        self._standings = self._upsert_table(
            "standings", _WALLET_STATE_SCHEMA, *WALLET_KEY
        )
        self.set_aside = self._append_table(
            "set_aside", INPUT_TABLES["payment_transactions"]
        )

    def start(
        self, transactions: DataFrame, patience: timedelta = REPAIR_TIMEOUT
    ) -> list[StreamingQuery]:
        """Start processing a transaction stream that arrives in ``loaded_at`` order.

        A mismatch is due ``patience`` after its first row. If a restart changes this timeout,
        mismatches whose first row is already finalized keep their original due time.

        Raises:
            ValueError: If ``patience`` is negative.
        """
        if patience < timedelta(0):
            raise ValueError("The patience cannot be negative")
        events = get_finalized_events(transactions, patience, self._lanes())
        return [
            self._for_each_batch(events, "alerts", self._follow),
            self._write_to(
                self.set_aside,
                transactions.where(~_is_on_time_and_in_range()),
                "set_aside",
            ),
        ]

    def _lanes(self) -> int:
        """Return the shard count, fixed on first start so a time bucket never spans two shards."""
        path = f"{self.store_dir}/_lanes"
        if (num_shards := filesystem.read_text_file(self.spark, path)) is None:
            filesystem.write_text_file(
                self.spark, path, num_shards := str(get_shuffle_partitions(self.spark))
            )
        return int(num_shards)

    def _follow(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Wallet states are written last, so a retry sees the same state."""
        with cached(batch_df) as events:
            if events.count() and not self._standings.has(batch_id):
                alerts, wallet_states = update_wallet_states(
                    events, self._standings.read(only=events)
                )
                self._alerts.write(alerts, batch_id)
                self._standings.write(wallet_states, batch_id)

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read()
