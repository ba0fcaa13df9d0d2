"""Streaming jobs that join sync failures to transactions and sessionize them per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    rand,
    sequence,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerlog.functions import utc
from ledgerlog.operators import extraction, sessions
from ledgerlog.operators.balance_sync import SYNC_KEY
from ledgerlog.schemas import INPUT_TABLES, MONEY
from ledgerlog.streaming.base import (
    ALLOWED_DELAY_SECONDS,
    WATERMARK_DELAY,
    StreamJob,
    is_on_time,
)

_PAIRS_SCHEMA = f"""
    request_id string, user_id string, id string, type string, currency string, amount {MONEY},
    timestamp timestamp, error_time timestamp, subscription_balance {MONEY},
    payment_balance {MONEY}
"""

_SESSIONS_SCHEMA = """
    user_id string, first_time timestamp, last_time timestamp, error_count bigint,
    went_negative boolean, is_open boolean
"""


def match_failures(
    transactions: DataFrame,
    sync_errors: DataFrame,
    tolerance_seconds: int,
    n_salts: int,
) -> DataFrame:
    """Join transactions to sync errors on request and user, within ``tolerance_seconds``.

    The time bound lets Spark evict rows that can no longer match. To mitigate skew, hot keys are
    split by time bucket and salt: each transaction gets one of each, and each error is replicated
    to every salt and to the one or two buckets its time range overlaps. The salt does not affect
    the result, so it is random, which also distributes duplicate rows.
    """
    tolerance = make_dt_interval(secs=lit(tolerance_seconds))
    bucket_seconds = 8 * tolerance_seconds
    left = (
        transactions.withColumns(
            {
                "slot": utc.period_number("timestamp", bucket_seconds),
                "salt": floor(rand() * n_salts).cast("int"),
            }
        )
        .withWatermark("timestamp", WATERMARK_DELAY)
        .alias("transaction")
    )
    earliest = col("time") - tolerance
    latest = col("time") + tolerance
    buckets = sequence(
        *(utc.period_number(bound, bucket_seconds) for bound in (earliest, latest))
    )
    right = (
        sync_errors.withColumn("slot", explode(buckets))
        .withColumn("salt", explode(lit(list(range(n_salts)))))
        .withWatermark("time", WATERMARK_DELAY)
        .alias("error")
    )
    key_conditions = [
        col(f"transaction.{key}") == col(f"error.{key}")
        for key in (*SYNC_KEY, "slot", "salt")
    ]
    return left.join(
        right, [*key_conditions, col("timestamp").between(earliest, latest)]
    ).select(
        "transaction.request_id",
        "transaction.user_id",
        "id",
        "type",
        "currency",
        "amount",
        "timestamp",
        col("time").alias("error_time"),
        "subscription_balance",
        "error.payment_balance",
    )


class FailedTransactions(StreamJob):
    """Appends each matching transaction and sync error pair as soon as both sides have arrived.

    Late and null-timestamp rows go to the ``late_transactions`` and ``late_errors`` tables.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, interval: str | None = None
    ):
        super().__init__(spark, store_dir, interval)
        self._pairs = self._append_table("pairs", _PAIRS_SCHEMA)
        self.late_transactions = self._append_table(
            "late_transactions", INPUT_TABLES["payment_transactions"]
        )
        self.late_errors = self._append_table(
            "late_errors", INPUT_TABLES["error_records"]
        )

    def start(
        self,
        transactions: DataFrame,
        errors: DataFrame,
        tolerance_seconds: int = 900,
        n_salts: int = 4,
    ) -> list[StreamingQuery]:
        """Start joining transaction and error streams that arrive in ``loaded_at`` order.

        Checkpointed state depends on ``tolerance_seconds`` and ``n_salts``, so they must not change
        on restart. Raise ``n_salts`` towards the partition count if one request can cause heavy skew.
        """
        is_transaction_on_time = is_on_time("timestamp")
        is_error_on_time = is_on_time("time")
        pairs = match_failures(
            transactions.filter(is_transaction_on_time),
            extraction.sync_errors(errors.filter(is_error_on_time), signed=True),
            tolerance_seconds,
            n_salts,
        )
        late_transactions = transactions.filter(~is_transaction_on_time)
        return [
            self._write_to(self._pairs, pairs, "pairs"),
            self._write_to(
                self.late_transactions, late_transactions, "late_transactions"
            ),
            self._write_to(
                self.late_errors, errors.filter(~is_error_on_time), "late_errors"
            ),
        ]

    def read(self) -> DataFrame:
        """Return all matched pairs written so far."""
        return self._pairs.read()


class FailureSessions(StreamJob):
    """Sessionizes each user's sync errors, exposing sessions while they are still open.

    Spark's session windows emit a session only after it closes, which here is three days after the
    last error. Instead, each micro-batch merges its errors into the open sessions and writes the
    result. Once no on-time error can extend a session, it is written one last time as closed and is
    not read by later batches.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, interval: str | None = None
    ):
        super().__init__(spark, store_dir, interval)
        self._sessions = self._append_table("sessions", _SESSIONS_SCHEMA)

    def start(
        self, errors: DataFrame, gap_seconds: int = sessions.GAP_SECONDS
    ) -> list[StreamingQuery]:
        """Start processing an error stream that arrives in ``loaded_at`` order."""
        timeout_micros = (gap_seconds + ALLOWED_DELAY_SECONDS) * utc.MICROS_PER_SECOND

        def update_sessions(batch: DataFrame, batch_id: int) -> None:
            merged = sessions.merge_sessions(
                self.open_sessions().unionByName(batch), gap_seconds
            )
            max_event_time = batch.agg(F.max("last_time")).scalar()
            is_open = (
                zeroifnull(utc.micros_between("last_time", max_event_time))
                <= timeout_micros
            )
            self._sessions.write(merged.withColumn("is_open", is_open), batch_id)

        sync_errors = extraction.sync_errors(
            errors.filter(is_on_time("time")), signed=True
        )
        new_sessions = sessions.as_sessions(sync_errors)
        return [self._for_each_batch(new_sessions, "sessions", update_sessions)]

    def open_sessions(self) -> DataFrame:
        """Return the sessions that an on-time error could still extend."""
        return (
            self._sessions.read(self._sessions.recent_ids())
            .filter("is_open")
            .drop("is_open")
        )

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        batch_ids = self._sessions.batch_ids()
        is_current = ~col("is_open") | col("batch").isin(batch_ids[-1:])
        return (
            self._sessions.read_numbered(batch_ids)
            .filter(is_current)
            .drop("is_open", "batch")
        )
