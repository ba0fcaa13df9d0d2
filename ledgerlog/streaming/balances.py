"""Streaming jobs for user balances and overdraft alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from ledgerlog.functions import money, utc
from ledgerlog.functions.text import is_non_empty
from ledgerlog.operators import overdraft_rules
from ledgerlog.schemas import MONEY
from ledgerlog.sinks.reports import write_report
from ledgerlog.streaming.base import StreamJob, deduplicate_stream, is_on_time

_BALANCES_SCHEMA = f"""
    user_id string, id string, timestamp timestamp, currency string, new_balance {MONEY},
    payment_balance {MONEY}, standing string
"""

_ALERTS_SCHEMA = (
    "rule_id bigint, user_id string, day date, rule_name string, trigger_id string"
)


def get_latest_balances(transactions: DataFrame) -> DataFrame:
    """Return each user's latest transaction by event time, with the resulting balance status."""
    sort_key = struct("timestamp", "id", "new_balance", "payment_balance", "currency")
    balance_status = (
        when(money.is_overdrawn(), "overdrawn")
        .when(isnull("payment_balance"), "unknown")
        .when(money.balance_gap() != 0, "out_of_sync")
        .otherwise("in_sync")
    )
    return (
        transactions.filter(
            is_non_empty("user_id") & isnotnull("timestamp") & isnotnull("new_balance")
        )
        .groupBy("user_id")
        .agg(F.max(sort_key).alias("latest"))
        .select("user_id", "latest.*")
        .select(
            "user_id", "id", "timestamp", "currency", "new_balance", "payment_balance"
        )
        .withColumn("standing", balance_status)
    )


class UserBalances(StreamJob):
    """Maintains each user's latest balances. Late transactions never overwrite newer ones."""

    def __init__(
        self, spark: SparkSession, store_dir: str, interval: str | None = None
    ):
        super().__init__(spark, store_dir, interval)
        self._balances = self._upsert_table("balances", _BALANCES_SCHEMA, "user_id")

    def start(self, transactions: DataFrame) -> list[StreamingQuery]:
        """Start processing a transaction stream, which may be out of order."""
        return [
            self._write_to(
                self._balances, get_latest_balances(transactions), "balances", "update"
            )
        ]

    def read(self) -> DataFrame:
        """Return the current balance row for each user."""
        return self._balances.read()


class OverdraftAlerts(StreamJob):
    """Appends one alert per rule, user and UTC day, in the micro-batch of the first match."""

    def __init__(
        self, spark: SparkSession, store_dir: str, interval: str | None = None
    ):
        super().__init__(spark, store_dir, interval)
        self._alerts = self._append_table("alerts", _ALERTS_SCHEMA)

    def start(self, transactions: DataFrame, rules: DataFrame) -> list[StreamingQuery]:
        """Start processing a stream that arrives in ``loaded_at`` order. Late rows raise no alerts.

        Invalid rules are written to the ``invalid_rules`` report in the store directory.
        """
        write_report(
            overdraft_rules.invalid_rules(rules), self.store_dir, "invalid_rules"
        )
        hits = overdraft_rules.rule_hits(
            transactions.filter(is_non_empty("user_id") & is_on_time("timestamp")),
            overdraft_rules.active_rules(rules),
        )
        dedup_keys = ["rule_id", "user_id", window("timestamp", "1 day")]
        first_hit = F.min(struct("timestamp", "id", "rule_name")).alias("first")
        alerts = deduplicate_stream(hits, "timestamp", dedup_keys, first_hit).select(
            "rule_id",
            "user_id",
            utc.day("window.start").alias("day"),
            "first.rule_name",
            col("first.id").alias("trigger_id"),
        )
        return [self._write_to(self._alerts, alerts, "alerts", "update")]

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self._alerts.read()
