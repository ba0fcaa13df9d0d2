"""Incrementally maintain the per-user report without reprocessing earlier loads.

Aggregates per request and user are stored so that late-arriving rows can still be matched. Totals
are stored for all users, affected or not, so that a newly affected user's earlier transactions
count. Each load reads and upserts only the aggregates and users that it touches, and adjusts the
per-currency totals by the delta between those users' old and new rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

from ledgerlog.functions import money
from ledgerlog.operators.balance_sync import (
    SYNC_KEY,
    activity_contributions,
    activity_totals,
    failure_totals,
    report_columns,
    aggregate_errors,
    aggregate_transactions,
)
from ledgerlog.schemas import MONEY_TOTAL
from ledgerlog.sinks.batches import AppendTable, UpsertTable
from ledgerlog.workspace import checkpoint

_SUM_COLUMNS = ("transactions", "debits", "credits", "errors")
_LOSS_COLUMNS = ("total_debit_loss", "total_credit_loss")

_TALLIES_SCHEMA = f"""
    request_id string, user_id string, transactions bigint, debits {MONEY_TOTAL},
    credits {MONEY_TOTAL}, errors bigint, first_error_time timestamp
"""

_CURRENCIES_SCHEMA = f"""
    currency string, total_debit_loss {MONEY_TOTAL}, total_credit_loss {MONEY_TOTAL}, users bigint
"""

_USERS_SCHEMA = f"""
    user_id string, total_transactions bigint,
    first_currency struct<is_undated boolean, timestamp timestamp, id string, currency string>,
    total_error_transactions bigint, total_debit_loss {MONEY_TOTAL},
    total_credit_loss {MONEY_TOTAL}, first_error_time timestamp, added_in int, changed_in int
"""


def _is_affected() -> Column:
    return col("total_error_transactions") > 0


def _report_row() -> Column:
    """Return the user's report row as a struct, or null if the user is unaffected."""
    return when(_is_affected(), struct(*report_columns()))


def _merge_tallies(stored_df: DataFrame, load_df: DataFrame) -> DataFrame:
    """Merge a load's aggregates into the stored ones, keeping the previous sums in ``before``."""
    return (
        stored_df.withColumn("before", struct(*_SUM_COLUMNS))
        .unionByName(load_df, allowMissingColumns=True)
        .dropna(subset=SYNC_KEY)
        .groupBy(*SYNC_KEY)
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in _SUM_COLUMNS),
            *(F.min(name).alias(name) for name in ("first_error_time", "before")),
        )
    )


def _new_failures(tallies_df: DataFrame) -> DataFrame:
    """Compute user total deltas for transaction-error pairs newly matched by ``_merge_tallies``."""

    def compute_delta(name: str) -> Column:
        previous_total = col("before")[name] * col("before.errors")
        return col(name) * col("errors") - zeroifnull(previous_total)

    return tallies_df.filter("transactions > 0 AND errors > 0").select(
        "user_id",
        compute_delta("transactions").alias("total_error_transactions"),
        money.zero_if_null(compute_delta("debits")).alias("total_debit_loss"),
        money.zero_if_null(compute_delta("credits")).alias("total_credit_loss"),
        "first_error_time",
    )


def _merge_user_totals(
    stored_df: DataFrame, deltas_df: DataFrame, load_no: int
) -> DataFrame:
    """Add a load's deltas to the stored totals, stamping new or changed report rows with it."""
    is_unchanged = _report_row().eqNullSafe(col("shown_before"))
    return (
        stored_df.withColumn("shown_before", _report_row())
        .unionByName(deltas_df, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            *activity_totals(),
            *failure_totals(),
            *(
                F.max(name).alias(name)
                for name in ("added_in", "changed_in", "shown_before")
            ),
        )
        .withColumn("added_in", coalesce("added_in", when(_is_affected(), load_no)))
        .withColumn(
            "changed_in", when(is_unchanged, col("changed_in")).otherwise(load_no)
        )
    )


def _merge_currency_totals(totals_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Update currency totals from ``_merge_user_totals``: subtract old rows and add new ones."""
    for row, sign in ((col("shown_before"), -1), (_report_row(), 1)):
        losses = (money.times(row[name], lit(sign)) for name in _LOSS_COLUMNS)
        deltas_df = users_df.filter(row.isNotNull()).select(
            row["currency"], *losses, lit(sign)
        )
        totals_df = totals_df.union(deltas_df)
    sums = (money.total(name).alias(name) for name in _LOSS_COLUMNS)
    return (
        totals_df.groupBy("currency")
        .agg(*sums, F.sum("users").alias("users"))
        .filter("users > 0")
    )


class RunningReport:
    """An incremental ``balance_sync_report`` over all applied loads, stored in ``store_dir``."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._currencies = AppendTable(
            spark, f"{store_dir}/currencies", _CURRENCIES_SCHEMA
        )
        self._users = UpsertTable(
            spark, f"{store_dir}/users", _USERS_SCHEMA, ["user_id"]
        )
        self._tallies = UpsertTable(
            spark, f"{store_dir}/tallies", _TALLIES_SCHEMA, SYNC_KEY
        )

    def apply(
        self, transactions_df: DataFrame, sync_errors_df: DataFrame, load_no: int
    ) -> None:
        """Apply a load to the report idempotently.

        Load numbers must increase. To resume an interrupted load, apply the same rows again.
        Reapplying a completed load is a no-op.

        Raises:
            ValueError: If a later load has been applied, or another one is still unfinished.
        """
        if self._tallies.has(load_no):
            return
        last_started = max(self._currencies.recent_ids(), default=-1)
        if load_no < last_started or last_started not in (
            load_no,
            self._tallies.last_id(),
        ):
            raise ValueError(
                f"Load {load_no} is out of turn; the last one begun is {last_started}"
            )

        load_df = checkpoint(
            aggregate_transactions(transactions_df).unionByName(
                aggregate_errors(sync_errors_df), True
            )
        )
        tallies_df = checkpoint(
            _merge_tallies(self._tallies.read(only=load_df), load_df)
        )
        deltas_df = _new_failures(tallies_df).unionByName(
            activity_contributions(transactions_df), True
        )
        users_df = checkpoint(
            _merge_user_totals(self._users.read(only=load_df), deltas_df, load_no)
        )
        # Write order matters: each table depends only on its own previous state and that of the
        # tables written after it, so a retry produces the same rows for the remaining tables.
        totals_df = self._currencies.read(self._currencies.recent_ids())
        self._currencies.write(_merge_currency_totals(totals_df, users_df), load_no)
        self._users.write(users_df.drop("shown_before"), load_no)
        self._tallies.write(tallies_df.drop("before"), load_no)

    def loss_by_currency(self) -> DataFrame:
        """Return the report's debit and credit losses per currency."""
        return self._currencies.read(self._currencies.recent_ids()).drop("users")

    def read(self) -> DataFrame:
        """Return the report with the load numbers that added and last changed each user's row."""
        return (
            self._users.read()
            .filter(_is_affected())
            .select(*report_columns(), "added_in", "changed_in")
        )
