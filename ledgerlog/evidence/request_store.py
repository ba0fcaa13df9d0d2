"""Bucketed transaction and error tables for request lookups and shuffle-free joins.

Both tables are bucketed identically by ``request_key``, which is the request id plus a salt, as in
``abc#0``. Most requests use only salt 0. Skewed requests with too many rows for one bucket get
several salt values, as may the null request id. The small ``crowded`` table lists these keys.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerlog.operators.lookup import MAX_BROADCAST_ROWS, ROWS_PER_TASK
from ledgerlog.session import run_concurrently, get_shuffle_partitions
from ledgerlog.sinks.editions import Snapshot
from ledgerlog.workspace import checkpoint

REQUEST_KEY = "request_key"
MIN_BUCKETS = 32

# Above this many keys per bucket, bucket pruning skips almost nothing.
_FILTERED_KEYS_PER_BUCKET = 4


def _salted_key(salt: Column) -> Column:
    return concat_ws("#", "request_id", salt).alias(REQUEST_KEY)


def _salt_count() -> Column:
    return coalesce("_crowd.shares", lit(1))


def _with_crowd(df: DataFrame, skewed_keys: DataFrame, n_skewed_keys: int) -> DataFrame:
    """Add skew statistics as the ``_crowd`` struct, which is null for non-skewed requests."""
    skew_stats = skewed_keys.select(struct("*").alias("_crowd"))
    if not n_skewed_keys:
        return df.withColumn(
            "_crowd", lit(None).cast(skew_stats.schema["_crowd"].dataType)
        )
    skew_stats = (
        broadcast(skew_stats) if n_skewed_keys <= MAX_BROADCAST_ROWS else skew_stats
    )
    return df.join(
        skew_stats, col("request_id").eqNullSafe(col("_crowd.request_id")), "left"
    )


@dataclass(frozen=True)
class RequestStore:
    """A snapshot of the bucketed transaction and error tables."""

    edition: Snapshot

    @classmethod
    def write(
        cls,
        transactions: DataFrame,
        errors: DataFrame,
        store_dir: str,
        buckets: int | None = None,
        rows_per_share: int = ROWS_PER_TASK,
    ) -> Self:
        """Write all rows and columns of both tables, overwriting the contents of ``store_dir``.

        ``buckets`` defaults to the number of shuffle partitions or ``MIN_BUCKETS``, whichever is
        greater.
        """
        spark = transactions.sparkSession
        snapshot = Snapshot.begin(spark, store_dir)
        buckets = buckets or max(get_shuffle_partitions(spark), MIN_BUCKETS)
        is_error = when(isnotnull("request_id"), col("is_error"))
        skewed_keys = snapshot.write(
            "crowded",
            transactions.select("request_id", lit(False).alias("is_error"))
            .union(errors.select("request_id", lit(True)))
            .groupBy("request_id")
            .agg(
                ceil(count("*") / rows_per_share).alias("shares"),
                count_if(~is_error).alias("transactions"),
                count_if(is_error).alias("errors"),
            )
            .filter("shares > 1"),
        )
        n_skewed_keys = skewed_keys.count()

        def write_salted_table(name: str, df: DataFrame) -> None:
            salt = pmod(xxhash64(*df.columns), _salt_count())
            salted_df = _with_crowd(df, skewed_keys, n_skewed_keys).select(
                *df.columns, _salted_key(salt)
            )
            snapshot.write_bucketed(name, salted_df, REQUEST_KEY, buckets)

        run_concurrently(
            spark,
            partial(write_salted_table, "transactions", transactions),
            partial(write_salted_table, "errors", errors),
        )
        return cls(snapshot.publish(buckets=buckets, n_crowded=n_skewed_keys))

    @classmethod
    def open(cls, spark: SparkSession, store_dir: str) -> Self:
        """Open the latest store snapshot published by any session.

        Raises:
            FileNotFoundError: If the store has never been written.
        """
        return cls(Snapshot.current(spark, store_dir))

    @property
    def transactions(self) -> DataFrame:
        """The stored transactions, with their ``request_key``."""
        return self.edition.read("transactions")

    @property
    def errors(self) -> DataFrame:
        """The stored errors, with their ``request_key``."""
        return self.edition.read("errors")

    def matched(self) -> DataFrame:
        """Return all rows of both tables, matched by request id without a shuffle.

        Returns:
            Each row's ``kind``, its source columns (a transaction's ``timestamp`` is renamed to
            ``time``), and ``partner_rows``, the other table's row count for the same request id.
        """
        return self._match(self.transactions, self.errors)

    def fetch(self, requests: DataFrame | Iterable[str]) -> DataFrame:
        """Return the ``matched`` rows for the given ids, or a DataFrame with a ``request_id``.

        Only the buckets containing these requests are read. If there are too many ids for bucket
        pruning, a semi join shuffles the ids but not the stored rows. Null, unknown and duplicate
        ids are ignored.
        """
        if not isinstance(requests, DataFrame):
            ids_table = pa.table({"request_id": pa.array(requests, pa.string())})
            requests = self.edition.spark.createDataFrame(ids_table)
        keys = checkpoint(
            self._with_crowd(requests.select("request_id").dropna().distinct())
            .withColumn("share", explode(sequence(lit(0), _salt_count() - 1)))
            .select(_salted_key(col("share")))
        )
        max_filter_keys = _FILTERED_KEYS_PER_BUCKET * self.edition.facts["buckets"]
        collected_keys = [key for (key,) in keys.take(max_filter_keys + 1)]

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if len(collected_keys) <= max_filter_keys:
                return df.filter(col(REQUEST_KEY).isin(collected_keys))
            return df.join(keys.hint("shuffle_hash"), REQUEST_KEY, "semi")

        return self._match(
            filter_by_keys(self.transactions), filter_by_keys(self.errors)
        )

    def _with_crowd(self, df: DataFrame) -> DataFrame:
        return _with_crowd(
            df, self.edition.read("crowded"), self.edition.facts["n_crowded"]
        )

    def _match(self, transactions: DataFrame, errors: DataFrame) -> DataFrame:
        def add_match_counts(
            kind: str, df: DataFrame, other_df: DataFrame, count_field: str
        ) -> DataFrame:
            # One bucket's counts fit in a task, and a hash join avoids sorting the stored rows.
            counts = other_df.groupBy(REQUEST_KEY).agg(
                count("request_id").alias("_partners")
            )
            match_count = coalesce(col("_crowd")[count_field], "_partners", lit(0))
            return self._with_crowd(
                df.join(counts.hint("shuffle_hash"), REQUEST_KEY, "left")
            ).select(
                lit(kind).alias("kind"),
                *df.drop(REQUEST_KEY).columns,
                match_count.alias("partner_rows")
            )

        renamed_transactions = transactions.withColumnRenamed("timestamp", "time")
        return add_match_counts(
            "transaction", renamed_transactions, errors, "errors"
        ).unionByName(
            add_match_counts("error", errors, transactions, "transactions"),
            allowMissingColumns=True,
        )
