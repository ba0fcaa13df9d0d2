"""Ledger snapshots that are compared using hash trees, so matching data can be skipped.

A row's *position* is its UTC day followed by 32 bits of its id's hash, because two loads usually
differ on only a few days. A tree node covers all positions that share a prefix, and its *level* is
the number of low bits dropped from that prefix. Each node stores a row count and the sums of two
64-bit row hashes, which are order-independent. This detects accidental changes, not tampering.

If a row's day differs between loads, both of its leaves differ, so the two versions are still joined.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerlog.functions import utc
from ledgerlog.functions.ordering import nulls_last
from ledgerlog.functions.ranges import prefix_range_filter
from ledgerlog.operators.extraction import TRANSACTION_COLUMNS
from ledgerlog.session import get_shuffle_partitions
from ledgerlog.sinks.editions import Snapshot
from ledgerlog.workspace import checkpoint, materialize_scratch_table

LEAF_ROWS = 8

_DAY_LEVEL = 32
_TOP_LEVEL = 36
_LEVEL_STEP = 4
_COMPARED_COLUMNS = tuple(name for name in TRANSACTION_COLUMNS if name != "id")
_DIGEST_COLUMNS = ("rows", "sum_1", "sum_2")

# Above this many differing nodes, range filters would prune very little data.
_MAX_LISTED_NODES = 4096


def _tree_position() -> Column:
    day = zeroifnull(utc.period_number("timestamp", utc.SECONDS_PER_DAY))
    return shiftleft(day, _DAY_LEVEL) + shiftrightunsigned(
        xxhash64("id"), 64 - _DAY_LEVEL
    )


def _choose_leaf_level(ledger: DataFrame, leaf_rows: int) -> int:
    """Return the lowest level with at least ``leaf_rows`` rows per node on an average day."""
    n_rows, n_days = ledger.agg(
        count("*"), count_distinct(utc.day("timestamp"))
    ).first()
    split_bits = math.log2(max(n_rows / max(n_days, 1) / leaf_rows, 1))
    return max(_DAY_LEVEL - int(split_bits // _LEVEL_STEP) * _LEVEL_STEP, 0)


def _digest_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _DIGEST_COLUMNS]


def _build_hash_tree(rows_df: DataFrame, leaf_level: int) -> DataFrame:
    # xxhash64 ignores nulls, so include a null flag for each column.
    values = nulls_last(*TRANSACTION_COLUMNS)
    hashes = (xxhash64(lit(seed), values).cast("decimal(20,0)") for seed in (1, 2))
    levels = lit(list(range(leaf_level, _TOP_LEVEL + 1, _LEVEL_STEP)))
    node = call_function("shiftright", col("leaf"), col("level") - leaf_level)
    return (
        rows_df.select("leaf", lit(1), *hashes)
        .toDF("leaf", *_DIGEST_COLUMNS)
        .groupBy("leaf")
        .agg(*_digest_sums())
        .withColumn("level", explode(levels))
        .groupBy("level", node.alias("node"))
        .agg(*_digest_sums())
        .sortWithinPartitions("level", "node")
    )


class _Region(NamedTuple):
    """The nodes at one level where two ledgers may still differ. None means all nodes."""

    level: int
    nodes: list[int] | None

    def covers(self, col_name: str, level: int) -> Column:
        """Return a predicate on lower-level nodes that prunes most of those outside this region."""
        return (
            lit(True)
            if self.nodes is None
            else prefix_range_filter(col_name, self.nodes, self.level - level)
        )


@dataclass(frozen=True)
class LedgerSnapshot:
    """A snapshot of a ledger's rows, bucketed by leaf, and their hash tree."""

    edition: Snapshot

    @classmethod
    def write(
        cls, ledger: DataFrame, snapshot_dir: str, leaf_rows: int = LEAF_ROWS
    ) -> Self:
        """Write a ledger and its hash tree, replacing the directory's previous contents."""
        spark = ledger.sparkSession
        snapshot = Snapshot.begin(spark, snapshot_dir)
        ledger = materialize_scratch_table(
            ledger.select(*TRANSACTION_COLUMNS), "ledger"
        )
        leaf_level = _choose_leaf_level(ledger, leaf_rows)
        with_leaf_df = ledger.withColumn(
            "leaf", shiftright(_tree_position(), leaf_level)
        )
        rows_df = snapshot.write_bucketed(
            "rows", with_leaf_df, "leaf", get_shuffle_partitions(spark)
        )
        snapshot.write("tree", _build_hash_tree(rows_df, leaf_level))
        return cls(snapshot.publish(leaf_level=leaf_level, n_rows=ledger.count()))

    @classmethod
    def open(cls, spark: SparkSession, snapshot_dir: str) -> Self:
        """Open the latest snapshot written by any session.

        Raises:
            FileNotFoundError: If no snapshot has been written.
        """
        return cls(Snapshot.current(spark, snapshot_dir))

    @property
    def leaf_level(self) -> int:
        """The level of the tree's leaves. Larger ledgers have a lower leaf level."""
        return self.edition.facts["leaf_level"]

    def _nodes(self, level: int, region: _Region) -> DataFrame:
        tree_df = self.edition.read("tree")
        return tree_df.filter((col("level") == level) & region.covers("node", level))

    def _rows_below(
        self, nodes_df: DataFrame, level: int, region: _Region
    ) -> DataFrame:
        """Return the rows under the given nodes, joining on the bucket key to avoid shuffling rows."""
        ancestor = shiftright("node", level - self.leaf_level)
        leaves_df = (
            self._nodes(self.leaf_level, region)
            .select(col("node").alias("leaf"), ancestor.alias("node"))
            .join(nodes_df, "node", "semi")
        )
        rows_df = self.edition.read("rows").filter(
            region.covers("leaf", self.leaf_level)
        )
        return rows_df.join(leaves_df.hint("shuffle_hash"), "leaf", "semi").drop("leaf")


class Comparison(NamedTuple):
    """The rows of two ledgers that still need a row-level diff after comparing their hash trees.

    Attributes:
        left: The left ledger's rows in differing leaves. Its other rows all match the right ledger.
        right: The equivalent rows of the right ledger.
        effort: A single row of metrics: ``stored_rows`` across both ledgers, ``compared_rows``
            and the fraction compared, ``share``.
    """

    left: DataFrame
    right: DataFrame
    effort: DataFrame

    def differences(self, shown: Sequence[str] = _COMPARED_COLUMNS) -> DataFrame:
        """Return one row per ``id`` that differs between the ledgers, using null-safe equality.

        Returns:
            ``id``, the ``difference`` (only_left, only_right or changed), the ``changed_columns``
            of a changed row, and each column in ``shown`` as ``left_NAME`` and ``right_NAME``.
        """
        left, right = map(col, sides := ("left", "right"))
        unmatched_label = when(right.isNull(), "only_left").when(
            left.isNull(), "only_right"
        )
        changed_cols = (
            when(~left[name].eqNullSafe(right[name]), name)
            for name in _COMPARED_COLUMNS
        )
        return (
            self.left.select("id", struct(*_COMPARED_COLUMNS).alias("left"))
            .join(
                self.right.select("id", struct(*_COMPARED_COLUMNS).alias("right")),
                "id",
                "full",
            )
            .filter(~left.eqNullSafe(right))
            .select(
                "id",
                unmatched_label.otherwise("changed").alias("difference"),
                when(unmatched_label.isNull(), concat_ws(",", *changed_cols)).alias(
                    "changed_columns"
                ),
                *(
                    col(side)[name].alias(f"{side}_{name}")
                    for name in shown
                    for side in sides
                ),
            )
        )


def _find_differing_nodes(
    left: LedgerSnapshot, right: LedgerSnapshot, level: int, region: _Region
) -> DataFrame:
    """Return each ``node`` at a level whose digests differ, with ``rows`` summed over both sides."""
    left_df, right_df = (
        snapshot._nodes(level, region).select(
            "node", struct(*_DIGEST_COLUMNS).alias(side)
        )
        for side, snapshot in [("ours", left), ("theirs", right)]
    )
    return (
        left_df.join(right_df, "node", "full")
        .filter("NOT ours <=> theirs")
        .select(
            "node", (zeroifnull("ours.rows") + zeroifnull("theirs.rows")).alias("rows")
        )
    )


def compare(left: LedgerSnapshot, right: LedgerSnapshot) -> Comparison:
    """Compare two hash trees top-down to their lowest common level, pruning matching subtrees."""
    lowest_level, region = max(left.leaf_level, right.leaf_level), _Region(
        _TOP_LEVEL, None
    )
    for level in range(_TOP_LEVEL, lowest_level, -_LEVEL_STEP):
        differing_nodes = _find_differing_nodes(left, right, level, region).take(
            _MAX_LISTED_NODES + 1
        )
        if len(differing_nodes) > _MAX_LISTED_NODES:
            break
        region = _Region(level, [row.node for row in differing_nodes])
    nodes_df = checkpoint(_find_differing_nodes(left, right, lowest_level, region))
    stored_rows = lit(
        left.edition.facts["n_rows"] + right.edition.facts["n_rows"]
    ).cast("bigint")
    compared_rows = zeroifnull(F.sum("rows"))
    metrics_df = nodes_df.agg(
        stored_rows.alias("stored_rows"),
        compared_rows.alias("compared_rows"),
        try_divide(compared_rows, stored_rows).alias("share"),
    )
    return Comparison(
        *(side._rows_below(nodes_df, lowest_level, region) for side in (left, right)),
        metrics_df,
    )
