"""Skew-resistant running totals, previous values and row numbers.

A window partitioned by user or file sends each group to one task, and one business account or one
log can be a third of the data. These operators instead range-partition the rows into partitions of
roughly equal size regardless of group boundaries, process each partition independently, and then
apply a carry-over from the preceding ones. The carry-over table has one row per partition, which
bounds its broadcast size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from ledgerlog.session import get_shuffle_partitions
from ledgerlog.workspace import checkpoint

_SLICE = "_slice"
_IS_SLICE_END = "_ends_slice"


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running columns within each group of ``keys``, sorted by ``order_by``.

    Args:
        df: The input DataFrame. Null keys form a group like any other.
        keys: The grouping columns.
        order_by: The sort columns, which must leave no ties within a group.
        totals: Maps output column names to expressions to sum up to and including the current row.
            Nulls count as 0.
        previous: Maps output column names to expressions whose last non-null value before the
            current row is returned. Pass a struct to get the immediately preceding row.
    """
    totals, previous = totals or {}, previous or {}
    num_partitions = get_shuffle_partitions(df.sparkSession)
    group_window = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    partition_window = Window.partitionBy(_SLICE).orderBy(*keys, *order_by)

    # Range boundaries are sampled, so checkpoint to give both consumers below the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(num_partitions, *keys, *order_by)
        .withColumn(_SLICE, spark_partition_id())
        .repartitionById(num_partitions, _SLICE)
        .withColumns(
            {
                name: F.sum(zeroifnull(expr)).over(running_window)
                for name, expr in totals.items()
            }
            | {
                name: last(expr, True).over(preceding_window)
                for name, expr in previous.items()
            }
            | {_IS_SLICE_END: lead(lit(False), 1, True).over(partition_window)}
        )
    )

    # Only a partition's last group can continue, and always into the very next partition: every
    # range boundary is an actual row, so there are no empty partitions in between.
    carry_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carryovers = partitioned.filter(_IS_SLICE_END).select(
        struct(
            (col(_SLICE) + 1).alias(_SLICE),
            *keys,
            *(F.sum(name).over(carry_window).alias(name) for name in totals),
            *(
                last(coalesce(expr, name), True).over(carry_window).alias(name)
                for name, expr in previous.items()
            ),
        ).alias("_carried")
    )
    carry = col("_carried")
    join_conditions = [col(name).eqNullSafe(carry[name]) for name in (_SLICE, *keys)]
    return partitioned.join(broadcast(carryovers), join_conditions, "left").select(
        *df.columns,
        *((col(name) + zeroifnull(carry[name])).alias(name) for name in totals),
        *(coalesce(name, carry[name]).alias(name) for name in previous),
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], col_name: str
) -> DataFrame:
    """Add a consecutive, 1-based global row number, sorted by ``order_by``."""
    # Break ties by input partition so that a heavily repeated sort key can span several partitions.
    ordered = checkpoint(
        df.withColumn("_came_from", spark_partition_id())
        .orderBy(*order_by, "_came_from")
        .select(
            *df.columns,
            spark_partition_id().alias(_SLICE),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    # The generated ids are consecutive within a partition, so one offset per partition is enough.
    last_position = F.sum("size").over(Window.orderBy(_SLICE))
    offsets = (
        ordered.groupBy(_SLICE)
        .agg(count("*").alias("size"), F.max("_serial").alias("last_serial"))
        .select(_SLICE, (last_position - col("last_serial")).alias("_offset"))
    )
    position = col("_serial") + col("_offset")
    return ordered.join(broadcast(offsets), _SLICE).select(
        position.alias(col_name), *df.columns
    )
