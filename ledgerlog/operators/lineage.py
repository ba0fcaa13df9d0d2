"""Transaction lineage through redeliveries and balance chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from ledgerlog.functions.text import is_non_empty
from ledgerlog.operators.graphs import connected_components, trace_to_roots
from ledgerlog.operators.ledger import HISTORY_ORDER
from ledgerlog.operators.lookup import lookup_join
from ledgerlog.operators.running import with_running_columns
from ledgerlog.workspace import materialize_scratch_table


def redelivery_groups(transactions: DataFrame) -> DataFrame:
    """Group requests that share transactions, directly or transitively."""
    deliveries = (
        transactions.filter(is_non_empty("id") & isnotnull("request_id"))
        .select("id", "request_id")
        .distinct()
    )
    redelivered = (
        deliveries.groupBy("id")
        .agg(F.min("request_id").alias("low"), F.max("request_id").alias("greatest"))
        .filter("low != greatest")
    )
    # Link each request to the transaction's minimum request id to avoid generating all pairs.
    edges = materialize_scratch_table(
        lookup_join(deliveries, redelivered, ["id"], "inner")
        .filter("request_id != low")
        .select("id", col("request_id").alias("high"), "low"),
        "redeliveries",
    )
    redelivery_counts = edges.groupBy(col("low").alias("request_id")).agg(
        count_distinct("id").alias("redelivered")
    )
    members = connected_components(edges.select("high", "low")).toDF(
        "request_id", "group_id"
    )
    groups = (
        members.join(redelivery_counts, "request_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_requests"),
            F.sum("redelivered").alias("group_redelivered"),
        )
    )
    return lookup_join(members, groups, ["group_id"], "inner").select(
        "request_id", "group_id", "group_requests", "group_redelivered"
    )


def _with_parents(history: DataFrame) -> DataFrame:
    """Find each row's parent: the user's latest earlier row that closed at its opening balance."""
    # Emit each row twice: by old balance to find its parent, then by new balance as a candidate.
    balance_entries = array(
        struct(lit(False).alias("leaves"), col("old_balance").alias("balance")),
        struct(lit(True).alias("leaves"), col("new_balance").alias("balance")),
    )
    events = history.select(
        "user_id", *HISTORY_ORDER, "failed", inline(balance_entries)
    ).filter("NOT leaves OR balance IS NOT NULL")
    return with_running_columns(
        events,
        ["user_id", "balance"],
        [*HISTORY_ORDER, "leaves"],
        previous={"left_by": when(col("leaves"), struct("id", "failed"))},
    ).filter("NOT leaves")


def balance_lineage(history: DataFrame) -> DataFrame:
    """Trace each transaction's opening balance to its root and count ancestors with failed syncs."""
    nodes = _with_parents(history).select(
        col("id").alias("node"),
        col("left_by.id").alias("parent"),
        col("left_by.failed").cast("int").alias("weight"),
        "user_id",
        "timestamp",
    )
    return trace_to_roots(nodes, near=["user_id", "timestamp", "node"]).select(
        col("node").alias("id"),
        "user_id",
        col("parent").alias("parent_id"),
        col("root").alias("root_id"),
        col("steps").alias("depth"),
        col("weight").alias("failed_ancestors"),
    )
