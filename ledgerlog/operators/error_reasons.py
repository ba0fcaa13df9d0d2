"""Attribute errors to the transactions in the same request.

An error counts once per matching transaction, so batched requests fan out. To avoid materialising
the pairs, both sides are pre-aggregated per request and the counts are multiplied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    grouping,
    isnotnull,
    lit,
    when,
)

from ledgerlog.functions import messages
from ledgerlog.operators.lookup import lookup_join


def top_error_reasons(
    errors: DataFrame, transactions: DataFrame, *, same_user: bool = False
) -> DataFrame:
    """Count error-transaction pairs that share a request, grouped by transaction action.

    With ``same_user``, an error that contains a user id matches only that user's transactions.
    """
    join_keys = ["request_id"]
    transactions = transactions.filter(isnotnull("request_id") & isnotnull("action"))
    if same_user:
        # Errors without a user id get the wildcard key "", which every transaction also matches.
        join_keys.append("blamed")
        errors = errors.withColumn("blamed", messages.extract_user_id())
        user_keys = array_distinct(array(lit(""), coalesce("user_id", lit(""))))
        transactions = transactions.withColumn("blamed", explode(user_keys))
    action_counts = transactions.groupBy(*join_keys, "action").agg(
        count("*").alias("transactions")
    )
    error_counts = errors.groupBy(*join_keys).agg(count("*").alias("errors"))
    return (
        lookup_join(action_counts, error_counts, join_keys, "inner")
        .groupBy("action")
        .agg(F.sum(col("transactions") * col("errors")).alias("error_count"))
    )


def errors_by_type_and_reason(errors: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count errors and error-transaction pairs by type and action, by type, and overall.

    An unmatched error counts as one pair with null type and action. ``error_count`` counts each
    error once per group, so unlike ``pair_count`` it is not additive across grains.
    """
    transaction_counts = transactions.groupBy("request_id", "type", "action").agg(
        count("*").alias("transactions")
    )
    error_counts = errors.groupBy("request_id").agg(count("*").alias("errors"))
    grouping_sets = [
        ["request_id", "type", "action"],
        ["request_id", "type"],
        ["request_id"],
    ]
    grain = (
        when(grouping("type") == 1, "total")
        .when(grouping("action") == 1, "type")
        .otherwise("action")
    )
    request_counts = (
        error_counts.join(transaction_counts, "request_id", "left")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grain.alias("grain"),
            F.sum(col("errors") * coalesce("transactions", lit(1))).alias("pairs"),
            F.max("errors").alias("errors"),
        )
    )
    return request_counts.groupBy("grain", "type", "action").agg(
        F.sum("pairs").alias("pair_count"), F.sum("errors").alias("error_count")
    )
