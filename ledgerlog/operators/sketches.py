"""Approximate aggregates from mergeable, bounded-size sketches, for when exact ones are costly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from ledgerlog.functions import money, utc
from ledgerlog.schemas import MONEY_DIFFERENCE

# A HyperLogLog sketch with 2 ** 14 registers takes 16 kB and has a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
KLL_SIZE = 4_096

# A theta sketch with 2 ** 14 entries takes at most 256 kB. It is exact up to that many values, and
# has a standard error of 0.8% above that.
THETA_ENTRY_BITS = 14

# A frequent-items sketch with this many counters has an error of at most 0.006% of the row count.
TRACKED_USERS = 40_000

# Per-partition frequent-items sketches are merged in this many tasks before the final merge.
MERGE_GROUPS = 64


def _distinct_sketch(col_name: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_agg(
        when(isnotnull(col_name), xxhash64(col_name)), HLL_REGISTER_BITS
    )


def daily_summaries(sync_errors: DataFrame) -> DataFrame:
    """Return daily sync error counts with HyperLogLog sketches of their users and requests."""
    return (
        sync_errors.filter(isnotnull("time"))
        .groupBy(utc.day("time").alias("day"))
        .agg(
            count("*").alias("error_count"),
            _distinct_sketch("user_id").alias("users"),
            _distinct_sketch("request_id").alias("requests"),
        )
    )


def affected_users(summaries: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall distinct users and requests from ``daily_summaries``."""
    periods = summaries.withColumns(
        {
            "day": col("day").cast("string"),
            "month": utc.month_label("day"),
            "all": lit("all"),
        }
    ).unpivot(
        ["error_count", "users", "requests"], ["day", "month", "all"], "grain", "period"
    )
    return periods.groupBy("grain", "period").agg(
        F.sum("error_count").alias("error_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("affected_users"),
        hll_sketch_estimate(hll_union_agg("requests")).alias("affected_requests"),
    )


def incident_summaries(
    incident_users: DataFrame, entry_bits: int = THETA_ENTRY_BITS
) -> DataFrame:
    """Build a theta sketch of ``users`` per ``start_day``, which retains their smallest hashes.

    Unlike HyperLogLog sketches, theta sketches support intersection.
    """
    sketch = theta_sketch_agg(xxhash64("user_id"), entry_bits)
    return incident_users.groupBy("start_day").agg(sketch.alias("users"))


def estimate_user_overlap(
    summaries: DataFrame, entry_bits: int = THETA_ENTRY_BITS
) -> DataFrame:
    """Estimate the user union and intersection sizes for every pair of ``incident_summaries``.

    With ``k = 2 ** entry_bits``, the standard error is ``combined / sqrt(k)`` for
    ``combined_users`` and at most ``sqrt(shared * combined / k)`` for ``shared_users``. Incidents
    are disjoint and non-adjacent, so the date range bounds their count, and therefore the window
    size and the number of pairs.
    """
    following_window = Window.orderBy("start_day").rowsBetween(
        1, Window.unboundedFollowing
    )
    pairs = summaries.select(
        col("start_day").alias("earlier_start"),
        collect_list("start_day").over(following_window).alias("later_start"),
    ).withColumn("later_start", explode("later_start"))
    for side in ("earlier", "later"):
        sketches = summaries.select("start_day", "users").toDF(f"{side}_start", side)
        pairs = pairs.join(sketches, f"{side}_start")
    union_size = theta_sketch_estimate(theta_union("earlier", "later", entry_bits))
    intersection_size = theta_sketch_estimate(theta_intersection("earlier", "later"))
    return pairs.select(
        "earlier_start",
        "later_start",
        union_size.alias("combined_users"),
        least(intersection_size, union_size).alias("shared_users"),
    )


def gap_quantiles(
    ledger: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the nonzero absolute balance gaps, per currency and month.

    Gaps are sketched as integer thousandths, so every estimate is an observed value.
    """

    def estimate_percentile(percentile: int) -> Column:
        thousandths = kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        return (thousandths.cast("decimal(19,0)") / 1_000).cast(MONEY_DIFFERENCE)

    gap_thousandths = (col("gap") * 1_000).cast("bigint")
    return (
        ledger.withColumn("gap", F.abs(money.balance_gap()))
        .filter("gap > 0")
        .groupBy(
            money.reporting_currency().alias("currency"),
            utc.month("timestamp").alias("month"),
        )
        .agg(
            count("*").alias("gap_count"),
            kll_sketch_agg_bigint(gap_thousandths, KLL_SIZE).alias("sketch"),
            F.max("gap").alias("max_gap"),
        )
        .select(
            "currency",
            "month",
            "gap_count",
            *(estimate_percentile(p).alias(f"p{p}_gap") for p in percentiles),
            "max_gap",
        )
    )


def frequent_error_users(sync_errors: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return users with at least ``min_share`` of all sync errors, and possibly some just below.

    Raises:
        ValueError: If ``min_share`` is too small to distinguish from the sketch's estimation error.
    """
    if min_share < 0.001:
        raise ValueError(
            "min_share must be at least 0.001; count exactly for rarer users"
        )
    cutoff = 0.9 * min_share
    max_items = lit(TRACKED_USERS)
    num_candidates = lit(int(2 / min_share))
    top_users = call_function("approx_top_k_estimate", col("sketch"), num_candidates)
    # Group by a constant so that empty input, which has no sketch to merge, produces no rows.
    return (
        sync_errors.withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            count("*").alias("errors"),
            call_function("approx_top_k_accumulate", col("user_id"), max_items).alias(
                "sketch"
            ),
        )
        .groupBy(lit("all"))
        .agg(
            F.sum("errors").alias("total_errors"),
            call_function("approx_top_k_combine", col("sketch"), max_items).alias(
                "sketch"
            ),
        )
        .select(inline(top_users).alias("user_id", "error_estimate"), "total_errors")
        .filter(col("error_estimate") >= col("total_errors") * cutoff)
    )
