"""Tests for the interval overlap join and its use in matching balance gaps to overdrafts."""

import random
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds

from ledgerlog.operators import overdrafts, wallets
from ledgerlog.operators.intervals import Intervals, candidates, overlap_join
from ledgerlog.session import using_settings
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import utc_time, table

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


def generate_random_intervals(seed: int) -> list[tuple]:
    """Generate empty to centuries-long intervals, before and after 1970, with ties, nulls and duplicates."""
    rng = random.Random(seed)

    def sample_duration() -> timedelta:
        return timedelta(
            microseconds=rng.choice([-1, 0, 1, 1, 2]) << rng.randrange(0, 53, 4)
        )

    starts = [utc_time("01-01") + sample_duration() for _ in range(200)]
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            start,
            rng.choice([start + sample_duration()] * 5 + [None]),
        )
        for start in starts
    ]
    return [*rows, *rows[:10], ("a", None, None)]


def create_evenly_spaced_intervals(
    spark, prefix: str, count: int, step_seconds: int, duration_seconds: int | None
) -> Intervals:
    start = col("id") * step_seconds
    bounds = (
        timestamp_seconds(seconds) for seconds in (start, start + lit(duration_seconds))
    )
    df = (
        spark.range(count)
        .select(lit("busy"), *bounds)
        .toDF("key", f"{prefix}1", f"{prefix}2")
    )
    return Intervals(df, f"{prefix}1", f"{prefix}2")


@pytest.mark.parametrize("rows_per_task", [3, 1000])
def test_overlap_join_matches_nested_loop_join(spark, rows_per_task):
    left_rows = generate_random_intervals(1)
    right_rows = generate_random_intervals(2)
    expected = []
    for (left_key, *left), (right_key, *right) in product(left_rows, right_rows):
        if left_key and left_key == right_key and left[0] and right[0]:
            start = max(left[0], right[0])
            end = min(filter(None, [left[1], right[1]]), default=None)
            if end is None or start < end:
                expected.append((left_key, *left, *right, start, end))
    join_inputs = (
        Intervals(
            spark.createDataFrame(
                rows, f"key string, {start_col} timestamp, {end_col} timestamp"
            ),
            start_col,
            end_col,
        )
        for rows, (start_col, end_col) in [(left_rows, "ab"), (right_rows, "cd")]
    )
    assert len(expected) > 1000
    assert_same_rows(
        collect_rows(overlap_join(*join_inputs, ["key"], rows_per_task)), expected
    )


def test_mixed_interval_lengths_produce_few_false_positive_candidates(spark):
    short_intervals = create_evenly_spaced_intervals(spark, "l", 20_000, 60, 50)
    mixed_intervals = short_intervals._replace(
        rows=short_intervals.rows.union(
            create_evenly_spaced_intervals(spark, "l", 2, 60, None).rows
        )
    )
    n_overlaps = 3 * 20_000
    candidates_df = candidates(
        mixed_intervals,
        create_evenly_spaced_intervals(spark, "r", 20_000, 60, 10),
        ["key"],
    )
    assert n_overlaps - 1 <= candidates_df.count() < 4 * n_overlaps


def test_open_ended_interval_on_hot_key_is_spread_across_partitions(spark):
    open_interval = create_evenly_spaced_intervals(spark, "l", 1, 0, None)
    short_intervals = create_evenly_spaced_intervals(spark, "r", 20_000, 60, 10)
    with using_settings(spark, LARGE_TABLE_CONF):
        joined_df = overlap_join(
            open_interval, short_intervals, ["key"], rows_per_task=200
        )
        partition_sizes = [
            size
            for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 20_000 / 4


def test_overlap_join_rejects_conflicting_column_names(spark):
    intervals = create_evenly_spaced_intervals(spark, "l", 1, 1, 1)
    with pytest.raises(ValueError, match="l1"):
        overlap_join(intervals, intervals, ["key"])


def test_gap_overdraft_overlaps_match_hand_computed_values(spark):
    balances = [(5, 9), (-1, 9), (5, 9), (-2, -2), (-2, -3), (4, 4), (-1, 4)]
    rows = (
        {"id": f"t{day}", "user_id": "u", "timestamp": f"01-0{day}"}
        | {"payment_balance": payment_balance, "new_balance": new_balance}
        for day, (payment_balance, new_balance) in enumerate(balances, start=1)
    )
    ledger_df = table(spark, "payment_transactions", *rows)
    overlaps_df = overdrafts.overdraft_gap_overlaps(
        wallets.gap_spells(ledger_df), overdrafts.episodes(ledger_df)
    )
    # The first gap ends on January 4, exactly when the second episode starts, so they do not overlap.
    assert sorted(collect_rows(overlaps_df)) == [
        ("u", "t1", "0", 1, utc_time("01-02"), utc_time("01-03"), 86_400_000, "gap"),
        (
            "u",
            "t5",
            "0",
            2,
            utc_time("01-05"),
            utc_time("01-06"),
            86_400_000,
            "overdraft",
        ),
        ("u", "t7", "0", 3, utc_time("01-07"), None, None, "together"),
    ]
