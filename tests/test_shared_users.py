"""Tests for estimating user overlap between incidents with theta sketches."""

from datetime import date
from itertools import combinations

from pyspark.sql.functions import explode, length, sequence

from ledgerlog.operators import sketches
from ledgerlog.queries import estimates, estimates_sql
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    collect_sql_rows,
)


def test_persisted_sketches_give_exact_counts_for_small_incidents(
    spark, any_dir, tmp_path
):
    overlap_df = estimates.approx_shared_incident_users(
        spark, any_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(
        collect_rows(overlap_df),
        collect_sql_rows(estimates_sql.SHARED_INCIDENT_USERS, any_dir),
    )
    assert all("incident_summaries" in path for path in overlap_df.inputFiles())
    assert "NestedLoop" not in get_physical_plan(overlap_df)


def test_large_incident_sketches_stay_within_error_and_size_bounds(spark):
    users_by_incident = {
        date(2024, 1, 1): range(0, 1_000_000),
        date(2024, 1, 3): range(700_000, 1_500_000),
        date(2024, 1, 5): range(990_000, 1_030_000),
        date(2024, 1, 7): range(0, 1_000_000),
        date(2024, 1, 9): range(5, 8),
    }
    user_ranges = spark.createDataFrame(
        [
            (day, user_ids.start, user_ids.stop - 1)
            for day, user_ids in users_by_incident.items()
        ]
        * 2,
        "start_day date, first int, last int",
    )
    users = user_ranges.select(
        "start_day", explode(sequence("first", "last")).alias("user_id")
    )
    summaries = sketches.incident_summaries(users).cache()
    assert max(collect_rows(summaries.select(length("users"))))[0] <= 256 * 1024

    estimates_by_pair = {
        row[:2]: row[2:]
        for row in collect_rows(sketches.estimate_user_overlap(summaries))
    }
    summaries.unpersist()
    assert estimates_by_pair.keys() == set(combinations(users_by_incident, 2))
    for (earlier, later), (
        approx_union,
        approx_intersection,
    ) in estimates_by_pair.items():
        earlier_users = users_by_incident[earlier]
        later_users = users_by_incident[later]
        exact_intersection = len(
            range(
                max(earlier_users.start, later_users.start),
                min(earlier_users.stop, later_users.stop),
            )
        )
        exact_union = len(earlier_users) + len(later_users) - exact_intersection
        assert abs(approx_union - exact_union) <= 0.05 * exact_union
        assert abs(approx_intersection - exact_intersection) <= max(
            0.1 * exact_intersection, 0.02 * exact_union
        )
        assert 0 <= approx_intersection <= approx_union
