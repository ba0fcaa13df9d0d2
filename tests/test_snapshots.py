"""Tests for comparing ledger snapshots using hash trees."""

import pytest
from pyspark.sql.functions import col, expr, lit, rand, timestamp_seconds, when

from ledgerlog.evidence.snapshots import LedgerSnapshot, compare
from ledgerlog.queries import evidence
from ledgerlog.session import using_settings
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import table
from tests.support.work import measured

N_ROWS = 200_000


@pytest.fixture(scope="module")
def ledger(spark):
    """Generate 40 days of transactions, skewed so that a third fall on the first day."""
    row_id = col("id")
    timestamp = timestamp_seconds(when(row_id % 3 == 0, 0).otherwise(row_id * 17))
    df = spark.range(N_ROWS).select(
        row_id.cast("string").alias("id"),
        timestamp.alias("timestamp"),
        lit("u").alias("user_id"),
    )
    return table(spark, "payment_transactions").drop("loaded_at").unionByName(df, True)


@pytest.fixture(scope="module")
def stored(spark, ledger, tmp_path_factory) -> LedgerSnapshot:
    snapshot_dir = str(tmp_path_factory.mktemp("snapshot"))
    LedgerSnapshot.write(ledger, snapshot_dir)
    return LedgerSnapshot.open(spark, snapshot_dir)


def test_identical_ledgers_compare_equal_without_scanning_rows(
    spark, ledger, stored, tmp_path
):
    with using_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        reordered_snapshot = LedgerSnapshot.write(
            ledger.orderBy(rand(1)), str(tmp_path), leaf_rows=100
        )
    assert reordered_snapshot.leaf_level != stored.leaf_level
    with measured(spark) as metrics:
        comparison = compare(stored, reordered_snapshot)
        assert collect_rows(comparison.differences()) == []
    assert metrics.scans_of("user_id") == 0
    assert collect_rows(comparison.effort) == [(2 * N_ROWS, 0, 0.0)]


@pytest.mark.parametrize("leaf_rows", [8, 100])
def test_small_diff_shuffles_few_rows(spark, ledger, stored, tmp_path, leaf_rows):
    row_id = col("id").cast("int")
    shifted_timestamp = expr(
        "if(id = '70001', timestamp + INTERVAL 90 DAYS, timestamp)"
    )
    modified_ledger = ledger.filter(row_id != 5).withColumns(
        {"timestamp": shifted_timestamp, "type": when(row_id == 9, "")}
    )
    modified_ledger = modified_ledger.union(
        ledger.filter(row_id == 100).withColumn("id", lit("new"))
    )
    modified_snapshot = LedgerSnapshot.write(modified_ledger, str(tmp_path), leaf_rows)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        comparison = compare(stored, modified_snapshot)
        with measured(spark) as metrics:
            actual = collect_rows(
                comparison.differences(), "id", "difference", "changed_columns"
            )
    assert sorted(actual) == [
        ("5", "only_left", None),
        ("70001", "changed", "timestamp"),
        ("9", "changed", "type"),
        ("new", "only_right", None),
    ]
    assert metrics.rows_shuffled < 2 * N_ROWS * leaf_rows / 1000
    left, right, comparison_stats = comparison
    assert_same_rows(
        collect_rows(left.exceptAll(right)),
        collect_rows(ledger.exceptAll(modified_ledger)),
    )
    assert_same_rows(
        collect_rows(right.exceptAll(left)),
        collect_rows(modified_ledger.exceptAll(ledger)),
    )
    assert comparison_stats.first().compared_rows == left.count() + right.count()


def test_detects_values_moved_between_columns_or_rows(spark, tmp_path):
    rows_by_side = {
        "left": [
            {"id": "a", "type": "x"},
            {"id": "b", "vat": 1},
            {"id": "c", "vat": 2},
        ],
        "right": [
            {"id": "a", "source": "x"},
            {"id": "b", "vat": 2},
            {"id": "c", "vat": 1},
        ],
    }
    snapshots = []
    for side, (null_timestamp_row, *other_rows) in rows_by_side.items():
        rows = null_timestamp_row, *(row | {"timestamp": "01-01"} for row in other_rows)
        df = table(spark, "payment_transactions", *rows)
        snapshots.append(LedgerSnapshot.write(df, str(tmp_path / side)))
    actual = collect_rows(compare(*snapshots).differences(), "id", "changed_columns")
    assert sorted(actual) == [("a", "type,source"), ("b", "vat"), ("c", "vat")]


def test_query_reports_fraction_of_rows_compared(spark, data_dir, tmp_path):
    differences = evidence.compare_ledger_loads(
        spark, data_dir, output_dir=str(tmp_path)
    )
    ((stored_rows, compared_rows, compared_fraction),) = collect_rows(
        spark.read.parquet(str(tmp_path / "effort"))
    )
    assert differences.count() <= compared_rows < stored_rows
    assert compared_fraction == compared_rows / stored_rows
