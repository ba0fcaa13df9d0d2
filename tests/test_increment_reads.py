"""Tests that a batch reads only the data for its keys, regardless of key distribution or table size."""

import pytest
from pyspark.sql.functions import col, explode, expr, lit, md5, timestamp_micros, when

from ledgerlog.plans.latest_deliveries import LatestDeliveries
from ledgerlog.plans.log_store import LogStore
from ledgerlog.plans.settled_folders import ProcessedFolders
from ledgerlog.session import using_settings
from ledgerlog.sinks.batches import UpsertTable
from ledgerlog.sources.keyed_scan import KEYS_PER_SCAN, PAGE_ROWS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import format_transaction_log, write_file, table
from tests.support.work import measured


def create_keyed_df(ids_df, value: int):
    key = md5(col("id").cast("string"))
    return ids_df.select(key.alias("key"), "id", lit(value).alias("value"))


def test_sparse_key_lookup_reads_about_one_page_per_key(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), "key string, id long, value int", ["key", "id"]
    )
    upsert_table.write(create_keyed_df(spark.range(0, 600_000, 1, 1), 0), 0)
    upsert_table.write(create_keyed_df(spark.range(0, 600_000, 4000, 1), 1), 1)
    expected_ids = range(0, 600_000, 2000)
    assert len(expected_ids) > KEYS_PER_SCAN
    missing_keys_df = create_keyed_df(spark.range(1, 3, 1, 1), 0).withColumn(
        "id", when(col("id") == 1, 5)
    )
    lookup_keys_df = create_keyed_df(spark.range(0, 610_000, 2000, 1), 0).union(
        missing_keys_df
    )
    with measured(spark) as metrics:
        actual = collect_rows(upsert_table.read(only=lookup_keys_df), "id", "value")
    assert_same_rows(
        actual, [(row_id, int(row_id % 4000 == 0)) for row_id in expected_ids]
    )
    assert metrics.rows_read <= 1.1 * PAGE_ROWS * len(expected_ids)
    assert collect_rows(upsert_table.read(only=lookup_keys_df.limit(0))) == []


def test_timestamp_key_lookup_is_time_zone_independent(spark, tmp_path):
    def with_timestamp_key(ids_df):
        return ids_df.select(
            timestamp_micros(col("id") * 987_654_321).alias("time"), "id"
        )

    upsert_table = UpsertTable(
        spark, str(tmp_path), "time timestamp, id long", ["time"]
    )
    upsert_table.write(with_timestamp_key(spark.range(0, 50_000, 1, 1)), 0)
    result_df = upsert_table.read(
        only=with_timestamp_key(spark.range(1, 50_000, 20_000, 1))
    )
    assert_same_rows(collect_rows(result_df, "id"), [(1,), (20_001,), (40_001,)])


def test_small_merge_avoids_full_scan_of_deliveries(spark, tmp_path):
    def create_deliveries(step: int, timestamp: str):
        template_df = table(
            spark, "payment_transactions", {"timestamp": timestamp}
        ).coalesce(1)
        exploded_df = template_df.withColumn(
            "id", explode(expr(f"sequence(1, 100000, {step})"))
        )
        return exploded_df.withColumn("id", md5(col("id").cast("string")))

    latest_deliveries = LatestDeliveries(spark, str(tmp_path))
    with using_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        latest_deliveries.merge(create_deliveries(1, "01-01"), 0)
        with measured(spark) as metrics:
            latest_deliveries.merge(create_deliveries(1000, "01-02"), 1)
    assert metrics.rows_read <= 1.1 * PAGE_ROWS * 100
    outcome_counts_df = latest_deliveries.read().groupBy("outcome").count()
    assert dict(collect_rows(outcome_counts_df)) == {"kept": 99_900, "updated": 100}


def create_file_listing(spark, *paths: str):
    return spark.range(1, numPartitions=1).select(
        explode(lit([*paths])).alias("source_file")
    )


def test_only_changed_and_pending_folders_are_rechecked(spark, tmp_path):
    folders = ProcessedFolders(spark, str(tmp_path))
    unchanged_paths = ["top.gz", "a/0.gz", "y/m/same/[1]/0.gz"]
    growing_folder_paths = ["y/m/grown/[1]/0.gz"]
    first_changes = folders.changes(
        create_file_listing(
            spark,
            *unchanged_paths,
            *growing_folder_paths,
            "swapped/x/0.gz",
            "waiting/x/0.gz",
        )
    )
    folders.settle(first_changes, pending=create_file_listing(spark, "waiting/x/0.gz"))
    changed_paths = [
        *growing_folder_paths,
        "y/m/grown/[2]/0.gz",
        "swapped/x/1.gz",
        "waiting/x/0.gz",
        "new/0.gz",
    ]
    second_changes = folders.changes(
        create_file_listing(spark, *unchanged_paths, *changed_paths)
    )
    assert_same_rows(
        collect_rows(second_changes.files), [(path,) for path in changed_paths]
    )
    folders.settle(second_changes)
    assert (
        collect_rows(
            folders.changes(
                create_file_listing(spark, *changed_paths, *unchanged_paths)
            ).files
        )
        == []
    )


def test_incremental_ingest_skips_processed_files(spark, tmp_path, monkeypatch):
    def simulate_failure(*_):
        raise InterruptedError

    logs_dir = tmp_path / "logs"
    text = format_transaction_log("01-01", "r1", id="t1")
    store = LogStore(spark, str(tmp_path / "store"), extracts=())
    for i in range(1000):
        write_file(logs_dir, f"export-{i % 10}/[{i}]/0.gz", text)
    with using_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        store.ingest_new_files(str(logs_dir))
        write_file(logs_dir, "export-55/[0]/0.gz", text)
        with measured(spark) as metrics:
            store.ingest_new_files(str(logs_dir))
        assert metrics.rows_shuffled < 100

        write_file(logs_dir, "export-3/[late]/0.gz", text)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(ProcessedFolders, "settle", simulate_failure)
            store.ingest_new_files(str(logs_dir))
        assert store.find_new_files(str(logs_dir)).isEmpty()
    files_per_run_df = store.handled_files().groupBy("run_no").count()
    assert dict(collect_rows(files_per_run_df)) == {1: 1000, 2: 1, 3: 1}
    assert store.read("records").count() == 1002
