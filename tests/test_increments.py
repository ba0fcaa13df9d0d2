"""Tests that per-batch shuffle volume and folder listings do not grow with stored history."""

from datetime import timedelta

import pytest

from ledgerlog import filesystem
from ledgerlog.operators import extraction
from ledgerlog.plans.latest_deliveries import LatestDeliveries
from ledgerlog.plans.log_store import LogStore
from ledgerlog.plans.running_report import RunningReport
from ledgerlog.session import using_settings
from ledgerlog.sinks.batches import UpsertTable
from ledgerlog.sources.log_files import list_files
from ledgerlog.sources.tables import read_table_stream
from ledgerlog.streaming.base import await_queries
from ledgerlog.streaming.errors import ErrorWindows
from tests.support.compare import collect_rows
from tests.support.rows import (
    utc_time,
    append_input_file,
    format_transaction_log,
    write_file,
    sync_message,
    table,
)
from tests.support.work import measured

ROWS_PER_BATCH = 20


def transactions(spark, batch: int):
    row_ids = [f"{i}-{batch}" for i in range(ROWS_PER_BATCH)]
    common_fields = {
        "timestamp": "01-01",
        "type": "DEBIT",
        "amount": 1,
        "currency": "AED",
    }
    rows = (
        {"id": row_id, "user_id": row_id, "request_id": row_id, **common_fields}
        for row_id in row_ids
    )
    return table(spark, "payment_transactions", *rows)


def errors(batch: int) -> list[dict]:
    timestamps = [
        utc_time("01-01") + timedelta(days=batch, hours=hour)
        for hour in range(ROWS_PER_BATCH)
    ]
    row_ids = [f"{i}-{batch}" for i in range(ROWS_PER_BATCH)]
    return [
        {
            "time": timestamp,
            "loaded_at": timestamp,
            "request_id": row_id,
            "message": sync_message(row_id),
        }
        for timestamp, row_id in zip(timestamps, row_ids)
    ]


def refresh_report(spark, folder, batch):
    sync_errors_df = extraction.sync_errors(
        table(spark, "error_records", *errors(batch))
    )
    RunningReport(spark, str(folder)).apply(
        transactions(spark, batch), sync_errors_df, batch
    )


def merge_deliveries(spark, folder, batch):
    LatestDeliveries(spark, str(folder)).merge(transactions(spark, batch), batch)


def count_windows(spark, folder, batch):
    append_input_file(folder / "inbox", "error_records", *errors(batch))
    stream_df = read_table_stream(spark, str(folder / "inbox"), "error_records")
    await_queries(ErrorWindows(spark, str(folder / "store")).start(stream_df))


def add_files(spark, folder, batch):
    landing_dir = folder / f"landed-{batch}"
    for i in range(ROWS_PER_BATCH):
        write_file(
            landing_dir,
            f"{i}-{batch}.gz",
            format_transaction_log("01-01", "r1", id="t1"),
        )
    LogStore(spark, str(folder / "store"), extracts=()).add(
        list_files(spark, str(landing_dir))
    )


@pytest.mark.parametrize(
    "step", [refresh_report, merge_deliveries, count_windows, add_files]
)
def test_batch_cost_does_not_grow_with_history(spark, tmp_path, monkeypatch, step):
    listed_folders = []
    original_folders_holding = filesystem.folders_holding
    shuffled_row_counts = []

    def spy_folders_holding(*args):
        listed_folders.extend(folders := original_folders_holding(*args))
        return folders

    monkeypatch.setattr(filesystem, "folders_holding", spy_folders_holding)
    # Disable automatic broadcast joins: production tables are too large to broadcast.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "1",
    }
    with using_settings(spark, settings):
        for batch in range(7):
            with measured(spark) as metrics:
                step(spark, tmp_path, batch)
            shuffled_row_counts.append(metrics.rows_shuffled)
    assert 0 < shuffled_row_counts[-1] <= shuffled_row_counts[1]
    assert listed_folders == []


def test_upsert_compaction_limits_file_count_and_write_amplification(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), "id bigint", ["id"], compact_after=3
    )
    for batch in range(31):
        upsert_table.write(spark.range(batch, batch + 1, numPartitions=1), batch)
    assert sorted(collect_rows(upsert_table.read())) == [
        (row_id,) for row_id in range(31)
    ]
    assert len(upsert_table.read().inputFiles()) == len([27, 3, 1])
    total_rows_written = spark.read.parquet(
        str(tmp_path), recursiveFileLookup=True
    ).count()
    assert total_rows_written <= 4 * 31
