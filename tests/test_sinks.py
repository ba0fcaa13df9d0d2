"""Tests for the report, case file and batch table sinks."""

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from ledgerlog.operators.case_files import build_case_file_entries
from ledgerlog.queries.inputs import Inputs
from ledgerlog.session import using_settings
from ledgerlog.sinks.batches import AppendTable, UpsertTable
from ledgerlog.sinks.case_files import CaseFiles
from ledgerlog.sinks.reports import FILE_FORMATS, write_report
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import table

KEY_VALUE_SCHEMA = "key string, value bigint"


def create_key_value_df(spark, **values: int):
    return spark.createDataFrame(list(values.items()), KEY_VALUE_SCHEMA).coalesce(1)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_report_round_trip_preserves_values(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " ",
        "0",
        "#x",
        '"',
        'a,"b"',
        "a\\",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\N{GREEN SALAD}",
    ]
    row = {"amount": "-0.001", "timestamp": "03-10 05:30:00.000001"}
    report = table(
        spark, "payment_transactions", *({"id": text, **row} for text in texts)
    )
    written_df = write_report(
        report.select("id", *row),
        str(tmp_path / "new [folder]"),
        "report",
        file_format=file_format,
    )
    wall_time = datetime(2024, 3, 10, 5, 30, 0, 1)
    assert_same_rows(
        collect_rows(written_df),
        ((text, Decimal("-0.001"), wall_time) for text in texts),
    )


def test_report_overwrites_only_its_own_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    write_report(create_key_value_df(spark, a=1), str(tmp_path), "report")
    assert collect_rows(
        write_report(create_key_value_df(spark, b=2), str(tmp_path), "report")
    ) == [("b", 2)]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_case_files_are_sorted_and_readable_by_user_id(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    case_files = CaseFiles(spark, str(tmp_path), shards=4)
    entries = build_case_file_entries(inputs.history, inputs.signed_sync_errors)
    case_files.write(entries.withColumn("user_id", lit("from an earlier run")))
    case_files.write(entries)
    assert_same_rows(collect_rows(case_files.read()), collect_rows(entries))
    assert_same_rows(
        collect_rows(case_files.read("hot")),
        collect_rows(entries.filter("user_id = 'hot'")),
    )
    for shard_dir in (tmp_path / "case_files").glob("shard=*"):
        stored_rows = [
            row
            for part_file in sorted(shard_dir.glob("*.parquet"))
            for row in pq.read_table(part_file).to_pylist()
        ]
        sort_keys = [
            (row["user_id"], row["time"] is None, str(row["time"]))
            for row in stored_rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_case_files_are_fully_replaced_under_dynamic_partition_overwrite(
    spark, odd_dir, tmp_path
):
    inputs = Inputs(spark, odd_dir)
    case_files = CaseFiles(spark, str(tmp_path))
    entries = build_case_file_entries(inputs.history, inputs.signed_sync_errors)
    with using_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        case_files.write(entries)
        case_files.write(entries.filter("user_id = 'hot'"))
    assert set(collect_rows(case_files.read(), "user_id")) == {("hot",)}


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    sink = AppendTable(spark, str(tmp_path / "table [1]"), KEY_VALUE_SCHEMA)
    assert collect_rows(sink.read()) == []
    assert sink.write(create_key_value_df(spark, a=1), 0)
    assert not sink.write(create_key_value_df(spark, a=2), 0)
    assert sink.write(create_key_value_df(spark, a=3), 1)
    assert_same_rows(collect_rows(sink.read()), [("a", 1), ("a", 3)])


def test_upsert_keeps_latest_batch_per_key_across_compactions(spark, tmp_path):
    sink = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    expected = {}
    for batch_id, keys in enumerate(["abc", "b", "bd", "", "ad", "a"]):
        changes = dict.fromkeys(keys, batch_id)
        assert sink.write(create_key_value_df(spark, **changes), batch_id)
        assert not sink.write(create_key_value_df(spark, z=0), batch_id)
        expected |= changes
        assert_same_rows(collect_rows(sink.read()), expected.items())
        assert collect_rows(sink.read(only=create_key_value_df(spark, b=0, x=0))) == [
            ("b", expected["b"])
        ]
    assert len(sink.read().inputFiles()) <= 4


def test_truncated_recent_batches_file_falls_back_to_directory_listing(spark, tmp_path):
    sink = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, recent=2)
    for batch_id in (1, 5, 7):
        sink.write(create_key_value_df(spark, a=batch_id), batch_id)
    assert sink.recent_ids() == [5, 7]
    (tmp_path / "_recent").write_bytes((tmp_path / "_recent").read_bytes()[:3])
    assert sink.recent_ids() == [5, 7]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    sink = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    sink.write(create_key_value_df(spark, a=1), 0)
    failing_expr = when(col("key") == "b", raise_error("stopped")).otherwise(
        col("value")
    )
    with pytest.raises(PySparkException):
        sink.write(
            create_key_value_df(spark, a=2, b=2).withColumn("value", failing_expr), 2
        )
    assert collect_rows(sink.read()) == [("a", 1)]
    sink.write(create_key_value_df(spark, a=2, b=2), 2)
    assert_same_rows(collect_rows(sink.read()), [("a", 2), ("b", 2)])
    with pytest.raises(ValueError, match="cannot follow"):
        sink.write(create_key_value_df(spark, a=0), 1)
