"""Tests for fetching records from raw log files. All log text and file corruption are synthetic."""

import gzip
import io
import random
from hashlib import sha256

import pytest

from ledgerlog.evidence.originals import RangeReader
from ledgerlog.plans.exhibits import fetch_raw_records, fetch_raw_sync_errors
from tests.support.compare import assert_same_rows, collect_dicts, collect_rows
from tests.support.rows import (
    utc_time,
    format_log_record,
    format_sync_error_log,
    write_file,
    sync_message,
)
from tests.test_file_parts import build_catalogue, compress_in_members

DAILY_RECORDS = [
    format_log_record(f"01-0{day}", "r", "INFO", f"day {day}").encode()
    for day in (1, 2, 3)
]
GZIP_MEMBERS = [gzip.compress(record) for record in DAILY_RECORDS]

# Use random hex digits so the compressed file spans many blocks.
HIGH_ENTROPY_RECORDS = [
    format_log_record(
        "01-01", f"r{n}", "INFO", random.Random(n).randbytes(500).hex()
    ).encode()
    for n in range(2000)
]


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size: int) -> bytes:
        block = super().read(size)
        self.bytes_read += len(block)
        return block


@pytest.fixture(scope="module")
def noisy_files(spark, tmp_path_factory) -> dict[str, tuple[bytes, list[dict]]]:
    """Return file contents and catalogue rows for the same records in three formats."""
    data = b"".join(HIGH_ENTROPY_RECORDS)
    files = {
        "plain": data,
        "one member": gzip.compress(data),
        "members": compress_in_members(data, 7001),
    }
    catalogue = build_catalogue(spark, tmp_path_factory.mktemp("noisy"), files, 100_000)
    records = collect_dicts(catalogue.records.orderBy("record_no"))
    return {
        name: (content, [record for record in records if record["source_file"] == name])
        for name, content in files.items()
    }


@pytest.mark.parametrize("packing", ["plain", "one member", "members"])
@pytest.mark.parametrize("step", [1, 7, 900])
def test_range_reader_avoids_rereads_and_skips_unneeded_gzip_members(
    noisy_files, packing, step
):
    content, records = noisy_files[packing]
    reader = RangeReader(raw_file := CountingFile(content), len(content))
    for record, original in zip(
        records[::step], HIGH_ENTROPY_RECORDS[::step], strict=True
    ):
        assert reader.read(record) == reader.read(record) == original
    should_skip = step == 900 and packing != "one member"
    assert raw_file.bytes_read <= len(content) / (8 if should_skip else 1)


def test_modified_or_deleted_files_are_reported_per_record(spark, tmp_path):
    plain = b"".join(DAILY_RECORDS)
    compressed = b"".join(GZIP_MEMBERS)
    corrupted = GZIP_MEMBERS[0] + b"?" * len(GZIP_MEMBERS[1]) + GZIP_MEMBERS[2]
    zeroed = GZIP_MEMBERS[0] + bytes(len(GZIP_MEMBERS[1])) + GZIP_MEMBERS[2] * 3
    cases = {
        "edited": (plain, plain.replace(b"day 2", b"day 9"), [None, "changed", None]),
        "shortened": (
            plain,
            DAILY_RECORDS[0] + DAILY_RECORDS[1][:9],
            [None, "changed", "changed"],
        ),
        "appended.gz": (compressed, compressed + GZIP_MEMBERS[0][:15], [None] * 3),
        "wrecked.gz": (compressed, corrupted, [None, "changed", None]),
        "zeroed.gz": (compressed, zeroed, [None, "changed", None]),
        "cut.gz": (
            compressed,
            GZIP_MEMBERS[0] + GZIP_MEMBERS[1][:15],
            [None, "changed", "changed"],
        ),
        "gone": (plain, plain, ["missing"] * 3),
    }
    catalogue = build_catalogue(
        spark, tmp_path, {name: case[0] for name, case in cases.items()}, 999
    )
    for name, (_, new_content, _) in cases.items():
        write_file(tmp_path / "logs", name, new_content)
    (tmp_path / "logs" / "gone").unlink()
    assert_same_rows(
        collect_rows(
            fetch_raw_records(catalogue),
            "source_file",
            "record_no",
            "fault",
            "original",
        ),
        (
            (
                name,
                record_no,
                fault,
                None if fault else DAILY_RECORDS[record_no - 1].decode(),
            )
            for name, (_, _, faults) in cases.items()
            for record_no, fault in enumerate(faults, start=1)
        ),
    )


def test_records_are_filtered_by_time_range_and_key(spark, tmp_path):
    catalogue = build_catalogue(
        spark, tmp_path, {"log": b"".join([b"undated\n", *DAILY_RECORDS])}, 50
    )
    keys = [("log", 1), ("log", 3), ("log", 3), ("log", 9), ("other", 2), (None, None)]
    keys_df = spark.createDataFrame(keys, "source_file string, record_no bigint")

    def fetch_record_numbers(*filters, **time_bounds) -> list[int]:
        records_df = fetch_raw_records(catalogue, *filters, **time_bounds)
        return sorted(
            record_no for (record_no,) in collect_rows(records_df, "record_no")
        )

    assert fetch_record_numbers(since=utc_time("01-01"), until=utc_time("01-03")) == [
        2,
        3,
    ]
    assert fetch_record_numbers(keys_df) == [1, 3]
    assert fetch_record_numbers(keys_df, since=utc_time("01-01")) == [3]
    assert fetch_record_numbers(keys_df.limit(0)) == []


def test_raw_sync_errors_preserve_line_endings_and_origin(spark, tmp_path):
    error_log = format_sync_error_log("01-01", "r1", "u1", -1.5, 2).replace(
        "\n", "\r\n"
    )
    info_log = format_log_record("01-01", "r2", "INFO", sync_message("u2"))
    write_file(tmp_path / "east", "a.gz", info_log + error_log)
    write_file(tmp_path / "west", "a.gz", error_log + info_log)
    log_dirs = {origin: str(tmp_path / origin) for origin in ("east", "west")}
    expected_fields = (
        len(error_log),
        None,
        sha256(error_log.encode()).hexdigest(),
        error_log,
    )
    assert sorted(
        collect_rows(
            fetch_raw_sync_errors(spark, log_dirs, str(tmp_path / "catalogue"))
        )
    ) == [
        ("east", "a.gz", 2, utc_time("01-01"), len(info_log), *expected_fields),
        ("west", "a.gz", 1, utc_time("01-01"), 0, *expected_fields),
    ]
