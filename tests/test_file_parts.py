"""Tests for split-based file reading and the record byte-range catalogue.

All log text and file corruption in these tests is synthetic.
"""

import gzip
import struct
from collections import Counter
from dataclasses import replace
from zlib import crc32

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerlog.evidence.catalogue import RecordCatalogue
from ledgerlog.sources import log_files
from ledgerlog.sources.parts import Splitter
from ledgerlog.sources.storage import Storage
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import utc_time, format_sync_error_log, write_file
from tests.support.work import measured

FIRST_RECORD = b"2024-01-01T00:00:00Z one\r\n\r\n"
SECOND_RECORD = (
    "2024-01-02T00:00:00.5Z two é玄😀\n  2024-01-03T00:00:00Z indented\r".encode()
)
LARGE_LOG = "".join(
    format_sync_error_log("01-01", f"r{n}", f"u{n * 7919}") for n in range(3000)
).encode()


def compress_in_members(data: bytes, size: int) -> bytes:
    return b"".join(
        gzip.compress(data[offset : offset + size])
        for offset in range(0, len(data), size)
    )


def compress_with_embedded_header(data: bytes) -> bytes:
    """Build a gzip member whose extra field holds the header of a second, overlapping valid member."""
    member = gzip.compress(data)
    return b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H", 10) + member


def compress_with_comment(data: bytes, comment: bytes) -> bytes:
    extra = struct.pack("<H", len(comment)) + comment
    return b"\x1f\x8b\x08\x04" + bytes(6) + extra + gzip.compress(data)[10:]


VALID_FILES = {
    "plain": FIRST_RECORD + SECOND_RECORD + FIRST_RECORD,
    "a byte at a time.gz": compress_in_members(SECOND_RECORD + FIRST_RECORD, 1),
    "blank lead.gz": compress_in_members(
        " \N{NO-BREAK SPACE}\n\n".encode() + FIRST_RECORD, 2
    ),
    "lead": b"\n \nleft over\n" + FIRST_RECORD,
    "empty members first.gz": gzip.compress(b"") * 3
    + bytes(70)
    + gzip.compress(b"no time"),
    "marked": "\N{BOM}".encode() + FIRST_RECORD + FIRST_RECORD,
    "other digits": FIRST_RECORD
    + "٢٠٢٤-01-01T00:00:00Z x\néééé-01-01T00:00:00Z y\n".encode(),
    "long time": FIRST_RECORD
    + b"2024-01-01T00:00:00."
    + b"1" * 150
    + b"Z\n2024-01-01T00:00",
    "decoys.gz": compress_with_embedded_header(FIRST_RECORD) * 4
    + compress_with_comment(SECOND_RECORD, gzip.compress(FIRST_RECORD) * 2) * 2,
    "blank": b"\n \r\n",
    "nothing": b"",
}
CORRUPT_FILES = {
    "truncated": compress_in_members(FIRST_RECORD * 4, 20)[:-3],
    "bad_checksum": gzip.compress(FIRST_RECORD)[:-8]
    + bytes(8)
    + compress_in_members(FIRST_RECORD * 4, 20),
    "corrupt": gzip.compress(b"\xff")
    + compress_in_members(FIRST_RECORD * 4, 20)
    + b"stray",
    "bad_text": FIRST_RECORD * 4 + SECOND_RECORD[:28],
}


def write_log_files(tmp_path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        write_file(tmp_path / "logs", path, content)
    return str(tmp_path / "logs")


def build_catalogue(
    spark, tmp_path, files: dict[str, bytes], part_bytes: int
) -> RecordCatalogue:
    log_dirs = {"logs": write_log_files(tmp_path, files)}
    RecordCatalogue.write(spark, log_dirs, str(tmp_path / "catalogue"), part_bytes)
    return RecordCatalogue.open(spark, str(tmp_path / "catalogue"))


def test_byte_ranges_match_hand_computed_values(spark, tmp_path):
    head = gzip.compress(b"\n" + FIRST_RECORD[:-1])
    tail = gzip.compress(b"\n2024-13-01T00:00:00Z")
    files = {"a.gz": head + bytes(2) + tail, "b": b"x\r" + FIRST_RECORD}
    assert sorted(
        collect_rows(build_catalogue(spark, tmp_path, files, 16).records)
    ) == [
        ("logs", "a.gz", 1, utc_time("01-01"), 1, 28, 0, 1, crc32(FIRST_RECORD)),
        (
            "logs",
            "a.gz",
            2,
            None,
            29,
            20,
            len(head) + 2,
            1,
            crc32(b"2024-13-01T00:00:00Z"),
        ),
        ("logs", "b", 1, None, 0, 2, None, None, crc32(b"x\r")),
        ("logs", "b", 2, utc_time("01-01"), 2, 28, None, None, crc32(FIRST_RECORD)),
    ]


@pytest.mark.parametrize("part_bytes", [1, 7, 23, 64, 1 << 20])
def test_catalogue_is_independent_of_split_size(spark, tmp_path, part_bytes):
    catalogue = build_catalogue(
        spark, tmp_path, VALID_FILES | CORRUPT_FILES, part_bytes
    )
    originals_df = catalogue.originals(catalogue.records)
    expected = [
        row for file in VALID_FILES.items() for row in brute_force.locate(*file)
    ]
    assert len(expected) == 21
    assert_same_rows(
        collect_rows(originals_df.drop("origin", "member_skip")),
        (
            (*location, crc32(original), None, original)
            for *location, original in expected
        ),
    )
    assert_same_rows(
        collect_rows(catalogue.unreadable_files, "source_file", "fault"),
        zip(CORRUPT_FILES, CORRUPT_FILES),
    )


def test_appended_archive_offsets_match_brute_force(spark, any_dir, tmp_path):
    archives = brute_force.archives(any_dir, "appended_archives")
    files = {"nothing": b""} | {
        file["source_file"]: file["content"] for file in archives
    }
    locations_df = build_catalogue(spark, tmp_path, files, 1500).records.drop(
        "origin", "member_skip"
    )
    expected = (row for file in files.items() for row in brute_force.locate(*file))
    assert_same_rows(
        collect_rows(locations_df),
        ((*location, crc32(original)) for *location, original in expected),
    )


@pytest.mark.parametrize(
    "content",
    [LARGE_LOG, compress_in_members(LARGE_LOG, 777)],
    ids=["plain", "members"],
)
def test_large_file_is_ingested_in_parallel_without_shuffling_text(
    spark, tmp_path, content
):
    files_df = log_files.list_files(
        spark, write_log_files(tmp_path, {"large": content, "small": FIRST_RECORD})
    )
    options = replace(log_files.ALL_FILES, large_file_bytes=len(content) // 100)
    with measured(spark) as metrics:
        records_df = log_files.select_records(log_files.scan(files_df, options))
        rows = collect_rows(records_df.withColumn("task", spark_partition_id()))
    expected = brute_force.parse("large", LARGE_LOG.decode())
    expected += brute_force.parse("small", FIRST_RECORD.decode())
    assert_same_rows((row[:-1] for row in rows), expected)
    assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 3
    assert metrics.rows_shuffled < 400


@pytest.mark.parametrize("name", [*CORRUPT_FILES, "blank"])
def test_split_and_whole_file_reads_report_same_status(spark, tmp_path, name):
    files_df = log_files.list_files(
        spark, write_log_files(tmp_path, {"a.gz": (VALID_FILES | CORRUPT_FILES)[name]})
    )
    whole_file_options = log_files.ALL_FILES if name == "blank" else log_files.GZIP_ONLY
    expected, actual = (
        collect_rows(log_files.scan(files_df, options).drop("detail"))
        for options in (
            whole_file_options,
            replace(whole_file_options, large_file_bytes=3),
        )
    )
    assert len(actual) == 1 and actual == expected


def test_ignores_bytes_appended_after_listing(spark, tmp_path):
    files_df = log_files.list_files(
        spark,
        write_log_files(tmp_path, {"a.gz": compress_in_members(FIRST_RECORD * 3, 9)}),
    )
    with open(tmp_path / "logs" / "a.gz", "ab") as log_file:
        log_file.write(gzip.compress(FIRST_RECORD)[:20])
    splitter = Splitter(Storage(), 50)
    chunks_df = splitter.pieces(splitter.plan(files_df), 1000).orderBy("records_before")
    assert (
        "".join(text for (text,) in collect_rows(chunks_df, "text")).count(" one\n\n")
        == 3
    )
