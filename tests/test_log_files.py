"""Tests for reading log files. All file corruption in these tests is synthetic."""

import gzip
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerlog import filesystem
from ledgerlog.operators.exports import deduplicate_exports
from ledgerlog.operators.records import RECORD_COLUMNS
from ledgerlog.plans.ingest import ingest_folder
from ledgerlog.queries import logs
from ledgerlog.session import using_settings
from ledgerlog.sources import log_files
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import format_sync_error_log, write_file, table

LOG_TEXT = "".join(
    format_sync_error_log("01-01", f"r{n}", f"u{n * 7919}", n, n * n)
    for n in range(400)
)
COMPRESSED_LOG = gzip.compress(LOG_TEXT.encode())

# Low thresholds, so that even the test files are treated as large and split into many chunks.
CHUNKED_READ_OPTIONS = replace(
    log_files.GZIP_ONLY, large_file_bytes=1_000, piece_chars=500
)


@pytest.mark.parametrize(
    "options", [log_files.GZIP_ONLY, log_files.ALL_FILES, CHUNKED_READ_OPTIONS]
)
def test_ingest_with_special_characters_in_paths_matches_brute_force(
    spark, odd_dir, tmp_path, options
):
    logs_dir = tmp_path / "logs [2024] {a} 100%+"
    for file in brute_force.archives(odd_dir):
        write_file(logs_dir, file["source_file"], file["content"])
    records_df = ingest_folder(
        spark, f"{logs_dir}/", str(tmp_path / "out [1]"), options
    )
    expected = brute_force.read_archived_records(odd_dir, options.accept_plain)
    assert_same_rows(collect_rows(records_df, *RECORD_COLUMNS), expected)


HIDDEN_NAMES = [
    "_x.gz",
    ".x.gz",
    "_dir/a.gz",
    ".dir/deeper/b.gz",
    "a=1/_SUCCESS.gz",
    "b/c:d.gz",
]


@pytest.mark.parametrize("seconds_per_level", [0, 60])
def test_listing_excludes_only_checksum_files(spark, tmp_path, seconds_per_level):
    logs_with_crc_suffix = [".alone.crc", "..x.gz.crc"]
    for name in [*HIDDEN_NAMES, *logs_with_crc_suffix]:
        write_file(tmp_path, name, COMPRESSED_LOG)
    write_file(tmp_path, "._x.gz.crc", b"crc\0" + bytes(8))
    (tmp_path / "empty").mkdir()
    files_df = log_files.list_files(spark, str(tmp_path), seconds_per_level)
    assert_same_rows(
        collect_rows(files_df, "source_file", "size_bytes"),
        (
            (name, len(COMPRESSED_LOG))
            for name in [*HIDDEN_NAMES, *logs_with_crc_suffix]
        ),
    )


def test_listing_excludes_checksum_file_written_by_hadoop(spark, tmp_path):
    filesystem.write_text_file(spark, str(tmp_path / "a"), "text")
    assert (tmp_path / ".a.crc").exists()
    assert collect_rows(log_files.list_files(spark, str(tmp_path)), "source_file") == [
        ("a",)
    ]


def test_listing_skips_symlinked_subdirectories(spark, tmp_path):
    logs_dir = tmp_path / "logs"
    write_file(logs_dir, "export/a.gz", COMPRESSED_LOG)
    write_file(tmp_path, "outside.gz", COMPRESSED_LOG)
    symlinks = {
        "latest": "export",
        "export/up": "..",
        "b.gz": "../outside.gz",
        "broken": "nowhere",
    }
    for link, target in symlinks.items():
        (logs_dir / link).symlink_to(target)
    (tmp_path / "linked-logs").symlink_to(logs_dir)
    files_df = log_files.list_files(spark, str(tmp_path / "linked-logs"))
    assert sorted(collect_rows(files_df, "source_file")) == [
        ("b.gz",),
        ("export/a.gz",),
    ]


def test_ingested_files_match_files_with_read_status(spark, odd_dir, tmp_path):
    for file in brute_force.archives(odd_dir):
        write_file(tmp_path / "logs", file["source_file"], file["content"])
    records_df = ingest_folder(spark, str(tmp_path / "logs"), str(tmp_path / "out"))
    status_df = logs.log_file_status(spark, odd_dir)
    readable_files = collect_rows(status_df.filter("status = 'read'"), "source_file")
    assert set(collect_rows(records_df, "source_file")) == set(readable_files)
    assert {path[0] for (path,) in readable_files} >= {"_", "."}


@pytest.mark.parametrize("options", [log_files.GZIP_ONLY, CHUNKED_READ_OPTIONS])
def test_reads_small_and_large_files_through_viewfs(spark, tmp_path, options):
    write_file(tmp_path, "_logs/a.gz", LOG_TEXT)
    mount_table = f"size{options.piece_chars}"
    link_conf_key = f"fs.viewfs.mounttable.{mount_table}.link./in"
    spark._jsc.hadoopConfiguration().set(link_conf_key, tmp_path.as_uri())
    files_df = log_files.list_files(spark, f"viewfs://{mount_table}/in/_logs")
    records_df = log_files.select_records(log_files.scan(files_df, options))
    assert_same_rows(collect_rows(records_df), brute_force.parse("a.gz", LOG_TEXT))


def test_large_file_is_parsed_in_parallel(spark, tmp_path):
    write_file(tmp_path, "huge.gz", LOG_TEXT * 20)
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        scanned_df = log_files.scan(
            log_files.list_files(spark, str(tmp_path)), CHUNKED_READ_OPTIONS
        )
        record_numbers, partition_ids = zip(
            *collect_rows(scanned_df.select("record_no", spark_partition_id()))
        )
    assert sorted(record_numbers) == list(range(1, 8_001))
    assert max(Counter(partition_ids).values()) < 8_000 / 3


def test_empty_folder_preserves_schema(spark, tmp_path):
    records_df = log_files.select_records(
        log_files.scan(log_files.list_files(spark, str(tmp_path)))
    )
    assert (records_df.columns, records_df.count()) == (list(RECORD_COLUMNS), 0)


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        log_files.list_files(spark, str(tmp_path / "missing"))


def test_status_is_reported_for_every_file(spark, any_dir):
    expected = []
    for file in brute_force.archives(any_dir):
        status, records = brute_force.read_file(file["source_file"], file["content"])
        timestamps = [record.time for record in records if record.time] or [None]
        expected.append(
            (
                file["source_file"],
                status,
                len(file["content"]),
                len(records),
                min(timestamps),
                max(timestamps),
            )
        )
    assert_same_rows(
        collect_rows(logs.log_file_status(spark, any_dir).drop("detail")), expected
    )


def test_deduplicates_overlapping_exports(spark, any_dir):
    counts_by_file = {}
    for record in brute_force.read_archived_records(any_dir):
        log_name = record.source_file.split("/", 1)[-1]
        counts_by_file.setdefault(record.source_file, Counter())[
            log_name, *record[:8]
        ] += 1
    max_counts = Counter()
    for counts in counts_by_file.values():
        max_counts |= counts
    assert_same_rows(
        collect_rows(logs.dedupe_overlapping_exports(spark, any_dir)),
        max_counts.elements(),
    )


def test_deduplication_keeps_max_duplicate_count_across_exports(spark):
    counts_by_file = {"export-1/log": 7, "export-2/log": 11, "export-3/log": 9}
    rows = [
        {"source_file": path, "message": "x"}
        for path, count in counts_by_file.items()
        for _ in range(count)
    ]
    assert (
        deduplicate_exports(
            table(spark, "log_records", *rows), copies_per_row=3
        ).count()
        == 11
    )


def read_salvaged_records(spark, content: bytes, options: log_files.ReadOptions):
    archives_df = table(
        spark, "log_archives", {"source_file": "f.gz", "content": content}
    )
    rows = collect_rows(
        log_files.salvage_records(log_files.archived_files(archives_df), options)
    )
    return sorted((row[:-2] for row in rows), key=lambda row: row[-1]), {
        row[-2:] for row in rows
    }


@pytest.mark.parametrize("options", [log_files.GZIP_ONLY, CHUNKED_READ_OPTIONS])
class TestSalvage:
    intact = brute_force.parse("f.gz", LOG_TEXT)

    def test_skips_valid_file(self, spark, options):
        assert read_salvaged_records(spark, COMPRESSED_LOG, options) == ([], set())

    def test_recovers_complete_leading_records_from_truncated_file(
        self, spark, options
    ):
        records, labels = read_salvaged_records(
            spark, COMPRESSED_LOG[: len(COMPRESSED_LOG) * 3 // 4], options
        )
        assert 280 < len(records) < 320
        assert (records, labels) == (
            self.intact[: len(records)],
            {("truncated", False)},
        )

    def test_recovers_all_records_when_trailer_is_missing(self, spark, options):
        assert read_salvaged_records(spark, COMPRESSED_LOG[:-8], options) == (
            self.intact,
            {("truncated", False)},
        )

    def test_recovers_all_records_as_unverified_on_bad_checksum(self, spark, options):
        corrupt_content = COMPRESSED_LOG[:-8] + bytes(4) + COMPRESSED_LOG[-4:]
        assert read_salvaged_records(spark, corrupt_content, options) == (
            self.intact,
            {("bad_checksum", False)},
        )

    def test_drops_only_record_with_invalid_utf8(self, spark, options):
        corrupt_content = gzip.compress(
            LOG_TEXT.encode().replace(b"'u7919'", b"'u79\xff9'")
        )
        assert read_salvaged_records(spark, corrupt_content, options) == (
            self.intact[:1] + self.intact[2:],
            {("bad_text", True)},
        )

    def test_reads_members_after_bad_checksum(self, spark, options):
        first_member = gzip.compress(LOG_TEXT[:200].encode())
        second_member = gzip.compress(LOG_TEXT[200:].encode())
        corrupt_content = (
            first_member[:-8] + bytes(4) + first_member[-4:] + second_member + bytes(9)
        )
        assert read_salvaged_records(spark, corrupt_content, options) == (
            self.intact,
            {("bad_checksum", False)},
        )

    def test_resumes_after_truncated_member_and_drops_partial_records(
        self, spark, options
    ):
        split_offset = LOG_TEXT.index("r200") + 30
        first_member = gzip.compress(LOG_TEXT[:split_offset].encode())
        second_member = gzip.compress(LOG_TEXT[split_offset:].encode())
        records, _ = read_salvaged_records(
            spark, first_member[: len(first_member) // 2] + second_member, options
        )
        recovered_rows, intact_rows = (
            [row[:-1] for row in rows] for rows in (records, self.intact)
        )
        n_leading = len(records) - 199
        assert 60 < n_leading < 110
        assert recovered_rows == intact_rows[:n_leading] + intact_rows[201:]

    def test_reads_member_after_corrupt_header(self, spark, options):
        corrupt_content = (
            COMPRESSED_LOG + b"rubbish" + COMPRESSED_LOG[7:] + COMPRESSED_LOG
        )
        records, _ = read_salvaged_records(spark, corrupt_content, options)
        assert [row[:-1] for row in records] == [row[:-1] for row in self.intact] * 2

    def test_literal_replacement_character_is_not_treated_as_corruption(
        self, spark, options
    ):
        text = LOG_TEXT.replace("'u0'", "'u\N{REPLACEMENT CHARACTER}'")
        records, _ = read_salvaged_records(
            spark, gzip.compress(text.encode() + b"\xff"), options
        )
        assert records == brute_force.parse("f.gz", text)[:-1]

    def test_reads_plain_text_with_gzip_extension(self, spark, options):
        assert read_salvaged_records(spark, LOG_TEXT.encode(), options) == (
            self.intact,
            {("not_gzip", False)},
        )


def test_salvage_processes_only_unreadable_files(spark, data_dir):
    status_by_file = dict(
        collect_rows(logs.log_file_status(spark, data_dir), "source_file", "status")
    )
    recovered_files = collect_rows(
        logs.salvage_damaged_logs(spark, data_dir), "source_file"
    )
    assert {status_by_file[path] for (path,) in recovered_files} == {
        "bad_gzip",
        "bad_text",
    }
