"""Read log records from files in a directory tree or an archive table.

``list_files`` and ``archived_files`` return a DataFrame of files. ``scan`` reads those files once,
and both the records and the per-file status are derived from that single scan.
"""

import fnmatch
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    substr,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlog import filesystem
from ledgerlog.functions.log_format import STANDARD_HEADER
from ledgerlog.operators.records import RECORD_COLUMNS, parse_headers, split_records
from ledgerlog.session import get_shuffle_partitions
from ledgerlog.sources.parts import Splitter
from ledgerlog.sources.storage import ENTRIES_SCHEMA, Storage
from ledgerlog.sources.unpacking import CHUNKS_SCHEMA, Unpacker
from ledgerlog.workspace import checkpoint

_MIB = 1024 * 1024


@dataclass(frozen=True)
class ReadOptions:
    """Options for selecting and reading log files.

    Attributes:
        name_filter: Case-sensitive file name glob. Non-matching files are ignored.
        accept_plain: Read files that are not gzipped as plain text, instead of skipping them.
        header_pattern: The pattern for a record's first line; see ``parse_headers``.
        large_file_bytes: Larger files may be read in parallel, in splits of this size.
        piece_chars: Chunk size, in characters, for passing long text downstream.
    """

    name_filter: str = "*.gz"
    accept_plain: bool = False
    header_pattern: str = STANDARD_HEADER
    large_file_bytes: int = 32 * _MIB
    piece_chars: int = 4 * _MIB


GZIP_ONLY = ReadOptions()
ALL_FILES = ReadOptions(name_filter="*", accept_plain=True)


def list_files(
    spark: SparkSession, logs_dir: str, seconds_per_level: float = 2
) -> DataFrame:
    """Recursively list all files under ``logs_dir``. Use ``scan`` to read their content.

    ``source_file`` is relative to ``logs_dir``. Directory symlinks are not followed, though
    ``logs_dir`` itself may be one. Tasks list the tree level by level. Each task recurses for
    ``seconds_per_level``, after which unvisited directories are redistributed across tasks.

    Raises:
        FileNotFoundError: If the directory does not exist.
    """
    if not filesystem.is_folder(spark, logs_dir):
        raise FileNotFoundError(f"The logs folder does not exist: {logs_dir}")
    root = filesystem.resolve_uri(spark, logs_dir)
    is_dir = isnull("size_bytes")
    walk = partial(Storage(filesystem.hadoop_settings(spark)).walk, seconds_per_level)
    pending_dirs = spark.range(1, numPartitions=1).select(lit(root).alias("uri"))
    files_by_level = []
    while True:
        entries = checkpoint(
            pending_dirs.mapInArrow(walk, from_arrow_schema(ENTRIES_SCHEMA))
        )
        files_by_level.append(entries.where(~is_dir))
        if entries.where(is_dir).isEmpty():
            break
        pending_dirs = entries.where(is_dir).repartition(
            get_shuffle_partitions(spark), "uri"
        )
    return reduce(DataFrame.union, files_by_level).select(
        substr("uri", lit(len(root) + 2)).alias("source_file"),
        substring_index("uri", "/", -1).alias("name"),
        "size_bytes",
        "uri",
    )


def archived_files(archives: DataFrame) -> DataFrame:
    """Return the files in an archive table with ``source_file`` and ``content`` columns."""
    size = octet_length("content").cast("bigint")
    name = substring_index("source_file", "/", -1)
    return archives.select(
        "source_file", name.alias("name"), size.alias("size_bytes"), "content"
    )


def _read_chunks_from_parts(
    files: DataFrame, storage: Storage, options: ReadOptions
) -> DataFrame:
    splitter = Splitter(storage, options.large_file_bytes, options.accept_plain)
    splits = checkpoint(splitter.plan(files))
    is_oversized = col("exit") - col("entry") > 2 * options.large_file_bytes
    regular, oversized = (
        splitter.pieces(splits.where(condition), options.piece_chars)
        for condition in (~is_oversized, is_oversized)
    )
    without_text = splits.where(isnull("entry")).withColumn("text", lit(None))
    # A single task must decompress each gzip member, but the costlier parsing can be parallelized.
    repartitioned = oversized.repartition("source_file", "records_before")
    return regular.union(repartitioned).union(without_text.select(CHUNKS_SCHEMA.names))


def _read_text_chunks(
    files: DataFrame, options: ReadOptions, salvage: bool
) -> DataFrame:
    """Read each file into text chunks in one task, splitting files that would cause stragglers."""
    spark = files.sparkSession
    size = col("size_bytes")
    storage = Storage(filesystem.hadoop_settings(spark))
    unpacker = Unpacker(storage, options.piece_chars, options.accept_plain, salvage)
    is_log = col("name").rlike(rf"\A{fnmatch.translate(options.name_filter)}\z")

    def unpack(df: DataFrame) -> DataFrame:
        flagged = df.withColumn("is_log", is_log).drop("name")
        return flagged.mapInArrow(unpacker, from_arrow_schema(CHUNKS_SCHEMA))

    if "content" in files.columns:
        return unpack(files.withColumn("content", when(is_log, col("content"))))

    def repartition_and_unpack(df: DataFrame) -> DataFrame:
        # Set the partition count explicitly: a file listing's small size hides the work per row.
        return unpack(df.repartition(get_shuffle_partitions(spark), "source_file"))

    total_size, max_size = (
        files.where(is_log).agg(F.sum(size), F.max(size)).fillna(0).first()
    )
    threshold = max(
        options.large_file_bytes, total_size // spark.sparkContext.defaultParallelism
    )
    if max_size <= threshold:
        return repartition_and_unpack(files)
    is_oversized = is_log & (size > threshold)
    oversized_files = files.where(is_oversized)
    return repartition_and_unpack(files.where(~is_oversized)).union(
        repartition_and_unpack(oversized_files).repartition(
            "source_file", "records_before"
        )
        if salvage
        else _read_chunks_from_parts(oversized_files, storage, options)
    )


def _read(files: DataFrame, options: ReadOptions, salvage: bool) -> DataFrame:
    records = split_records(_read_text_chunks(files, options, salvage), keep_empty=True)
    return (
        parse_headers(records, options.header_pattern)
        .withColumn("record_no", col("records_before") + col("record_no"))
        .select(*RECORD_COLUMNS, "size_bytes", "packing", "fault", "detail")
    )


def scan(files: DataFrame, options: ReadOptions = GZIP_ONLY) -> DataFrame:
    """Return all records of readable files, plus a row with a null ``record_no`` per other file.

    A file with any corruption yields no records, and its error is reported in ``fault``.
    """
    return _read(files, options, salvage=False)


def select_records(scan_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the records from a ``scan`` result, with any ``extra_columns`` such as ``packing``."""
    return scan_df.where(isnotnull("record_no")).select(*RECORD_COLUMNS, *extra_columns)


def _record_stats_columns() -> list[Column]:
    return [
        count("record_no").alias("record_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    ]


def get_file_status(scan_df: DataFrame) -> DataFrame:
    """Return the status of each scanned file: read, ignored, empty, bad_gzip or bad_text."""
    status = (
        when(isnull("packing"), "ignored")
        .when(col("fault") == "bad_text", "bad_text")
        .when(isnotnull("fault"), "bad_gzip")
        .when(col("record_count") == 0, "empty")
        .otherwise("read")
    )
    stats_columns = ("size_bytes", "record_count", "first_time", "last_time")
    return (
        scan_df.groupBy("source_file", "size_bytes", "packing", "fault", "detail")
        .agg(*_record_stats_columns())
        .select("source_file", status.alias("status"), *stats_columns, "detail")
    )


def file_status_after(
    files: DataFrame, records: DataFrame, options: ReadOptions
) -> DataFrame:
    """Compute ``get_file_status`` output from stored records, rescanning only files with none."""
    stats = records.groupBy("source_file").agg(
        *_record_stats_columns(), lit("read").alias("status")
    )
    files_with_stats = checkpoint(files.join(stats, "source_file", "left"))
    matched = files_with_stats.where(isnotnull("status")).select(
        "size_bytes", *stats.columns
    )
    unmatched = files_with_stats.where(isnull("status")).select(*files.columns)
    return get_file_status(scan(unmatched, options)).unionByName(
        matched, allowMissingColumns=True
    )


def unreadable_files(scan_df: DataFrame) -> DataFrame:
    """Return the files ``scan`` could not read and their errors, rebalanced into few partitions."""
    skipped = scan_df.where(isnotnull("fault"))
    return skipped.select("source_file", "fault", "detail").hint(
        "rebalance", "source_file"
    )


def salvage_records(files: DataFrame, options: ReadOptions = GZIP_ONLY) -> DataFrame:
    """Recover intact records from all gzip members of the files that ``scan`` skips.

    A record is dropped if data is missing at either boundary or it contains undecodable bytes.
    Original record numbers are preserved up to the first gap and continue sequentially after it.
    ``verified`` means the archive's checksums passed for the whole file, which is only possible
    when the failure is a text encoding error.
    """
    records = select_records(_read(files, options, salvage=True), "fault")
    return records.withColumn("verified", col("fault") == "bad_text")
