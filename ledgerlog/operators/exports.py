"""Deduplicate records across overlapping exports of the same log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    instr,
    least,
    lit,
    sequence,
    substr,
)

from ledgerlog.operators.lookup import broadcast_if_small
from ledgerlog.operators.records import RECORD_CONTENT

COPIES_PER_ROW = 10_000


def log_name() -> Column:
    """Derive the log name by stripping the top-level export directory from the file path."""
    return substr("source_file", instr("source_file", "/") + 1).alias("log_name")


def split_by_export_count(
    records: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split records into those from logs with one export and those from logs with several."""
    multi_export_logs = broadcast_if_small(
        files.groupBy(log_name()).count().filter("count > 1")
    )
    keyed = records.withColumn("log_name", log_name())
    single, multiple = (
        keyed.join(multi_export_logs, "log_name", how) for how in ("anti", "semi")
    )
    return single.drop("log_name"), multiple.drop("log_name")


def deduplicate_exports(
    records: DataFrame, copies_per_row: int = COPIES_PER_ROW
) -> DataFrame:
    """Deduplicate across a log's exports, keeping each record's maximum count in any one export.

    Duplicates that the service itself logged are preserved, as are identical records from
    different logs.
    """
    dedup_keys = ("log_name", *RECORD_CONTENT)
    # Split large counts into chunks that are shuffled separately. This avoids skew from a single
    # task writing every copy of a heavily duplicated record.
    chunk_offsets = sequence(lit(0), col("copies") - 1, lit(copies_per_row))
    chunk_size = least(col("copies") - col("start"), lit(copies_per_row))
    return (
        records.withColumn("log_name", log_name())
        .groupBy(*dedup_keys, "source_file")
        .agg(count("*").alias("copies"))
        .withColumn("start", explode(chunk_offsets))
        .groupBy(*dedup_keys, "start")
        .agg(F.max(chunk_size).alias("kept"))
        .withColumn("copy", explode(sequence(lit(1), "kept")))
        .select(*dedup_keys)
    )
