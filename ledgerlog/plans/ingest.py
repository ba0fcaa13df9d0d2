"""Full load of a log directory. For incremental ingestion, see ``log_store``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlog.filesystem import escape_glob
from ledgerlog.operators import exports
from ledgerlog.operators.records import RECORD_CONTENT
from ledgerlog.sinks.reports import write_report
from ledgerlog.sources import log_files
from ledgerlog.workspace import materialize_scratch_table


def ingest_folder(
    spark: SparkSession,
    logs_dir: str,
    output_dir: str,
    read_options: log_files.ReadOptions = log_files.GZIP_ONLY,
) -> DataFrame:
    """Scan a log directory once and return the stored records, each with its file's ``packing``.

    Writes the ``scan`` table (see ``log_files.scan``) and the ``unreadable_files`` report to
    ``output_dir``, overwriting the output of any previous run.

    Raises:
        FileNotFoundError: If the log directory does not exist.
    """
    scanned = log_files.scan(log_files.list_files(spark, logs_dir), read_options)
    scan_path = f"{output_dir}/scan"
    scanned.write.parquet(scan_path, mode="overwrite")
    stored_scan = spark.read.schema(scanned.schema).parquet(escape_glob(scan_path))
    write_report(
        log_files.unreadable_files(stored_scan), output_dir, "unreadable_files"
    )
    return log_files.select_records(stored_scan, "packing")


def read_deduplicated_records(
    files: DataFrame, read_options: log_files.ReadOptions = log_files.GZIP_ONLY
) -> DataFrame:
    """Read records with their ``log_name``, deduplicated across exports of the same log.

    Files are read once. Most logs have a single export; only those with several are shuffled.
    """
    records = materialize_scratch_table(
        log_files.select_records(log_files.scan(files, read_options)), "records"
    )
    single_export_records, multi_export_records = exports.split_by_export_count(
        records, files
    )
    return single_export_records.select(
        exports.log_name(), *RECORD_CONTENT
    ).unionByName(exports.deduplicate_exports(multi_export_records))
