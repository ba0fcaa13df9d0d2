"""Fetch raw log records for auditors, exactly as written and with their source locations.

Parsing discards line endings and the original header formatting. These jobs read the text from the
raw file, validate it against the catalogue and add a checksum so that copies can be verified.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2

from ledgerlog.evidence.catalogue import PART_BYTES, RecordCatalogue
from ledgerlog.evidence.originals import RECORD_KEY_FIELDS
from ledgerlog.functions import messages
from ledgerlog.session import run_concurrently
from ledgerlog.sources import log_files
from ledgerlog.workspace import materialize_scratch_table


def fetch_raw_records(
    catalogue: RecordCatalogue,
    record_keys: DataFrame | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Fetch the raw text of the catalogued records that match all of the given filters.

    Args:
        catalogue: Catalogue of record locations.
        record_keys: The ``source_file`` and ``record_no`` of the records to fetch, such as search
            results. Without an ``origin`` column, keys match records from every origin. Duplicate
            keys return the record once, and unknown keys are ignored.
        since: Inclusive start time. Records with a null time are excluded if either bound is set.
        until: Exclusive end time.

    Returns:
        Each record's key, ``time`` and byte range, plus its ``original`` text and ``sha256``. The
        last two are null if ``fault`` is set, meaning the file is ``missing`` or has ``changed``.
    """
    records = catalogue.records
    if since is not None:
        records = records.filter(col("time") >= since)
    if until is not None:
        records = records.filter(col("time") < until)
    if record_keys is not None:
        origin_key = ["origin"] if "origin" in record_keys.columns else []
        records = records.join(record_keys, [*origin_key, *RECORD_KEY_FIELDS], "semi")
    return catalogue.originals(records).select(
        "origin",
        *RECORD_KEY_FIELDS,
        "time",
        "start_offset",
        "byte_length",
        "fault",
        sha2("original", 256).alias("sha256"),
        col("original").cast("string"),
    )


def _sync_error_records(spark: SparkSession, origin: str, logs_dir: str) -> DataFrame:
    scanned = log_files.scan(log_files.list_files(spark, logs_dir), log_files.ALL_FILES)
    is_sync_error = messages.is_error() & messages.is_sync_error(signed=True)
    sync_errors = log_files.select_records(scanned).filter(is_sync_error)
    return materialize_scratch_table(
        sync_errors.select(lit(origin).alias("origin"), *RECORD_KEY_FIELDS),
        "sync-errors",
    )


def fetch_raw_sync_errors(
    spark: SparkSession,
    logs_dirs: Mapping[str, str],
    catalogue_dir: str,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Catalogue log directories with ``RecordCatalogue.write`` and fetch all their raw sync errors.

    Raises:
        FileNotFoundError: If a log directory does not exist.
    """
    catalogue, *error_key_dfs = run_concurrently(
        spark,
        partial(RecordCatalogue.write, spark, logs_dirs, catalogue_dir, part_bytes),
        *(partial(_sync_error_records, spark, *source) for source in logs_dirs.items()),
    )
    return fetch_raw_records(catalogue, reduce(DataFrame.union, error_key_dfs))
