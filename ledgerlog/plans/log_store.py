"""Incremental ingestion of a log directory: each run loads only the unprocessed files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ledgerlog import schemas
from ledgerlog.operators import extraction
from ledgerlog.plans.settled_folders import ProcessedFolders
from ledgerlog.session import run_concurrently
from ledgerlog.sinks.batches import AppendTable, UpsertTable
from ledgerlog.sources import log_files
from ledgerlog.workspace import checkpoint

# Schema and extraction function for each table that can be derived from the records.
_EXTRACTS = {
    "transactions": (
        schemas.TRANSACTIONS,
        partial(extraction.transactions, signed=True),
    ),
    "errors": (schemas.ERRORS, extraction.errors),
}


class LogStore:
    """The ``records`` table, its derived ``extracts`` and the ``files`` manifest in ``store_dir``.

    Files are identified by path. The manifest is written last, and a batch becomes visible in the
    other tables only once it is committed there. This keeps the tables consistent, and retrying an
    interrupted run leaves no partial output behind.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        extracts: Sequence[str] = (*_EXTRACTS,),
    ):
        self._spark = spark
        self._extracts = extracts
        manifest_schema = f"{schemas.FILE_STATUS}, run_no int"
        self._files = UpsertTable(
            spark, f"{store_dir}/files", manifest_schema, ["source_file"]
        )
        self._folders = ProcessedFolders(spark, f"{store_dir}/folders")
        table_schemas = {"records": schemas.LOG_RECORDS}
        table_schemas |= {
            name: f"{_EXTRACTS[name][0]}, source_file string" for name in extracts
        }
        self._tables = {
            name: AppendTable(spark, f"{store_dir}/{name}", schema)
            for name, schema in table_schemas.items()
        }

    def ingest_new_files(
        self, logs_dir: str, read_options: log_files.ReadOptions = log_files.GZIP_ONLY
    ) -> int:
        """Ingest new files without opening processed ones, and return the 1-based run number.

        Raises:
            FileNotFoundError: If the log directory does not exist.
        """
        changes = self._folders.changes(log_files.list_files(self._spark, logs_dir))
        run_no = self.add(changes.files, read_options)
        self._folders.settle(changes)
        return run_no

    def find_new_files(self, logs_dir: str) -> DataFrame:
        """List the directory's ``new_files`` for a later ``add``. Safe to call while ``add`` runs.

        Raises:
            FileNotFoundError: If the log directory does not exist.
        """
        changes = self._folders.changes(log_files.list_files(self._spark, logs_dir))
        files = self.new_files(changes.files)
        self._folders.settle(changes, pending=files)
        return files

    def add(
        self,
        listing: DataFrame,
        read_options: log_files.ReadOptions = log_files.GZIP_ONLY,
    ) -> int:
        """Ingest the unprocessed files in a ``list_files`` result and return the run number."""
        run_no = max(self._files.last_id(), 0) + 1
        files = self.new_files(listing)
        records = self.write_records(files, run_no, read_options)
        extract_tasks = (
            partial(self._write_extract, name, records, run_no)
            for name in self._extracts
        )
        status_task = partial(log_files.file_status_after, files, records, read_options)
        file_status, *_ = run_concurrently(self._spark, status_task, *extract_tasks)
        self._files.write(file_status.withColumn("run_no", lit(run_no)), run_no)
        return run_no

    def new_files(self, listing: DataFrame) -> DataFrame:
        """Return the unprocessed files in ``listing``, deduplicated by path."""
        unprocessed = listing.join(
            self._files.read(only=listing), "source_file", "anti"
        )
        return checkpoint(unprocessed.dropDuplicates(["source_file"]))

    def write_records(
        self, files: DataFrame, run_no: int, read_options: log_files.ReadOptions
    ) -> DataFrame:
        """Write a run's records (the first step of ``add``), overwriting any partial attempt."""
        table = self._tables["records"]
        table.overwrite(
            log_files.select_records(log_files.scan(files, read_options)), run_no
        )
        return table.read([run_no])

    def _write_extract(self, name: str, records: DataFrame, run_no: int) -> None:
        _, extract = _EXTRACTS[name]
        self._tables[name].overwrite(extract(records, keep=["source_file"]), run_no)

    def read(self, table: str) -> DataFrame:
        """Read the committed batches of ``records``, ``transactions`` or ``errors``."""
        return self._tables[table].read(range(1, self._files.last_id() + 1))

    def handled_files(self) -> DataFrame:
        """Return every processed file, readable or not, with its status and ``run_no``."""
        return self._files.read()

    def rows_per_file(self) -> DataFrame:
        """Return the run number, per-table row counts and latest time of each file with records."""
        file_stats = (
            self.read("records")
            .groupBy("source_file")
            .agg(count("*").alias("record_count"), F.max("time").alias("last_time"))
        )
        for name in self._extracts:
            row_count = count("*").alias(f"{name.removesuffix('s')}_count")
            file_stats = file_stats.join(
                self.read(name).groupBy("source_file").agg(row_count),
                "source_file",
                "left",
            )
        file_runs = self.handled_files().select("source_file", "run_no")
        return file_runs.join(file_stats.fillna(0), "source_file")
