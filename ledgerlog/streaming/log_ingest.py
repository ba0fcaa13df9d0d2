"""Stream a watched log directory into record, transaction and error tables.

Spark's built-in file source does not scale to these directories: for every new file with a bracket
in its path, such as ``[$LATEST]``, it relists all files in the batch, making the cost quadratic.
Instead, new files are registered in an arrivals table, and the stream reads the files listed there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlog import filesystem
from ledgerlog.plans.log_store import LogStore
from ledgerlog.sources import log_files
from ledgerlog.streaming.base import StreamJob

_ARRIVALS_SCHEMA = "source_file string, name string, size_bytes bigint, uri string"


class LogIngest(StreamJob):
    """Ingests new files into the ``LogStore`` in ``store_dir``. Files must land atomically."""

    def __init__(
        self, spark: SparkSession, store_dir: str, interval: str | None = None
    ):
        super().__init__(spark, store_dir, interval)
        self.store = LogStore(spark, store_dir)
        self._arrivals_dir = f"{store_dir}/arrivals"

    def start(
        self, logs_dir: str, reading: log_files.ReadOptions = log_files.GZIP_ONLY
    ) -> list[StreamingQuery]:
        """Start watching a directory tree for log files.

        Raises:
            FileNotFoundError: If the log directory does not exist.
        """

        def ingest_batch(files_df: DataFrame, _batch_id: int) -> None:
            self.store.add(files_df, reading)

        def poll_for_new_files(*_) -> None:
            self._announce_new_files(logs_dir)

        self._announce_new_files(logs_dir)
        filesystem.make_folder(self.spark, self._arrivals_dir)
        reader = self.spark.readStream.schema(_ARRIVALS_SCHEMA)
        arrivals = reader.parquet(filesystem.escape_glob(self._arrivals_dir))
        queries = [self._for_each_batch(arrivals, "ingest", ingest_batch)]
        if self.interval is not None:
            rate_stream = self.spark.readStream.load(format="rate")
            queries.append(
                self._for_each_batch(rate_stream, "watch", poll_for_new_files)
            )
        return queries

    def _announce_new_files(self, logs_dir: str) -> None:
        """Append files not yet ingested to the arrivals table. The store skips duplicates."""
        new_files = self.store.find_new_files(logs_dir)
        if not new_files.isEmpty():
            new_files.write.parquet(self._arrivals_dir, mode="append")
