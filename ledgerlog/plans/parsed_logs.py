"""Store parsed logs as date-partitioned tables so that later queries need not reparse them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from ledgerlog import schemas
from ledgerlog.filesystem import read_directory_tree
from ledgerlog.functions import utc
from ledgerlog.operators import extraction
from ledgerlog.session import run_concurrently, using_settings

TABLES = {
    "records": schemas.LOG_RECORDS,
    "transactions": schemas.TRANSACTIONS,
    "errors": schemas.ERRORS,
}

# Every day partition requires creating a directory and a file regardless of its size, so keep AQE
# from coalescing small write tasks.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


@dataclass(frozen=True)
class ParsedLogs:
    """Tables ``records``, ``transactions`` and ``errors`` in ``store_dir``, partitioned by ``day``.

    Rows with a null time go to the null partition. Transactions are parsed with signed numbers.
    """

    spark: SparkSession
    store_dir: str

    def read(self, table: str) -> DataFrame:
        """Read one of the three tables. Filtering on ``day`` enables partition pruning."""
        schema = f"{TABLES[table]}, day date"
        return read_directory_tree(
            self.spark, f"{self.store_dir}/{table}", "parquet", schema
        )

    def _write(self, table: str, df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(f"{self.store_dir}/{table}", mode="overwrite", partitionBy="day")

    def replace(self, records: DataFrame) -> None:
        """Overwrite the tables with ``records`` and their extracted transactions and errors."""
        # Rebalancing produces few files per day while still splitting skewed partitions.
        rebalanced = records.withColumn("day", utc.day("time")).hint("rebalance", "day")
        with using_settings(self.spark, _PARALLEL_WRITE_CONF):
            self._write("records", rebalanced)
        # Stored records are already partitioned by day, so the derived tables need no shuffle.
        stored_records = self.read("records")
        transactions = extraction.transactions(
            stored_records, signed=True, keep=["day"]
        )
        run_concurrently(
            self.spark,
            lambda: self._write("transactions", transactions),
            lambda: self._write(
                "errors", extraction.errors(stored_records, keep=["day"])
            ),
        )

    def register(self, prefix: str = "parsed_") -> list[str]:
        """Register the tables as temporary views and return the view names."""
        for table in TABLES:
            self.read(table).createOrReplaceTempView(prefix + table)
        return [prefix + table for table in TABLES]


def daily_volumes(
    records: DataFrame, transactions: DataFrame, errors: DataFrame
) -> DataFrame:
    """Count the rows in each table and the distinct source files per day."""
    combined = (
        records.select("day", "source_file")
        .unionByName(transactions.select("day", lit(1).alias("transaction")), True)
        .unionByName(errors.select("day", lit(1).alias("error")), True)
    )
    return combined.groupBy("day").agg(
        count("source_file").alias("record_count"),
        count("transaction").alias("transaction_count"),
        count("error").alias("error_count"),
        count_distinct("source_file").alias("file_count"),
    )
