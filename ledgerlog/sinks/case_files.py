"""Case file storage optimized for point lookups by user.

Partitioning by user would create millions of small files. Users are instead hashed into a fixed
number of shard partitions and sorted within them, so a lookup reads one partition and uses Parquet
statistics to skip to the user's rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, pmod, xxhash64

from ledgerlog.filesystem import escape_glob
from ledgerlog.schemas import MONEY

_SCHEMA = f"""
    user_id string, kind string, time timestamp, request_id string, id string, currency string,
    amount {MONEY}, subscription_balance {MONEY}, payment_balance {MONEY}, shard int
"""


@dataclass(frozen=True)
class CaseFiles:
    """The ``case_files`` table in ``output_dir``. Readers must use the writer's ``shards`` value."""

    spark: SparkSession
    output_dir: str
    shards: int = 16

    @property
    def _path(self) -> str:
        return f"{self.output_dir}/case_files"

    def _shard(self, user_id: Column) -> Column:
        return pmod(xxhash64(user_id), lit(self.shards)).cast("int")

    def write(self, df: DataFrame) -> None:
        """Overwrite all case files. A high-volume user's rows may span consecutive files."""
        sort_columns = [
            "shard",
            "user_id",
            asc_nulls_last("time"),
            "id",
            "request_id",
            "kind",
        ]
        (
            df.withColumn("shard", self._shard(col("user_id")))
            .orderBy(*sort_columns)
            .write.option("partitionOverwriteMode", "static")
            .parquet(self._path, mode="overwrite", partitionBy="shard")
        )

    def read(self, user_id: str | None = None) -> DataFrame:
        """Read the case file rows for one user, or for all users by default."""
        df = self.spark.read.schema(_SCHEMA).parquet(escape_glob(self._path))
        if user_id is not None:
            df = df.filter(col("shard") == self._shard(lit(user_id)))
            df = df.filter(col("user_id") == user_id)
        return df.drop("shard")
