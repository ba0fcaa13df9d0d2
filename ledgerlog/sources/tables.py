"""Read input tables, each stored as a Parquet file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlog.filesystem import exists, escape_glob
from ledgerlog.schemas import INPUT_TABLES


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, as_stored: bool = False
) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if ``as_stored``.

    Raises:
        FileNotFoundError: If the table does not exist in ``data_dir``.
    """
    path = f"{data_dir}/{name}.parquet"
    if not exists(spark, path):
        raise FileNotFoundError(f"The table {name} does not exist: {path}")
    reader = spark.read if as_stored else spark.read.schema(INPUT_TABLES[name])
    return reader.parquet(escape_glob(path))


def read_table_stream(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Stream Parquet files from a landing directory using the named table's schema.

    Each micro-batch reads all available files. Files delivered together may not be ordered by
    ``loaded_at``, so reading a subset could advance the watermark past on-time rows.
    """
    return spark.readStream.schema(INPUT_TABLES[name]).parquet(escape_glob(landing_dir))


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. The always-false filter lets the optimizer prune it from plans."""
    return spark.createDataFrame([], schema).filter(lit(False))
