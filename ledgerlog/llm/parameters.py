"""Store model parameters on any Spark-writable file system, one Parquet row per array."""

from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from ledgerlog.filesystem import escape_glob


def _to_npy_bytes(values: ArrayLike) -> bytes:
    np.save(stream := BytesIO(), values, allow_pickle=False)
    return stream.getvalue()


def write_parameters(spark: SparkSession, model_dir: str, **arrays: ArrayLike) -> None:
    """Write named arrays to the ``parameters`` table in ``model_dir``. Fails if the table exists."""
    table = pa.table(
        {"name": list(arrays), "npy": list(map(_to_npy_bytes, arrays.values()))}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{model_dir}/parameters")


def read_parameters(spark: SparkSession, model_dir: str) -> dict[str, np.ndarray]:
    """Read the arrays saved by ``write_parameters``, keyed by name."""
    rows = (
        spark.read.parquet(escape_glob(f"{model_dir}/parameters")).toArrow().to_pylist()
    )
    return {row["name"]: np.load(BytesIO(row["npy"])) for row in rows}
