"""Helpers for running NumPy code over DataFrame partitions in batches of bounded size."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlog.filesystem import (
    folders_holding,
    escape_glob,
    locate,
    read_text_file,
    write_text_file,
)
from ledgerlog.llm.arrays import lengths_to_offsets, run_offsets
from ledgerlog.session import get_shuffle_partitions, using_settings
from ledgerlog.workspace import releasing_scratch, materialize_scratch_table

BATCH_BYTES = 1 << 19

Batches = Iterator[pa.RecordBatch]

_MIN_ROW_BYTES = 100
_SUMS_PER_ROW = 32
_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_SIZE = "2m"
_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to shared storage and clean up its shuffle files."""
    with using_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize_scratch_table(df, label)


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect a result of bounded size as an Arrow table and clean up its shuffle files."""
    with using_settings(df.sparkSession, _MATERIALIZE_CONF):
        return df.toArrow()


def register_run_manifest(
    spark: SparkSession, folder: str, inputs: Iterable[str], steps: Iterable[str]
) -> None:
    """Write a manifest to ``folder`` with the steps and each input's size and modification time.

    Raises:
        ValueError: If a previous run wrote a different manifest to ``folder``.
    """

    def describe_input(path: str) -> str:
        file_system, location = locate(spark, path)
        size = file_system.getContentSummary(location).getLength()
        return f"{location} {size} {file_system.getFileStatus(location).getModificationTime()}"

    manifest = "\n".join([*map(describe_input, inputs), *steps])
    path = f"{folder}/_inputs"
    if (existing := read_text_file(spark, path)) is None:
        write_text_file(spark, path, manifest)
    elif existing != manifest:
        raise ValueError(
            f"{folder} holds the results of other inputs or steps; use a new folder"
        )


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed checkpoint from ``folder``, computing and writing it first if none exists.

    Each attempt writes to its own subfolder, so partial output from an interrupted attempt is never
    read. Scratch tables created by ``compute`` are cleaned up.
    """
    completed = folders_holding(spark, folder, "_SUCCESS")
    path = f"{folder}/{min(completed, default=f'attempt-{uuid.uuid4().hex}')}"
    if not completed:
        with releasing_scratch(spark):
            df = compute()
            with using_settings(spark, _MATERIALIZE_CONF):
                df.write.parquet(path)
    return spark.read.parquet(escape_glob(path))


def rebatch_by_text_size(batches: Batches, batch_bytes: int = BATCH_BYTES) -> Batches:
    """Regroup rows into batches of at most ``batch_bytes`` of ``text``, plus one extra row.

    Short texts count as ``_MIN_ROW_BYTES``, which also bounds the number of rows per batch.
    """
    pending, current_id, total_bytes = [], 0, 0
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        offsets = total_bytes + lengths_to_offsets(np.maximum(lengths, _MIN_ROW_BYTES))
        batch_ids = offsets[:-1] // batch_bytes
        total_bytes = offsets[-1]
        boundaries = run_offsets(batch_ids)
        for start, end in zip(boundaries[:-1], boundaries[1:]):
            if batch_ids[start] != current_id:
                yield pa.concat_batches(pending)
                pending, current_id = [], batch_ids[start]
            pending.append(batch[start:end])
    if pending:
        yield pa.concat_batches(pending)


def map_partitions(
    df: DataFrame, work: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Like ``mapInArrow``, but ``work`` yields lists of columns convertible to ``schema``.

    Spark's default Arrow batches use hundreds of megabytes of off-heap memory in both the JVM and
    Python, so this sets a smaller batch size on the session unless one is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(_ARROW_BATCH_SIZE_KEY, conf.get(_ARROW_BATCH_SIZE_KEY, _ARROW_BATCH_SIZE))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each batch of about ``batch_bytes`` of ``text`` to a list of columns using ``work``."""
    return map_partitions(
        df,
        lambda batches: map(work, rebatch_by_text_size(batches, batch_bytes)),
        schema,
    )


def _iter_key_runs(batches: Batches) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    for batch in batches:
        keys = batch["key"].to_numpy()
        is_row = batch["row"].is_valid().to_numpy(False)
        offsets = run_offsets(keys, is_row)
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield keys[start], is_row[start], batch[start:end]


def map_with_tables(
    tables: DataFrame,
    rows: DataFrame,
    key: str,
    load_table: Callable[[pa.RecordBatch], object],
    work: Callable[[object, pa.RecordBatch], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Co-partition ``rows`` with lookup tables by integer ``key`` and apply ``work`` per batch.

    Each key's table must fit in a task's memory, and is shuffled and loaded once. Unlike a cogroup,
    this streams the rows, so there is no limit on the number of rows per key.
    """

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for _, runs in groupby(_iter_key_runs(batches), itemgetter(0)):
            table_chunks, table = [], None
            for _, is_row, chunk in runs:
                if table is None:
                    table_chunks.append(chunk["table"].drop_null())
                if is_row:
                    if table is None:
                        table = load_table(
                            pa.RecordBatch.from_struct_array(
                                pa.concat_arrays(table_chunks)
                            )
                        )
                    yield from work(
                        table, pa.RecordBatch.from_struct_array(chunk["row"])
                    )

    table_side, row_side = (
        side.select(col(key).alias("key"), struct(*side.drop(key).columns).alias(name))
        for name, side in [("table", tables), ("row", rows)]
    )
    # This stage is compute-heavy for its data size, so its partitions must not be coalesced.
    copartitioned = (
        table_side.unionByName(row_side, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(rows.sparkSession), "key")
        .sortWithinPartitions("key", isnotnull("row"))
    )
    return map_partitions(copartitioned, process_partition, schema)


def _nonzero_sums(
    work: Callable[[Batches], np.ndarray], batches: Batches
) -> Iterator[list]:
    sums = work(batches).ravel()
    sums = np.pad(sums, (0, -len(sums) % _SUMS_PER_ROW)).reshape(-1, _SUMS_PER_ROW)
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    yield [nonzero_rows, *sums[nonzero_rows].T]


def sum_partitions(
    df: DataFrame, work: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum, element-wise, the arrays of fixed ``shape`` that ``work`` returns for each partition.

    The sum runs as a Spark aggregation, so the driver collects one array for any partition count.
    """
    sum_cols = [f"sum_{i}" for i in range(_SUMS_PER_ROW)]
    schema = ", ".join(["line int", *(f"{name} double" for name in sum_cols)])
    partial_sums = map_partitions(df, partial(_nonzero_sums, work), schema)
    row_indices, *columns = collect_as_arrow(
        partial_sums.groupBy("line").sum(*sum_cols)
    ).columns
    size = int(np.prod(shape))
    sums = np.zeros((size // _SUMS_PER_ROW + 1, _SUMS_PER_ROW))
    sums[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in columns]
    )
    return sums.ravel()[:size].reshape(shape)


class WorkerCache:
    """An object built once per Python worker from broadcast data and cached for the stage."""

    def __init__(self, spark: SparkSession, factory: Callable, *data):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self):
        """Return this worker's cached object, building it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]
