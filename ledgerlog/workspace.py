"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_or

from ledgerlog.filesystem import escape_glob, locate
from ledgerlog.session import is_local

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SCRATCH_PATHS_TO_RELEASE: ContextVar[list[str]] = ContextVar(
    "scratch tables to release"
)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder all executors can reach"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="ledgerlog-")
        )
    return context.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that downstream steps can reuse it without recomputation."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _write_scratch(rows: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    path = new_scratch_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    _SCRATCH_PATHS_TO_RELEASE.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path)), path


def _remove_scratch(spark: SparkSession, path: str) -> None:
    file_system, location = locate(spark, path)
    file_system.delete(location, True)


def materialize_scratch_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet and read it back.

    Unlike a checkpoint, the result supports column pruning and has size statistics, which suits
    wide tables and iterative self-joins.
    """
    return _write_scratch(rows, purpose)[0]


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables and iteration results written inside the block.

    DataFrames built on them cannot be read afterwards, so the block must write out its results.
    """
    scratch_paths = []
    token = _SCRATCH_PATHS_TO_RELEASE.set(scratch_paths)
    try:
        yield
    finally:
        _SCRATCH_PATHS_TO_RELEASE.reset(token)
        for path in scratch_paths:
            _remove_scratch(spark, path)


class IterationStore:
    """Materializes the result of each loop iteration, then deletes the previous one."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._written = None

    def store(
        self, rows: DataFrame, continue_condition: Column
    ) -> tuple[DataFrame, bool]:
        """Materialize an iteration and check in the same job whether any row needs another."""
        observation = Observation()
        observed_df = rows.observe(
            observation, bool_or(continue_condition).alias("any")
        )
        materialized_df, path = _write_scratch(observed_df, self._purpose)
        if self._written:
            _remove_scratch(rows.sparkSession, self._written)
        self._written = path
        return materialized_df, bool(observation.get.get("any"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
