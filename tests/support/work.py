"""Capture Spark query plans and stage metrics for a block of code."""

import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from ledgerlog.session import using_settings


@dataclass
class ExecutionProfile:
    plans: list[str] = field(default_factory=list)
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    rows_read: int = 0

    def scans_of(self, column: str) -> int:
        """Count the file scans that read ``column``."""
        return sum(
            len(re.findall(rf"ReadSchema: .*[<,]{column}:", plan))
            for plan in self.plans
        )

    def broadcast_joins(self) -> set[str]:
        """Return the join types, such as ``Inner``, that were planned as broadcast joins."""
        return set(re.findall(r"Broadcast\w+Join (\w+) Build", "\n".join(self.plans)))


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionProfile]:
    """Yield an execution profile that is populated when the block exits."""
    context = spark._jsc.sc()
    sql_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id() -> int:
        context.listenerBus().waitUntilEmpty()
        executions = as_java(
            sql_store.executionsList(max(sql_store.executionsCount() - 1, 0), 1)
        )
        return max((execution.executionId() for execution in executions), default=-1)

    profile = ExecutionProfile()
    baseline_id = get_latest_execution_id()
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield profile
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        execution = sql_store.execution(execution_id).get()
        profile.plans.append(execution.physicalPlanDescription())
        for stage_id in as_java(execution.stages()):
            # A skipped stage may already have been evicted from the status store.
            with suppress(Py4JJavaError):
                attempt = context.statusStore().lastStageAttempt(stage_id)
                profile.rows_shuffled += attempt.shuffleWriteRecords()
                profile.bytes_shuffled += attempt.shuffleWriteBytes()
                profile.rows_read += attempt.inputRecords()
