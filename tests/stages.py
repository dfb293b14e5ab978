"""Collect stage metrics for the Spark jobs run inside a ``with`` block."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """Task count and shuffle read/write metrics for a stage."""

    tasks: int
    rows_received: int
    rows_sent: int
    bytes_sent: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages started in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_job_id = jvm_context.dagScheduler().nextJobId()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, jvm_context.dagScheduler().nextJobId())
    )
    for stage_id in {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }:
        attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
        shuffle_write = attempt.shuffleWriteRecords(), attempt.shuffleWriteBytes()
        stages.append(
            StageMetrics(
                attempt.numTasks(), attempt.shuffleReadRecords(), *shuffle_write
            )
        )
