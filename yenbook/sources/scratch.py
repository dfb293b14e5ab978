"""Materialize intermediate tables on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from yenbook.session import run_concurrently
from yenbook.sources.files import folder_for_block, make_app_temp_folder

_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may go without."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(make_app_temp_folder(spark, f"file:{tempfile.gettempdir()}"))
    return sc.getCheckpointDir()


def new_app_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage whose contents are kept for the lifetime of the application."""
    return f"{make_app_temp_folder(spark, get_checkpoint_folder(spark))}/{prefix}-{uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Like ``new_app_scratch_path``, but scoped to the enclosing ``short_lived_scratch`` block, if any."""
    parent = _scoped_folder.get()
    return (
        f"{parent}/{prefix}-{uuid4().hex}"
        if parent
        else new_app_scratch_path(spark, prefix)
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they do not accumulate in long-running streams."""
    with folder_for_block(spark, get_checkpoint_folder(spark)) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly evaluate a DataFrame once and truncate its lineage.

    The data is written as Parquet rather than checkpointed, so downstream queries get column pruning
    and accurate size statistics. Pass ``spark`` to read the result in a different session.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def run_materialized_stages(
    rows: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages sequentially, materializing each result.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    spark = rows.sparkSession
    with ExitStack() as pipeline_stack:
        previous_stack = ExitStack()
        for stage_num, stage in enumerate(stages, 1):
            stage_stack = pipeline_stack.enter_context(ExitStack())
            if stage_num < len(stages):
                path = f"{stage_stack.enter_context(folder_for_block(spark, get_checkpoint_folder(spark)))}/rows"
            else:
                path = new_scratch_path(spark, "rows")
            with previous_stack, short_lived_scratch(spark):
                result_df = stage(rows)
                result_df.write.parquet(path)
            rows, previous_stack = (
                spark.read.schema(result_df.schema).parquet(path),
                stage_stack,
            )
    return rows
