"""Run the library's Arrow functions on executors without requiring it to be installed there."""

import io
import os
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource

from yenbook.sources.files import absolute, create_file
from yenbook.sources.scratch import new_app_scratch_path

_PACKAGE_DIR = Path(__file__).parent


def map_batches(
    df: DataFrame,
    transform_batch: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``transform_batch`` to each Arrow record batch and return the batches it yields as a DataFrame."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from transform_batch(batch)

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def register_source(spark: SparkSession, source: type[DataSource]) -> None:
    """Register one of the library's data sources with the session.

    Streaming offsets are computed by a separate driver-side process that does not receive ``addPyFile`` files. It
    inherits the environment captured at registration, so the library is temporarily added to ``PYTHONPATH``.
    """
    ship_library(spark)
    sc = spark.sparkContext
    original_env = spark.sparkContext.environment
    paths = filter(
        None, [str(_PACKAGE_DIR.absolute().parent), original_env.get("PYTHONPATH")]
    )
    sc.environment = original_env | {"PYTHONPATH": os.pathsep.join(paths)}
    try:
        spark.dataSource.register(source)
    finally:
        sc.environment = original_env


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute the library to executors. Skipped when running from an archive, which ``--py-files`` already ships."""
    if not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_file.read_bytes(),
            )
    path = absolute(spark, f"{new_app_scratch_path(spark, 'library')}.zip")
    create_file(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
