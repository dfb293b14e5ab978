"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import os
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# A file moved into a watched folder keeps its modification time, and by default a file stream ignores files
# more than a week older than the newest one.
UNLIMITED_FILE_AGE = "36500d"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def _mounted_path(file_system, location) -> str:
    return file_system.makeQualified(location).toUri().getPath()


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, location = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(location).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, location = _resolve_hadoop_path(spark, path)
    return file_system.exists(location)


def list_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted glob matches relative to ``folder``, or an empty list if the folder does not exist."""
    file_system, location = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    matches = (
        status.getPath().toString().split("/")
        for status in file_system.globStatus(location) or ()
    )
    return sorted("/".join(parts[-len(pattern.split("/")) :]) for parts in matches)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, location = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(location).getLength()


def count_inputs(rows: DataFrame) -> int:
    """Count a DataFrame's input files. ``DataFrame.inputFiles`` would fetch their names from the JVM one by one."""
    return len(rows._jdf.inputFiles())


def get_parquet_location(rows: DataFrame) -> str | None:
    """Return the source path if ``rows`` is a plain full scan of one unpartitioned Parquet path, otherwise None."""
    plan = rows._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    relation = plan.relation()
    roots = relation.location().rootPaths()
    options = relation.options().keys().mkString(",")
    is_plain_scan = (
        roots.size() == 1
        and relation.partitionSchema().isEmpty()
        and options in ("", "path")
    )
    return roots.mkString() if is_plain_scan else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, location = _resolve_hadoop_path(spark, path)
    stream = file_system.open(location)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file using ``create_file``."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
    file_system, location = _resolve_hadoop_path(spark, path)
    temp_path = location.suffix(f".{uuid4().hex}.draft")
    write_file(spark, temp_path.toString(), content)
    try:
        if not _rename_if_absent(file_system, temp_path, location):
            raise FileExistsError(path)
    finally:
        file_system.delete(temp_path, False)


def _rename_if_absent(file_system, temp_path, location) -> bool:
    """Publish a temporary file at ``location`` unless that path exists, and return whether it succeeded.

    On HDFS, a rename fails if the target exists. On a local mount it would overwrite, so a hard link is used instead.
    """
    if file_system.getUri().getScheme() == "file":
        # Fall back to a rename on mounts without hard links. The fallback also rejects an existing target.
        with suppress(OSError):
            os.link(
                _mounted_path(file_system, temp_path),
                _mounted_path(file_system, location),
            )
            return True
    return not file_system.exists(location) and file_system.rename(temp_path, location)


def replace_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create or overwrite a small file, so readers never see partial content."""
    file_system, location = _resolve_hadoop_path(spark, path)
    temp_path = location.suffix(f".{uuid4().hex}.draft")
    try:
        write_file(spark, temp_path.toString(), content)
        if file_system.getUri().getScheme() == "file":
            # Hadoop's local rename is not atomic: it deletes the old file before renaming the new one.
            os.replace(
                _mounted_path(file_system, temp_path),
                _mounted_path(file_system, location),
            )
        else:
            hadoop = spark._jvm.org.apache.hadoop.fs
            overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
            overwrite[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileUtil.rename(file_system, temp_path, location, overwrite)
    finally:
        file_system.delete(temp_path, False)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file in place. This is not atomic, so an interruption may leave it truncated."""
    file_system, location = _resolve_hadoop_path(spark, path)
    stream = file_system.create(location, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def _make_unique_folder(spark: SparkSession, parent: str) -> str:
    path = f"{parent.rstrip('/')}/yenbook-{uuid4().hex}"
    file_system, location = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(location)
    return path


def make_app_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary subfolder of ``parent``. Only the subfolder is deleted when the application exits."""
    path = _make_unique_folder(spark, parent)
    file_system, location = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(location)
    return path


@contextmanager
def folder_for_block(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary subfolder of ``parent``. Only the subfolder is deleted when the context exits."""
    path = _make_unique_folder(spark, parent)
    file_system, location = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        file_system.delete(location, True)
