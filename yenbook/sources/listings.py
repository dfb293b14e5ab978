"""List and read files with PyArrow in tasks and data sources, where the Hadoop client is unavailable.

Unlike Spark's own listing, this includes empty files and names that start with ``_`` or ``.``.
A *location* is a fully qualified path including its scheme, as returned by ``files.absolute``.
"""

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from functools import cache, partial, reduce
from itertools import chain, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yenbook.session import get_shuffle_partitions
from yenbook.sources.scratch import materialize
from yenbook.workers import map_batches

# Together, these fields identify one version of a file.
FILE_SCHEMA = pa.schema(
    {"location": pa.string(), "length": pa.int64(), "modified_millis": pa.int64()}
)

_ENTRY_SCHEMA = FILE_SCHEMA.append(pa.field("is_folder", pa.bool_()))
_LISTING_THREADS = 16
_ENTRIES_PER_BATCH = 10_000


def resolve(location: str) -> tuple[FileSystem, str]:
    """Resolve a location to its file system and the path within it."""
    store, path = re.fullmatch(
        r"([\w+.-]+:(?://[^/]*)?)(.*)", location, re.DOTALL
    ).groups()
    file_system, base_path = _get_file_system(store)
    return file_system, base_path.rstrip("/") + path


@cache
def _get_file_system(store: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", store) + "/")


def read_range(file: dict, start: int, end: int) -> bytes | None:
    """Read a byte range, or return None if the file has been modified or deleted since it was listed."""
    file_system, path = resolve(file["location"])
    try:
        with file_system.open_input_file(path) as stream:
            content = (
                stream.read_at(end - start, start)
                if stream.size() == file["length"]
                else None
            )
    except FileNotFoundError:
        return None
    file_info = file_system.get_file_info(path)
    # Compare whole seconds, because some storage systems report sub-second precision only in listings.
    return (
        content
        if file_info.is_file
        and file_info.mtime_ns // 10**9 == file["modified_millis"] // 1000
        else None
    )


def list_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """List files under ``root`` whose names match ``pattern``, traversing folders breadth-first on the executors."""
    folders = spark.range(1).select(F.lit(root).alias("location"))
    levels = []
    while num_folders := folders.count():
        partitioned_df = folders.repartition(
            min(num_folders, get_shuffle_partitions(spark)), "location"
        )
        entries_df = map_batches(
            partitioned_df,
            partial(_list_batch, pattern=pattern),
            from_arrow_schema(_ENTRY_SCHEMA).toDDL(),
        )
        levels.append(materialize(entries_df))
        folders = levels[-1].where("is_folder").select("location")
    return reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")


def list_files_in_process(root: str, pattern: str) -> pa.Table:
    """List files like ``list_files``, but with a local thread pool, for callers without a Spark session.

    Once there are enough folders to occupy every thread, each folder is listed recursively in a single call.
    """

    def list_chunk(chunk: list[str], recursive: bool) -> list[pa.RecordBatch]:
        return list(_list_folders(chunk, pattern, recursive))

    folders, levels = [root], []
    with ThreadPoolExecutor(_LISTING_THREADS) as pool:
        while folders:
            chunks = [
                folders[offset::_LISTING_THREADS]
                for offset in range(min(len(folders), _LISTING_THREADS))
            ]
            batches = pool.map(
                partial(list_chunk, recursive=len(chunks) == _LISTING_THREADS), chunks
            )
            levels.append(
                pa.Table.from_batches(chain.from_iterable(batches), _ENTRY_SCHEMA)
            )
            folders = levels[-1].filter(pc.field("is_folder"))["location"].to_pylist()
    return (
        pa.concat_tables(levels)
        .filter(~pc.field("is_folder"))
        .drop_columns("is_folder")
    )


def _list_batch(folders: pa.RecordBatch, pattern: str) -> Iterator[pa.RecordBatch]:
    return _list_folders(folders["location"].to_pylist(), pattern)


def _list_folders(
    folders: list[str], pattern: str, recursive: bool = False
) -> Iterator[pa.RecordBatch]:
    """Yield folder entries in record batches, combining small folders to reduce per-batch overhead downstream."""
    entries = chain.from_iterable(
        _iter_folder_entries(folder, pattern, recursive) for folder in folders
    )
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_ENTRY_SCHEMA)


def _iter_folder_entries(folder: str, pattern: str, recursive: bool) -> Iterator[tuple]:
    """Yield a folder's matching files and any subfolders still to be listed, or nothing if it no longer exists."""
    file_system, path = resolve(folder)
    location = folder.rstrip("/")
    prefix_length = len(path.rstrip("/"))
    for entry in file_system.get_file_info(
        FileSelector(path, allow_not_found=True, recursive=recursive)
    ):
        if entry.is_file:
            if fnmatchcase(entry.base_name, pattern):
                yield location + entry.path[prefix_length:], entry.size, (
                    entry.mtime_ns or 0
                ) // 10**6, False
        elif not recursive and entry.type == FileType.Directory:
            yield f"{location}/{entry.base_name}", None, None, True
