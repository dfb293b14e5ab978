"""Streaming source for files arriving under a folder, regardless of name, size or age.

The source lists the folder whenever it has no pending files left. It records each batch of new files in a numbered
Parquet file in its metadata log, and the offset is the number of logged batches. Log files are immutable and written
before the offset is reported to Spark, so a batch replayed after a restart contains exactly the same files.

Only the last listing and each batch's modification time range are held in memory. A newly listed file is checked
against the batches whose range covers its modification time, so files removed from the folder use no memory.
"""

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from itertools import count, takewhile
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from yenbook.sources.listings import FILE_SCHEMA, list_files_in_process, resolve
from yenbook.workers import register_source

# Approximate number of file entries to load per read of the metadata log.
_LOGGED_FILES_PER_READ = 500_000


def stream_arrivals(
    spark: SparkSession,
    root: str,
    log: str,
    pattern: str,
    files_per_batch: int,
    bytes_per_batch: int,
    quiet_seconds: int = 0,
) -> DataFrame:
    """Stream one row per matching file under ``root``, and another whenever its size or modification time changes.

    Files are emitted oldest first. A file larger than ``bytes_per_batch`` gets its own batch. Files modified within
    the last ``quiet_seconds`` are deferred to a later listing.
    """
    if files_per_batch < 1:
        raise ValueError("a batch must have room for a file")
    register_source(spark, FileArrivalsDataSource)
    limits = {
        "files": files_per_batch,
        "bytes": bytes_per_batch,
        "quiet": quiet_seconds,
    }
    return spark.readStream.load(
        format=FileArrivalsDataSource.name(),
        root=root,
        log=log,
        pattern=pattern,
        **limits,
    )


class FileArrivalsDataSource(DataSource):
    """The data source behind ``stream_arrivals``."""

    @classmethod
    def name(cls) -> str:
        return "yenbook_arrivals"

    def schema(self) -> StructType:
        return from_arrow_schema(FILE_SCHEMA)

    def streamReader(self, schema: StructType) -> "ArrivalReader":
        limits = (int(self.options[name]) for name in ("files", "bytes", "quiet"))
        return ArrivalReader(
            self.options["root"], self.options["log"], self.options["pattern"], *limits
        )


class ArrivalReader(DataSourceStreamReader):
    """Stream reader that lists files and writes the metadata log on the driver side, then reads the log in tasks."""

    def __init__(
        self,
        root: str,
        log: str,
        pattern: str,
        files_per_batch: int,
        bytes_per_batch: int,
        quiet_seconds: int = 0,
    ):
        self._root = root
        self._log = log
        self._pattern = pattern
        self._quiet_seconds = quiet_seconds
        self._files_per_batch = files_per_batch
        self._bytes_per_batch = bytes_per_batch
        self._waiting = FILE_SCHEMA.empty_table()
        # Files from the last listing that are already logged or pending.
        self._known = FILE_SCHEMA.empty_table()

    @cached_property
    def _spans(self) -> list[tuple[int, int]]:
        """The minimum and maximum file modification time of each logged batch."""
        file_system, log_dir = resolve(self._log)
        names = {
            entry.base_name
            for entry in file_system.get_file_info(
                FileSelector(log_dir, allow_not_found=True)
            )
        }
        batch_ids = takewhile(
            lambda batch_id: _log_file_name(batch_id) in names, count()
        )
        with ThreadPoolExecutor() as pool:
            return list(
                pool.map(
                    lambda batch_id: _modified_time_range(self._logged(batch_id)),
                    batch_ids,
                )
            )

    def initialOffset(self) -> dict:
        return {"batches": 0}

    def latestOffset(self) -> dict:
        if not self._waiting.num_rows:
            self._look_for_arrivals()
        if self._waiting.num_rows:
            self._log_next_batch()
        return {"batches": len(self._spans)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if end["batches"] < start["batches"]:
            raise FileNotFoundError(
                f"the log at {self._log} is shorter than the stream's checkpoint remembers"
            )
        return [
            InputPartition(batch_id)
            for batch_id in range(start["batches"], end["batches"])
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield from self._logged(partition.value).to_batches()

    def _logged(self, *batch_ids: int) -> pa.Table:
        file_system, log_dir = resolve(self._log)
        return pq.read_table(
            [f"{log_dir}/{_log_file_name(batch_id)}" for batch_id in batch_ids],
            schema=FILE_SCHEMA,
            filesystem=file_system,
        )

    def _look_for_arrivals(self) -> None:
        start_time = time.time()
        listing = list_files_in_process(self._root, self._pattern)
        end_time = time.time()
        # A modification time far in the future indicates clock skew, so deferring the file would not help.
        earliest = int((start_time - self._quiet_seconds) * 1000)
        latest = int((end_time + self._quiet_seconds) * 1000)
        modified = pc.field("modified_millis")
        is_recent = (
            (modified > earliest)
            & (modified < latest)
            & pc.scalar(self._quiet_seconds > 0)
        )
        new_files = self._unlogged(_exclude_files(listing, self._known))
        self._waiting = new_files.filter(~is_recent).sort_by(
            [("modified_millis", "ascending"), ("location", "ascending")]
        )
        self._known = _exclude_files(listing, new_files.filter(is_recent))

    def _unlogged(self, files: pa.Table) -> pa.Table:
        mtimes, (oldest, newest) = (
            np.sort(files["modified_millis"].to_numpy()),
            np.reshape(self._spans, (-1, 2)).T,
        )
        batch_ids = np.flatnonzero(
            np.searchsorted(mtimes, oldest)
            < np.searchsorted(mtimes, newest, side="right")
        )
        batches_per_read = max(_LOGGED_FILES_PER_READ // self._files_per_batch, 1)
        for start in range(0, len(batch_ids), batches_per_read):
            files = _exclude_files(
                files, self._logged(*batch_ids[start : start + batches_per_read])
            )
        return files

    def _log_next_batch(self) -> None:
        cumulative_bytes = np.cumsum(
            self._waiting["length"][: self._files_per_batch].to_numpy()
        )
        num_files = max(
            np.searchsorted(cumulative_bytes, self._bytes_per_batch, side="right"), 1
        )
        file_system, log_dir = resolve(self._log)
        file_system.create_dir(log_dir)
        temp_path = f"{log_dir}/{uuid4().hex}.draft"
        pq.write_table(self._waiting[:num_files], temp_path, filesystem=file_system)
        file_system.move(temp_path, f"{log_dir}/{_log_file_name(len(self._spans))}")
        self._spans.append(_modified_time_range(self._waiting[:num_files]))
        self._waiting = self._waiting[num_files:]


def _modified_time_range(files: pa.Table) -> tuple[int, int]:
    return tuple(pc.min_max(files["modified_millis"]).as_py().values())


def _exclude_files(files: pa.Table, excluded: pa.Table) -> pa.Table:
    return (
        files.join(excluded, FILE_SCHEMA.names, join_type="left anti")
        if files.num_rows and excluded.num_rows
        else files
    )


def _log_file_name(batch_id: int) -> str:
    return f"{batch_id:010d}.parquet"
