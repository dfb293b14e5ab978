"""Read a folder of CSV files as uploads, one per file, regardless of name or size.

These uploads have no ``body``, only the file's ``location``, ``length`` and ``modified_millis``. Content is read lazily
during parsing, so previously staged files are never reopened.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yenbook.session import BATCH_BYTES, option
from yenbook.sources import files
from yenbook.sources.arrivals import stream_arrivals
from yenbook.sources.listings import list_files

_CSV_GLOB = "*.[cC][sS][vV]"


def read_statement_folder(
    spark: SparkSession, folder: str, pattern: str = _CSV_GLOB
) -> DataFrame:
    """Return one upload for each file under ``folder`` whose name matches ``pattern``.

    The ``upload_id`` is a hash of the file's path, size and modification time, so IDs are stable across
    reads and a corrected file gets a new one.
    """
    return _as_uploads(
        list_files(spark, _resolve_existing_folder(spark, folder), pattern)
    )


def stream_statement_folder(
    spark: SparkSession,
    folder: str,
    log_dir: str,
    pattern: str = _CSV_GLOB,
    files_per_batch: int = 1000,
    quiet_seconds: int = 0,
) -> DataFrame:
    """Stream files arriving under a folder as uploads, with the same IDs as ``read_statement_folder``.

    Each file is emitted once, and again whenever it is replaced. Emitted files are tracked in ``log_dir``, which must
    be retained as long as the stream's checkpoint. Batch size is also limited by ``spark.yenbook.batchBytes``.

    A partially written file can be valid CSV with a truncated final amount. If files are written in place rather than
    moved in, set ``quiet_seconds`` so that a file is ingested only after it has been unchanged for that long.
    """
    root = _resolve_existing_folder(spark, folder)
    log_uri = files.absolute(spark, str(log_dir))
    limits = files_per_batch, option(spark, BATCH_BYTES), quiet_seconds
    return _as_uploads(stream_arrivals(spark, root, log_uri, pattern, *limits))


def _resolve_existing_folder(spark: SparkSession, folder: str) -> str:
    if not files.exists(spark, str(folder)):
        raise ValueError(f"there is no folder {folder}")
    return files.absolute(spark, str(folder))


def _as_uploads(files_df: DataFrame) -> DataFrame:
    modified_at = F.timestamp_millis("modified_millis")
    return files_df.select(
        F.shiftrightunsigned(F.xxhash64("location", "length", modified_at), 1).alias(
            "upload_id"
        ),
        F.substring_index("location", "/", -1).alias("source_file"),
        modified_at.alias("uploaded_at"),
        "*",
    )
