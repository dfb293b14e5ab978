"""Read input tables as streams and apply each micro-batch to the table store exactly once."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from yenbook.jobs.ledger_keys import keys_unchanged
from yenbook.schemas import TABLE_SCHEMAS, to_ddl
from yenbook.session import BATCH_BYTES, option
from yenbook.sources.books import Books, CommitStep
from yenbook.sources.files import UNLIMITED_FILE_AGE, count_inputs, get_folder_size
from yenbook.sources.scratch import materialize, new_scratch_path, short_lived_scratch
from yenbook.sources.tables import read_table, table_path


def read_feed(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, using the named table's declared schema.

    Each micro-batch is limited to ``files_per_batch`` files or, by default, to ``spark.yenbook.batchBytes``.
    """
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", option(spark, BATCH_BYTES))
    return reader.parquet(str(folder))


def replay_table(
    spark: SparkSession, folder: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored input table as several micro-batches, to backfill history with a streaming job.

    Micro-batches consist of whole files, so a table with too few is first split into more, preserving row order.
    A large table uses more than ``num_batches`` batches so that batch size stays bounded.
    """
    df = read_table(spark, folder, name)
    source_path = table_path(folder, name)
    if count_inputs(df) < num_batches:
        source_path = new_scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(source_path)
        df = spark.read.schema(df.schema).parquet(source_path)
    if get_folder_size(spark, source_path) > num_batches * option(spark, BATCH_BYTES):
        return read_feed(spark, source_path, name)
    return read_feed(
        spark, source_path, name, math.ceil(count_inputs(df) / num_batches)
    )


def build_store_writer(
    stream_df: DataFrame,
    books: Books,
    name: str,
    apply_batch: Callable[[DataFrame, CommitStep], object],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``apply_batch``, which must commit the given ``CommitStep``.

    Spark replays a batch if it stops between the table commit and its own. The step is committed with the batch's
    changes so that replays can be detected. The checkpoint lives in the table store for the same reason.
    Every batch adds folders to some tables, so those tables are compacted periodically.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # If the checkpoint is lost, batch IDs restart from 0 under a new query ID.
        query_id = books.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        step = CommitStep(f"stream {name} {query_id}", batch_id)
        with short_lived_scratch(books.spark):
            # Materialize first so that streaming state is updated once, however often the job reads the batch.
            materialized_df = materialize(batch_df, books.spark)
            books.refresh()
            if not books.has_taken(step):
                apply_batch(materialized_df, step)
        with keys_unchanged(books):
            books.compact_crowded()

    return stream_df.writeStream.option(
        "checkpointLocation", f"{books.root}/streams/{name}"
    ).foreachBatch(process_batch)


def catch_up(writer: DataStreamWriter) -> None:
    """Run a streaming query until all currently available data has been processed."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
        # Spark cannot ask a Python data source how much data is available, so availableNow stops after one batch.
        if query.lastProgress and any(
            "PythonMicroBatch" in source.description
            for source in query.lastProgress.sources
        ):
            query = writer.trigger(processingTime="0 seconds").start()
            query.processAllAvailable()
    finally:
        query.stop()
