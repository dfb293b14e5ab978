"""Exact deduplication with a stateful streaming query. No Python runs on executors.

The query reads a directory of Parquet files and keeps its state in RocksDB with no expiry. For each digest, the
state holds the first document seen, the document to keep and a count. Documents are stored as a key and a locator
(file and row index), never as text. When a document matches an existing digest, its text and the first document's
text are fetched by locator and compared in full, so a hash collision is never treated as a duplicate.

The *store* is the directory that holds the checkpoint and each micro-batch's output. Source files must not be
moved, deleted or modified once they have been processed.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from yenbook.functions.text import ColumnOrName, null_to_empty
from yenbook.llm.columns import pack_row, unpack_row, unique_column_name
from yenbook.operators.joins import broadcast_if_small, last_per_key, lookup_join
from yenbook.session import BATCH_BYTES, option
from yenbook.sources import files
from yenbook.sources.scratch import materialize, new_scratch_path, short_lived_scratch
from yenbook.streaming.feeds import catch_up

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory budget across all partitions on an executor, and disable disk preallocation.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    # Batches are few and large, so unload each partition's state after every commit to free memory.
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as an empty string."""
    return F.regexp_replace(
        null_to_empty(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class StreamingDeduplicator:
    """Streaming deduplication of the Parquet files at ``source``, read with the given ``schema``.

    Texts are compared in full after ``normalize_whitespace``, so null equals the empty string. Each duplicate group
    keeps the row with the smallest key. Null keys sort last and ties are broken by file and row index, so exactly
    one of several identical rows is kept. Other columns are not read. No files, or only empty ones, yield no rows.
    """

    spark: SparkSession
    source: str
    schema: StructType
    store: str
    key: str = "doc_id"
    text: str = "text"
    digest: Callable[[Column], Column] = sha256

    def writer(self, batch_bytes: int | None = None) -> DataStreamWriter:
        """Build the stream writer. Each micro-batch reads all new files, or as many as fit in ``batch_bytes``."""
        reader = (
            _create_streaming_session(self.spark)
            .readStream.schema(self.schema)
            .option("maxFileAge", files.UNLIMITED_FILE_AGE)
        )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # The streaming file source only accepts a single file if its path is a glob pattern.
        parent_dir, _, name = _escape_glob(
            files.absolute(self.spark, self.source)
        ).rpartition("/")
        changes = self._changes(reader.parquet(f"{parent_dir}/{{{name}}}"))
        writer = changes.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.store}/checkpoint"
        )
        return writer.foreachBatch(self._record_batch)

    def catch_up(self, batch_bytes: int | None = None) -> None:
        """Process all files that have arrived since the last run."""
        catch_up(self.writer(batch_bytes))

    def groups(self) -> DataFrame:
        """Return each processed row's key, ``locator``, ``digest``, ``keep_id``, ``group_size`` and ``kept``."""
        changes, collisions = self._recorded()
        docs = _new_documents(changes)
        latest_states = materialize(
            last_per_key(
                _duplicate_group_states(changes).drop("first"),
                ["digest"],
                ["group_size"],
            )
        )
        grouped = lookup_join(docs, latest_states, ["digest"])
        if not collisions.isEmpty():
            grouped = _resolve_hash_collisions(grouped, collisions)
        canonical_doc = F.coalesce("keeper", "document")
        return grouped.select(
            F.col("document.key").alias(self.key),
            F.col("document.locator").alias("locator"),
            "digest",
            canonical_doc["key"].alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (canonical_doc["locator"] == F.col("document.locator")).alias("kept"),
        )

    def kept_documents(self) -> DataFrame:
        """Return the source rows processed so far, with duplicates removed and values unchanged."""
        groups = self.groups()
        docs = self._read_files_of(
            _new_documents(self._recorded()[0]).select("document.locator")
        )
        duplicates = broadcast_if_small(
            materialize(groups.filter("NOT kept").select("locator"))
        )
        return unpack_row(
            pack_row(docs, locator=_row_locator(docs)).join(
                duplicates, "locator", "left_anti"
            )
        )

    def _changes(self, docs: DataFrame) -> DataFrame:
        """Return one row per incoming ``document``, plus one with the updated state of each affected ``digest``."""
        key = F.col(self.key)
        document = F.struct(
            key.isNull().alias("lacks_key"),
            key.alias("key"),
            _row_locator(docs).alias("locator"),
        )
        hashed = docs.select(
            self.digest(normalize_whitespace(self.text)).alias("digest"),
            document.alias("document"),
        )
        # Both sides of the union reuse this exchange, so each text is read and hashed only once.
        new_docs = hashed.repartition("document")
        arrival_order = F.struct(F.current_timestamp().alias("batch_time"), "document")
        states = (
            new_docs.withColumn("arrival", arrival_order)
            .groupBy("digest")
            .agg(
                F.min("arrival")["document"]["locator"].alias("first"),
                F.min("document").alias("keeper"),
                F.count("*").alias("group_size"),
            )
        )
        return new_docs.unionByName(states, allowMissingColumns=True)

    def _record_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's output, then its commit marker. Replaying a committed batch only updates state."""
        marker_path = f"{self.store}/marks/{batch_id}.mark"
        attempt_id = f"{batch_id}-{uuid4().hex}"
        if files.exists(self.spark, marker_path):
            batch_df.write.format("noop").mode("append").save()
            return
        batch_dir = f"{self.store}/batches/{attempt_id}"
        batch_df.write.parquet(f"{batch_dir}/changes")
        changes = self.spark.read.schema(batch_df.schema).parquet(
            _escape_glob(f"{batch_dir}/changes")
        )
        with short_lived_scratch(self.spark):
            self._collisions(changes).write.parquet(f"{batch_dir}/collisions")
        files.create_text(self.spark, marker_path, attempt_id)

    def _collisions(self, changes: DataFrame) -> DataFrame:
        """Find the batch's rows whose text (``variant``) differs from the first text seen with the same digest."""
        first_docs = _duplicate_group_states(changes).select("digest", "first")
        candidates = lookup_join(
            _new_documents(changes), first_docs, ["digest"], "inner"
        ).filter("document.locator != first")
        locators = materialize(
            candidates.selectExpr(
                "digest", "document.locator", "false AS is_first"
            ).union(first_docs.select("*", F.lit(True)))
        )
        docs = self._read_files_of(locators)
        source_texts = docs.select(
            _row_locator(docs).alias("locator"), F.col(self.text).alias("text")
        )
        texts = materialize(
            source_texts.join(broadcast_if_small(locators), "locator").withColumn(
                "text", normalize_whitespace("text")
            )
        )
        originals = texts.filter("is_first").selectExpr("digest", "text AS original")
        text_pairs = lookup_join(
            texts.filter("NOT is_first"), originals, ["digest"], "inner"
        )
        return text_pairs.filter("binary(text) != binary(original)").selectExpr(
            "digest", "locator", "text AS variant"
        )

    def _read_files_of(self, locators: DataFrame) -> DataFrame:
        """Read only the files referenced by ``locator``, so a small batch does not scan the full history."""
        paths = locators.select("locator.file").distinct().collect()
        return self.spark.read.schema(self.schema).parquet(
            *(_escape_glob(unquote(path)) for (path,) in paths)
        )

    def _recorded(self) -> tuple[DataFrame, DataFrame]:
        """Read the changes and hash collisions of all committed batches."""
        markers = files.list_relative_paths(
            self.spark, _escape_glob(f"{self.store}/marks"), "*.mark"
        )
        if not markers:
            empty_df = self._changes(self.spark.read.schema(self.schema).parquet())
            return empty_df, empty_df
        attempt_ids = (
            files.read_text(self.spark, f"{self.store}/marks/{marker}")
            for marker in markers
        )
        batch_dirs = [
            _escape_glob(f"{self.store}/batches/{attempt_id}")
            for attempt_id in attempt_ids
        ]
        change_paths, collision_paths = (
            [f"{batch_dir}/{name}" for batch_dir in batch_dirs]
            for name in ("changes", "collisions")
        )
        return self.spark.read.parquet(*change_paths), self.spark.read.parquet(
            *collision_paths
        )


def find_exact_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Stream ``docs`` through a new scratch store and return ``StreamingDeduplicator.groups``."""
    return _run_deduplicator(docs, key, text).groups()


def drop_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Stream ``docs`` through a new scratch store and return ``StreamingDeduplicator.kept_documents``."""
    return _run_deduplicator(docs, key, text).kept_documents()


def _run_deduplicator(docs: DataFrame, key: str, text: str) -> StreamingDeduplicator:
    """Stream ``docs`` from its Parquet files. A derived DataFrame has no locators, so it is materialized first."""
    spark = docs.sparkSession
    source = files.get_parquet_location(docs) or files.get_parquet_location(
        materialize(docs)
    )
    deduplicator = StreamingDeduplicator(
        spark, source, docs.schema, new_scratch_path(spark, "copies"), key, text
    )
    deduplicator.catch_up(option(spark, BATCH_BYTES))
    return deduplicator


def _create_streaming_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's config and the RocksDB state store, leaving ``spark`` unchanged."""
    session = spark.newSession()
    inherited_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    for name, value in (inherited_conf | _ROCKSDB_STATE_CONF).items():
        session.conf.set(name, value)
    return session


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _row_locator(docs: DataFrame) -> Column:
    name = "_metadata"
    metadata = (
        F.col(name)
        if unique_column_name(docs, name) == name
        else docs.metadataColumn(name)
    )
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _new_documents(changes: DataFrame) -> DataFrame:
    return changes.filter("group_size IS NULL").select("digest", "document")


def _duplicate_group_states(changes: DataFrame) -> DataFrame:
    return changes.filter("group_size > 1").drop("document")


def _resolve_hash_collisions(grouped: DataFrame, collisions: DataFrame) -> DataFrame:
    """Regroup rows by text where distinct texts share a digest, leaving all other rows unchanged."""
    colliding_digests = collisions.select("digest").distinct()
    colliding_docs = lookup_join(
        grouped, colliding_digests, ["digest"], "left_semi"
    ).select("digest", "document", "document.locator")
    variants = colliding_docs.join(collisions.drop("digest"), "locator", "left")
    variants = variants.withColumn("text", F.struct("digest", "variant"))
    groups = variants.groupBy("text").agg(
        F.min("document").alias("keeper"), F.count("*").alias("group_size")
    )
    regrouped = lookup_join(variants, materialize(groups), ["text"]).select(
        *grouped.columns
    )
    return lookup_join(grouped, colliding_digests, ["digest"], "left_anti").unionByName(
        regrouped
    )
