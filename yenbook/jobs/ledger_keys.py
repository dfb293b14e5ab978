"""Secondary indexes for finding entries by hash or id, and the last assigned id, without scanning the ledger.

The ledger is partitioned by month, but a hash or id can be in any partition. Each entry's two keys and its month are
therefore also stored in key tables, indexed by hash and by id. A commit adds one small table for the entries it inserts
or moves, and tables of similar size are compacted, so the table count grows logarithmically with the ledger's size::

    <root>/keys/source_hash/<write id>/part-*.parquet
    <root>/keys/source_hash/<digest of the ledger's folders>.json

The JSON manifest lists the tables and the last id for exactly one ledger snapshot. If there is no manifest (before the
first load, after an interruption right after a commit, or after a write that bypassed the index), the index is rebuilt
from the ledger. An index can therefore be missing, but never stale.
"""

import hashlib
import json
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yenbook.functions.dates import trade_month
from yenbook.functions.fingerprints import pack_hash, unpack_hash
from yenbook.operators.joins import last_per_key, prefilter_by_batch_keys
from yenbook.operators.running import get_max_id
from yenbook.session import run_concurrently
from yenbook.sources import files
from yenbook.sources.books import Append, Books, Replace, CommitStep
from yenbook.sources.key_tables import KeyBatch, KeyTable
from yenbook.sources.scratch import materialize
from yenbook.sources.tables import empty_table

KEY_COLUMNS = ("source_hash", "id")
_INDEX_SCHEMA = {"source_hash": "string", "id": "bigint", "month_start": "date"}


@dataclass(frozen=True)
class _Index:
    """The ledger's highest id and the tables for one key column, oldest first. An entry's latest row takes precedence."""

    last_id: int
    tables: list[KeyTable]


class LedgerKeys:
    """Persistent index of ledger keys that reflects the ledger's state at lookup time."""

    def __init__(self, books: Books):
        self._books, self._spark = books, books.spark
        self._folder = files.absolute(books.spark, f"{books.root}/keys")
        self._load()

    @property
    def last_id(self) -> int:
        """The highest entry id, or 0 if the ledger is empty."""
        return self._index(next(iter(self._indexes), "source_hash")).last_id

    def find(self, batch: DataFrame, key: str) -> DataFrame:
        """Return the ``source_hash``, ``id`` and ``month_start`` of each entry whose ``key`` occurs in the batch."""
        key_batch, _ = run_concurrently(
            self._spark, partial(KeyBatch, batch, key), partial(self._index, key)
        )
        return self._newest(
            [
                key_batch.rows_of(table, self._root(key))
                for table in self._index(key).tables
            ]
        )

    def everything(self, key: str) -> DataFrame:
        """Return the latest index row for every entry, with the same schema as ``find``."""
        return self._newest(self.tables(key))

    def tables(self, key: str) -> list[DataFrame]:
        """Read the tables for ``key``, oldest first. If an entry appears in several, its latest row takes precedence."""
        return [
            table.read(self._spark, self._root(key))
            for table in self._index(key).tables
        ]

    def commit(
        self,
        upserts: DataFrame,
        step: CommitStep | None,
        /,
        **changes: Replace | Append,
    ) -> None:
        """Commit changes and update the indexes. ``upserts`` holds the entries inserted or moved to another month."""
        commit_changes = partial(self._books.commit, step, **changes)
        update_indexes = partial(self._extended, upserts, self.last_id)
        _, self._indexes = run_concurrently(self._spark, commit_changes, update_indexes)
        self.record()

    def record(self) -> None:
        """Write manifests that associate the indexes with the ledger's current folders."""
        self._placement = self._books.placement("ledger")
        # Written folders are immutable, but a ledger that was only adopted could be re-adopted with different rows.
        for key, index in (
            self._indexes.items() if self._books.folders("ledger") else ()
        ):
            with suppress(FileExistsError):
                files.create_file(
                    self._spark,
                    self._path(key),
                    json.dumps(asdict(index), indent=1).encode(),
                )

    def retired_folders(self) -> list[str]:
        """List key table folders unused by the current ledger. They are safe to delete once no job or reader is running."""
        active_folders = {
            f"{key}/{table.folder}"
            for key, index in self._indexes.items()
            for table in index.tables
        }
        all_folders = files.list_relative_paths(
            self._spark, self._folder, f"*/{'?' * 32}"
        )
        return [
            f"{self._books.root}/keys/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _root(self, key: str) -> str:
        return f"{self._folder}/{key}"

    def _path(self, key: str) -> str:
        placement_json = json.dumps(asdict(self._placement))
        return f"{self._root(key)}/{hashlib.sha256(placement_json.encode()).hexdigest()}.json"

    def _load(self) -> None:
        self._placement, self._indexes = self._books.placement("ledger"), {}
        for key in KEY_COLUMNS:
            if files.exists(self._spark, self._path(key)):
                manifest = json.loads(files.read_text(self._spark, self._path(key)))
                self._indexes[key] = _Index(
                    manifest["last_id"],
                    [KeyTable(**table) for table in manifest["tables"]],
                )

    def _index(self, key: str) -> _Index:
        if self._placement != self._books.placement("ledger"):
            self._load()
        if key not in self._indexes:
            entries = _select_keys(self._books.read("ledger"))
            row_count, last_id = _count_and_last_id(entries)
            tables = (
                [KeyTable.write(entries, key, row_count, self._root(key))]
                if row_count
                else []
            )
            self._indexes[key] = _Index(last_id, tables)
            self.record()
        return self._indexes[key]

    def _extended(self, upserts: DataFrame, previous_last_id: int) -> dict[str, _Index]:
        entries = materialize(_select_keys(upserts))
        row_count, last_id = _count_and_last_id(entries)
        if not row_count:
            return self._indexes
        updated_tables = run_concurrently(
            self._spark,
            *(
                partial(self._with_table, key, entries, row_count)
                for key in self._indexes
            ),
        )
        return {
            key: _Index(max(previous_last_id, last_id), tables)
            for key, tables in zip(self._indexes, updated_tables)
        }

    def _with_table(
        self, key: str, entries: DataFrame, row_count: int
    ) -> list[KeyTable]:
        """Write a new key table, compacting preceding tables up to twice its size into it, and return the updated list."""
        tables = list(self._indexes[key].tables)
        to_compact = [entries]
        while tables and tables[-1].rows <= 2 * row_count:
            row_count += tables[-1].rows
            to_compact.insert(0, tables.pop().read(self._spark, self._root(key)))
        return [
            *tables,
            KeyTable.write(self._newest(to_compact), key, row_count, self._root(key)),
        ]

    def _newest(self, ordered_tables: list[DataFrame]) -> DataFrame:
        if len(ordered_tables) < 2:
            return (
                ordered_tables[0].select(*_INDEX_SCHEMA)
                if ordered_tables
                else empty_table(self._spark, _INDEX_SCHEMA)
            )
        latest = last_per_key(
            _union_key_tables(ordered_tables), KEY_COLUMNS, ["number"]
        )
        return latest.withColumn("source_hash", unpack_hash("source_hash")).select(
            *_INDEX_SCHEMA
        )


class LedgerKeyScanner:
    """Alternative to ``LedgerKeys`` that scans the ledger. Cheaper for a table store that is used only once."""

    def __init__(self, books: Books):
        self._books = books

    @property
    def last_id(self) -> int:
        """The highest entry id, or 0 if the ledger is empty."""
        return get_max_id(self._books.read("ledger"))

    def find(self, batch: DataFrame, key: str) -> DataFrame:
        """Return the ``source_hash``, ``id`` and ``month_start`` of each entry whose ``key`` occurs in the batch.

        The result may also include non-matching entries.
        """
        return prefilter_by_batch_keys(
            _select_keys(self._books.read("ledger")), batch, key
        ).select(*_INDEX_SCHEMA)

    def commit(
        self,
        upserts: DataFrame,
        step: CommitStep | None,
        /,
        **changes: Replace | Append,
    ) -> None:
        """Commit changes without updating any existing key tables."""
        self._books.commit(step, **changes)


KeyLookup = LedgerKeys | LedgerKeyScanner


@contextmanager
def keys_unchanged(books: Books) -> Iterator[None]:
    """Preserve the key indexes across commits in the block, which must not insert, delete or move entries."""
    key_index = LedgerKeys(books)
    yield
    key_index.record()


def audit_keys(books: Books) -> DataFrame:
    """Reconcile the indexes with the ledger.

    Return monthly counts of ``entries``, correct matches in each index, and orphaned keys (``stray_keys``).
    """
    key_index, side = LedgerKeys(books), F.col("side")
    sides = {
        "entries": [_select_keys(books.read("ledger"))],
        **{key: key_index.tables(key) for key in KEY_COLUMNS},
    }
    tagged = (
        _union_key_tables(tables).withColumn("side", F.lit(i))
        for i, tables in enumerate(sides.values())
        if tables
    )
    # Use a single shuffle both to drop rows superseded by a newer table and to compare the ledger with the indexes.
    row_number = F.row_number().over(
        Window.partitionBy("id", "source_hash", side).orderBy(F.desc("number"))
    )
    ranked = (
        reduce(DataFrame.union, tagged)
        .repartition(*KEY_COLUMNS)
        .withColumn("age", row_number)
    )
    has_one_table = side.isin(
        [i for i, tables in enumerate(sides.values()) if len(tables) == 1]
    )
    latest = ranked.filter(has_one_table | (F.col("age") == 1))
    counts = latest.groupBy(*_INDEX_SCHEMA).agg(
        *(F.count_if(side == i).alias(f"in_{name}") for i, name in enumerate(sides))
    )
    return counts.groupBy("month_start").agg(
        F.expr("sum(in_entries) AS entries"),
        F.expr("sum(least(in_entries, in_source_hash)) AS found_by_hash"),
        F.expr("sum(least(in_entries, in_id)) AS found_by_id"),
        F.expr("count_if(in_entries = 0) AS stray_keys"),
    )


def _select_keys(entries: DataFrame) -> DataFrame:
    return entries.select(*KEY_COLUMNS, trade_month())


def _union_key_tables(ordered_tables: list[DataFrame]) -> DataFrame:
    """Union key tables (oldest first), packing hashes for the shuffle and tagging rows with their table's ``number``."""
    packed = (
        df.select(*_INDEX_SCHEMA).withColumn("source_hash", pack_hash("source_hash"))
        for df in ordered_tables
    )
    return reduce(
        DataFrame.union,
        (df.withColumn("number", F.lit(i)) for i, df in enumerate(packed)),
    )


def _count_and_last_id(entries: DataFrame) -> tuple[int, int]:
    return tuple(entries.agg(F.count("*"), F.zeroifnull(F.max("id"))).first())
