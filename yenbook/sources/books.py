"""Versioned store of Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, so a job writes new folders beside the old ones and then adds a
small JSON manifest listing the folders that now make up each table::

    <root>/ledger/<write id>/month_start=2025-07-01/part-*.parquet
    <root>/fx_monthly/<write id>/part-*.parquet
    <root>/versions/0000000007.json

Until the manifest exists, readers see the previous version. Nothing is overwritten or deleted. A store
supports only one writer at a time.
"""

import json
import logging
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import lru_cache, partial, reduce
from itertools import groupby
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from yenbook.functions.dates import in_months, month_of
from yenbook.schemas import TABLE_SCHEMAS, to_ddl
from yenbook.session import MAX_FOLDERS, option, run_concurrently
from yenbook.sources import files
from yenbook.sources.scratch import new_scratch_path
from yenbook.sources.tables import declared, empty_table, read_tables, table_path

_log = logging.getLogger(__name__)

# Tables partitioned by month, mapped to the date column that determines the partition.
MONTHLY_TABLES = {
    "ledger": "trade_date",
    "landed_ticks": "tick_day",
    "synced_ticks": "tick_day",
    "bar_ticks": "tick_day",
    "coin_daily_bars": "tick_day",
}
# Tables stored as JSON Lines for readers outside Spark.
JSON_TABLES = ("screen_summaries", "screen_rows")


class CommitStep(NamedTuple):
    """A numbered step of a longer run, such as a streaming micro-batch. Steps are committed in order."""

    run: str
    number: int


@dataclass(frozen=True)
class Replace:
    """Replace a table's contents, or only the partitions for ``months``, with ``rows``.

    Rows read directly from month partitions need no shuffle by month. Set ``regroup=False`` if that applies to
    ``rows``; ``kept`` holds additional such rows to write alongside them. ``grouped`` indicates that the job has
    already partitioned those rows by month, regardless of their source. ``note`` names an annotation column of
    ``rows`` that is not part of the table schema but is available through ``read_with_note`` until the next commit.
    """

    rows: DataFrame
    months: Collection[date] | None = None
    regroup: bool = True
    kept: DataFrame | None = None
    grouped: bool = False
    note: str | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to a table, skipping those whose ``key`` already exists in it."""

    rows: DataFrame
    key: Sequence[str] = ()


@dataclass(frozen=True)
class _TableMetadata:
    """A table's schema and data locations: folders under the root and an optional external (adopted) Parquet path."""

    layout: dict[str, str]
    folders: list[str] = field(default_factory=list)
    adopted: str | None = None
    retired_months: list[str] = field(default_factory=list)

    def has_adopted(self, months: Collection[date] | None) -> bool:
        """Return whether the external path may still hold current rows for ``months``, or for any month if None."""
        if self.adopted is None:
            return False
        return months is None or any(
            str(month) not in self.retired_months for month in months
        )


class Books:
    """The latest version of the tables under ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._version = 0
        self._tables: dict[str, _TableMetadata] = {}
        self._steps: dict[str, int] = {}
        # Written folders are immutable, so their file listings can be cached.
        self._load = lru_cache(maxsize=16)(partial(_load, spark))
        self.refresh()

    def refresh(self) -> None:
        """Load the latest version, which another process may have committed."""
        if self._version and not files.exists(
            self.spark, self._version_path(self._version + 1)
        ):
            return
        if versions := files.list_relative_paths(
            self.spark, f"{self.root}/versions", "*.json"
        ):
            self._version = int(versions[-1].removesuffix(".json"))
            manifest = json.loads(
                files.read_text(self.spark, self._version_path(self._version))
            )
            self._tables = {
                name: _TableMetadata(**table)
                for name, table in manifest["tables"].items()
            }
            self._steps = manifest["steps"]

    def has(self, name: str) -> bool:
        """Return whether the table has been written or registered with ``adopt``."""
        return name in self._tables

    def has_taken(self, step: CommitStep) -> bool:
        """Return whether this step, or a later step of the same run, has been committed."""
        return self._steps.get(step.run, -1) >= step.number

    def read(self, name: str, months: Collection[date] | None = None) -> DataFrame:
        """Return a snapshot of a table; later commits do not affect the DataFrame.

        ``months`` prunes a monthly table to those partitions. A table that has a declared schema but was
        never written is empty.
        """
        if months is not None and name not in MONTHLY_TABLES:
            raise ValueError(f"the table {name} is not stored by month")
        return self._read(name, self.placement(name), months)

    def read_with_note(self, name: str, note_col: str, data_type: str) -> DataFrame:
        """Read a table with the last commit's annotation column, which is null for rows that commit did not write."""
        table = self.placement(name)
        stored_col = _note_column(self._version)
        annotated_table = replace(table, layout=table.layout | {stored_col: data_type})
        return self._read(name, annotated_table).withColumnRenamed(stored_col, note_col)

    def _read(
        self, name: str, table: _TableMetadata, months: Collection[date] | None = None
    ) -> DataFrame:
        folders = table.folders if months is None else _get_month_folders(table, months)
        paths = [f"{self.root}/{folder}" for folder in folders]
        dfs = (
            [self._load(_file_format(name), to_ddl(table.layout), *paths)]
            if paths
            else []
        )
        if table.has_adopted(months):
            external_df = self._adopted_rows(name, table)
            dfs.append(
                external_df
                if months is None
                else external_df.filter(in_months(MONTHLY_TABLES[name], months))
            )
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else empty_table(self.spark, table.layout)
        )

    def folders(self, name: str) -> list[str]:
        """Return the table's current data folders, excluding any external path."""
        return [f"{self.root}/{folder}" for folder in self.placement(name).folders]

    def retired_folders(self) -> list[str]:
        """Return unreferenced data folders. They are safe to delete once no job or reader is running."""
        unreferenced = []
        for name, table in self._tables.items():
            pattern = (
                f"{name}/*/month_start=*" if name in MONTHLY_TABLES else f"{name}/*"
            )
            unreferenced += set(
                files.list_relative_paths(self.spark, self.root, pattern)
            ) - set(table.folders)
        return [f"{self.root}/{folder}" for folder in sorted(unreferenced)]

    def adopt(self, folder: str, *names: str) -> None:
        """Initialize tables from a folder's input tables without copying or modifying the source files."""
        read_tables(self.spark, folder, *names)
        location = files.absolute(self.spark, str(folder))
        self._publish(
            {
                name: _TableMetadata(
                    TABLE_SCHEMAS[name], adopted=table_path(location, name)
                )
                for name in names
            }
        )

    def commit(
        self, step: CommitStep | None = None, /, **changes: Replace | Append
    ) -> None:
        """Write the changes, keyed by table name, then publish them and ``step`` atomically."""
        writes = (
            partial(self._apply, name, change) for name, change in changes.items()
        )
        self._publish(dict(zip(changes, run_concurrently(self.spark, *writes))), step)

    def compact(self, name: str, months: Collection[date] | None = None) -> None:
        """Rewrite a table, or the given months, to compact the small folders left by repeated appends."""
        self.commit(**{name: Replace(self.read(name, months), months)})

    def compact_crowded(self) -> None:
        """Compact the smallest folders of each table or month partition that exceeds the folder limit."""
        max_folders = option(self.spark, MAX_FOLDERS)
        for name, table in self._tables.items():
            for _, month_folders in groupby(
                sorted(table.folders, key=_get_folder_month), _get_folder_month
            ):
                if len(folders := list(month_folders)) > max_folders:
                    self._merge_smallest(name, folders, len(folders) - max_folders + 1)

    def _merge_smallest(self, name: str, folders: list[str], count: int) -> None:
        """Merge the ``count`` smallest folders, plus any that would at least double, to limit write amplification."""
        sizes = {
            folder: files.get_folder_size(self.spark, f"{self.root}/{folder}")
            for folder in folders
        }
        folders, table = sorted(folders, key=sizes.get), self._tables[name]
        while count < len(folders) and sizes[folders[count]] <= sum(
            map(sizes.get, folders[:count])
        ):
            count += 1
        to_merge = _TableMetadata(table.layout, folders[:count])
        new_folders = self._write(name, Replace(self._read(name, to_merge)), to_merge)
        self._publish(
            {
                name: replace(
                    table,
                    folders=sorted(set(table.folders) - set(to_merge.folders))
                    + new_folders,
                )
            }
        )

    def placement(self, name: str) -> _TableMetadata:
        """Return the table's current metadata, which changes with every commit that modifies the table."""
        if not self.has(name) and name not in TABLE_SCHEMAS:
            raise ValueError(f"the books at {self.root} have no table {name}")
        return self._tables.get(name) or _TableMetadata(TABLE_SCHEMAS[name])

    def _adopted_rows(self, name: str, table: _TableMetadata) -> DataFrame:
        df = self._load("parquet", to_ddl(table.layout), table.adopted).select(
            *table.layout
        )
        replaced_months = [date.fromisoformat(month) for month in table.retired_months]
        return (
            df.filter(~in_months(MONTHLY_TABLES[name], replaced_months))
            if replaced_months
            else df
        )

    def _apply(self, name: str, change: Replace | Append) -> _TableMetadata:
        """Write one change and return the table metadata to publish."""
        df = declared(change.rows, name) if name in TABLE_SCHEMAS else change.rows
        schema = dict(df.dtypes)
        before = self._tables.get(name, _TableMetadata(schema))
        if isinstance(change, Append):
            if change.key and self.has(name):
                df = df.join(self.read(name), list(change.key), "left_anti")
            change = Replace(df, months=())
        elif change.note:
            df = change.rows.select(
                *schema, change.rows[change.note].alias(_note_column(self._version + 1))
            )
        new_folders = self._write(name, replace(change, rows=df), before)
        if change.months is None:
            return _TableMetadata(schema, new_folders)
        folders = (
            sorted(set(before.folders) - set(_get_month_folders(before, change.months)))
            + new_folders
        )
        if not before.has_adopted(change.months):
            return _TableMetadata(
                schema, folders, before.adopted, before.retired_months
            )
        after = _TableMetadata(
            schema,
            folders,
            before.adopted,
            sorted({*before.retired_months, *map(str, change.months)}),
        )
        # Stop referencing the external path once all its rows have been rewritten, to avoid scanning it again.
        return (
            _TableMetadata(schema, folders)
            if self._adopted_rows(name, after).isEmpty()
            else after
        )

    def _write(self, name: str, change: Replace, before: _TableMetadata) -> list[str]:
        folder = f"{name}/{uuid4().hex}"
        if name not in MONTHLY_TABLES:
            change.rows.write.save(f"{self.root}/{folder}", _file_format(name))
            return [folder]
        needs_full_shuffle = before.has_adopted(change.months) and not change.grouped
        df = _repartition_by_month(
            change, MONTHLY_TABLES[name], regroup_all=needs_full_shuffle
        )
        df.write.partitionBy("month_start").parquet(f"{self.root}/{folder}")
        return files.list_relative_paths(
            self.spark, self.root, f"{folder}/month_start=*"
        )

    def _publish(
        self, changed: dict[str, _TableMetadata], step: CommitStep | None = None
    ) -> None:
        tables = self._tables | changed
        steps = self._steps | ({step.run: step.number} if step else {})
        manifest = {
            "tables": {name: asdict(table) for name, table in tables.items()},
            "steps": steps,
        }
        try:
            files.create_text(
                self.spark,
                self._version_path(self._version + 1),
                json.dumps(manifest, indent=1),
            )
        except FileExistsError as exc:
            raise RuntimeError(
                f"another job has changed the books at {self.root}; run again"
            ) from exc
        self._version, self._tables, self._steps = self._version + 1, tables, steps
        _log.info(
            "version %d of %s changes %s",
            self._version,
            self.root,
            ", ".join(changed) or "no table",
        )

    def _version_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"


def _load(spark: SparkSession, file_format: str, schema: str, *paths: str) -> DataFrame:
    return spark.read.load(list(paths), file_format, schema)


def _note_column(version: int) -> str:
    return f"note_{version}"


def _file_format(name: str) -> str:
    return "json" if name in JSON_TABLES else "parquet"


def _repartition_by_month(
    change: Replace, date_col: str, regroup_all: bool
) -> DataFrame:
    """Add ``month_start`` to a change's rows and repartition as needed so that each task writes to few months."""

    def rebalance(df: DataFrame) -> DataFrame:
        # Unlike repartition, a rebalance splits a skewed month across several tasks.
        return df.hint("rebalance", "month_start")

    df = change.rows.withColumn("month_start", month_of(date_col))
    if change.regroup and not regroup_all:
        df = rebalance(df)
    if change.kept is not None:
        df = df.unionByName(
            change.kept.withColumn("month_start", month_of(date_col)),
            allowMissingColumns=True,
        )
    return rebalance(df) if regroup_all else df


def _get_folder_month(folder: str) -> str:
    """Return a folder's month partition value, or ``''`` if the table is not partitioned by month."""
    return folder.partition("/month_start=")[2]


def _get_month_folders(table: _TableMetadata, months: Collection[date]) -> list[str]:
    partition_values = set(map(str, months))
    return [
        folder
        for folder in table.folders
        if _get_folder_month(folder) in partition_values
    ]


def create_temp_store(spark: SparkSession, folder: str, *names: str) -> Books:
    """Create a temporary store from a folder's input tables, for a dry run of a job."""
    store = Books(spark, new_scratch_path(spark, "books"))
    store.adopt(folder, *names)
    return store
