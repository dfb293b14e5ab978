"""Jobs that load CSV statements into staging and merge them into the ledger.

Existing entries are looked up through ``keys``, which defaults to the store's ``LedgerKeys``.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.frames import spread
from yenbook.functions.dates import month_of
from yenbook.functions.numbers import yen_sum
from yenbook.jobs.history import (
    PROCESSED_PATCH_TABLES,
    read_ledger_months,
    filter_unseen,
    union_with_stored,
)
from yenbook.jobs.ledger_keys import KEY_COLUMNS, KeyLookup, LedgerKeys
from yenbook.jobs.rates import stored_rates
from yenbook.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    prefilter_by_batch_keys,
    lookup_join,
)
from yenbook.operators.months import (
    repartition_by_trade_month,
    distinct_months,
    join_by_month,
    join_in_place,
)
from yenbook.operators.overwrites import find_overwritten_values
from yenbook.operators.patches import (
    applied,
    validate_patches,
    apply_merged_edits,
    merge_edits,
    parse_edits,
)
from yenbook.operators.running import get_max_id, with_sequential_ids
from yenbook.operators.statements import (
    build_update_struct,
    filter_valid_rows,
    conform_staging,
    has_valid_date,
    import_audit,
    build_new_entries,
    deduplicate_by_hash,
    get_invalid_date_rows,
    apply_entry_updates,
    value_statements,
    with_source_hash,
)
from yenbook.schemas import ENTRY_PATCHES_SCHEMA, LEDGER_SCHEMA, STAGED_ROWS_SCHEMA
from yenbook.session import run_concurrently
from yenbook.sources.books import Append, Books, Replace, CommitStep
from yenbook.sources.scratch import materialize
from yenbook.sources.statements import REJECTION_COLUMNS, UPLOAD_COLUMNS, parse_uploads
from yenbook.sources.tables import empty_table

# Upload precedence: a later upload in this order supersedes an earlier one.
UPLOAD_ORDER = ("uploaded_at", "upload_id")
_RECORD_ORDER = (*UPLOAD_ORDER, "row_num")
# IDs restart after staging is truncated, so an ID alone does not uniquely identify a staged row over time.
_STAGED_ROW_COLUMNS = ("id", "source_file", "created")


def stage_uploads(
    books: Books, uploads: DataFrame, step: CommitStep | None = None
) -> DataFrame:
    """Append records from valid uploads to ``staged_rows`` and return those records.

    Rejected uploads go to ``rejected_uploads``. ``staged_uploads`` records the row count per upload;
    uploads already listed there are skipped.
    """
    parsed = materialize(
        parse_uploads(filter_unseen(books, "staged_uploads", uploads, "upload_id"))
    )
    staged = with_sequential_ids(
        _select_records(parsed), _RECORD_ORDER, get_max_id(books.read("staged_rows"))
    )
    books.commit(
        step,
        staged_rows=Append(staged.withColumnRenamed("uploaded_at", "created")),
        rejected_uploads=Append(
            filter_unseen(
                books, "rejected_uploads", _select_rejected_uploads(parsed), "upload_id"
            )
        ),
        staged_uploads=Append(_upload_counts(parsed)),
    )
    return _select_records(parsed)


def commit_staging(
    books: Books, step: CommitStep | None = None, keys: KeyLookup | None = None
) -> DataFrame:
    """Upsert ``staged_rows`` into the ledger by content hash and truncate staging in the same commit.

    Rows with invalid dates go to ``rejected_staged_rows`` and the counts to ``commit_report``. Returns the new
    ledger with the ``action`` taken on each entry: kept, updated or inserted.
    """
    staged = books.read("staged_rows")
    keys = keys or LedgerKeys(books)
    hashed = with_source_hash(spread(staged))
    matched = _value_and_match(books, keys, deduplicate_by_hash(hashed, ["id"]), hashed)
    ledger_change, upserted = _upsert_entries(
        books, filter_valid_rows(matched), ["id"], keys
    )
    keys.commit(
        _new_or_moved_entries(upserted),
        step,
        ledger=ledger_change,
        staged_rows=Replace(staged.limit(0)),
        rejected_staged_rows=Append(
            get_invalid_date_rows(staged), key=_STAGED_ROW_COLUMNS
        ),
        commit_report=Replace(_commit_counts(matched)),
    )
    return books.read_with_note("ledger", "action", "string").fillna({"action": "kept"})


def already_loaded(books: Books) -> DataFrame:
    """Return staged rows whose hash is already in the ledger, with the matching ``ledger_id`` and ``ledger_month``."""
    hashed = with_source_hash(spread(books.read("staged_rows"))).select(
        "id", "source_file", "row_num", "source_hash"
    )
    hashed = materialize(hashed)
    existing_entries = materialize(_lookup_existing_entries(LedgerKeys(books), hashed))
    return lookup_join(hashed, existing_entries, ["source_hash"], "inner").select(
        *hashed.columns, "ledger_id", "ledger_month"
    )


def audit_staging(books: Books) -> DataFrame:
    """Dry-run a commit, reporting per staged file what would be rejected, deduplicated, updated and inserted."""
    staged = books.read("staged_rows")
    return import_audit(
        staged, LedgerKeys(books).find(with_source_hash(spread(staged)), "source_hash")
    )


def preview_overwrites(
    books: Books,
    pending_patches: DataFrame | None = None,
    keys: KeyLookup | None = None,
) -> DataFrame:
    """Return the stored values that committing ``staged_rows`` would overwrite, with the edits that would be lost.

    ``pending_patches`` are treated as already applied. Only months containing an entry to be updated are
    read, and no tables are modified.
    """
    hashed = with_source_hash(spread(books.read("staged_rows")))
    matched = _value_and_match(
        books,
        keys or LedgerKeys(books),
        filter_valid_rows(deduplicate_by_hash(hashed, ["id"])),
        hashed,
        "inner",
    )
    updates = matched.select(
        F.col("ledger_id").alias("id"),
        F.col("id").alias("staged_id"),
        build_update_struct(),
    )
    ledger = books.read("ledger", distinct_months(matched, "ledger_month"))
    entries = materialize(ledger.join(broadcast_if_small(updates), "id"))
    patch_history = union_with_stored(
        books, "applied_patches", empty_table(books.spark, ENTRY_PATCHES_SCHEMA)
    )
    past_edits = parse_edits(
        lookup_join(
            patch_history,
            entries.select(F.col("id").alias("entry_id")),
            ["entry_id"],
            "left_semi",
        )
    )
    if pending_patches is None:
        return find_overwritten_values(entries, past_edits)
    unprocessed_patches = filter_unseen(
        books, PROCESSED_PATCH_TABLES, pending_patches, "patch_id"
    )
    pending_edits = materialize(applied(validate_patches(unprocessed_patches, entries)))
    edited_entries = apply_merged_edits(
        entries.join(merge_edits(pending_edits, past_edits), "id", "left")
    )
    return find_overwritten_values(
        edited_entries, pending_edits.unionByName(past_edits, allowMissingColumns=True)
    )


def load_uploads(
    books: Books,
    uploads: DataFrame,
    step: CommitStep | None = None,
    keys: KeyLookup | None = None,
) -> DataFrame:
    """Load uploads directly into the ledger and return ``upload_report`` with the outcome of each upload.

    ``loaded_uploads`` accumulates the reports of all runs. ``entry_origins`` tracks the source upload of each entry,
    so a late-arriving older upload cannot overwrite a correction. Invalid input goes to ``rejected_uploads`` and
    ``rejected_records``.
    """
    parsed = materialize(parse_uploads(uploads))
    keys = keys or LedgerKeys(books)
    hashed = with_source_hash(_select_records(parsed))
    matched = _value_and_match(
        books,
        keys,
        filter_valid_rows(deduplicate_by_hash(hashed, UPLOAD_ORDER)),
        hashed,
    )
    if books.has("entry_origins"):
        matched = _drop_superseded(matched, books.read("entry_origins"))
    ledger_change, upserted = _upsert_entries(books, matched, _RECORD_ORDER, keys)
    report = _upload_report(parsed, matched)
    keys.commit(
        _new_or_moved_entries(upserted),
        step,
        ledger=ledger_change,
        entry_origins=Append(upserted.select(*KEY_COLUMNS, *UPLOAD_ORDER)),
        rejected_uploads=Append(
            filter_unseen(
                books, "rejected_uploads", _select_rejected_uploads(parsed), "upload_id"
            )
        ),
        rejected_records=Append(
            filter_unseen(
                books,
                "rejected_records",
                get_invalid_date_rows(_select_records(parsed)),
                "upload_id",
            )
        ),
        upload_report=Replace(report),
        loaded_uploads=Append(report),
    )
    return books.read("upload_report")


def migrate_staging(books: Books, legacy_paths: Sequence[str]) -> DataFrame:
    """Idempotently append Parquet tables with legacy schemas to ``staged_rows``. The sources are not modified.

    Returns ``migration_report`` with each source table's row count and its columns before and after migration.
    """
    legacy_tables = {path: books.spark.read.parquet(path) for path in legacy_paths}
    reports = [
        df.agg(
            F.lit(path).alias("generation"),
            F.count("*").alias("rows"),
            F.lit(",".join(df.columns)).alias("columns_before"),
            F.lit(",".join(STAGED_ROWS_SCHEMA)).alias("columns_after"),
        )
        for path, df in legacy_tables.items()
    ]
    conformed = reduce(
        DataFrame.unionByName, map(conform_staging, legacy_tables.values())
    )
    books.commit(
        staged_rows=Append(conformed, key=_STAGED_ROW_COLUMNS),
        migration_report=Replace(reduce(DataFrame.unionByName, reports)),
    )
    return books.read("migration_report")


def _select_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnotnull("row_num")).drop(*REJECTION_COLUMNS)


def _select_rejected_uploads(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnotnull("upload_fault")).selectExpr(
        *UPLOAD_COLUMNS,
        "rejected_body AS body",
        "upload_fault AS reject_reason",
        "faulty_row_num"
    )


def _drop_superseded(matched: DataFrame, origins: DataFrame) -> DataFrame:
    """Drop records whose entry was already loaded from a later upload. ``origins`` is prefiltered by entry ID."""
    upload_version = F.struct(*UPLOAD_ORDER)
    updates = matched.select(
        F.col("ledger_id").alias("id"), "source_hash", upload_version.alias("upload")
    ).dropna()
    superseded = (
        prefilter_by_batch_keys(origins, updates, "id")
        .join(updates, list(KEY_COLUMNS))
        .filter(F.col("upload") < upload_version)
    )
    superseded_ids = broadcast_if_small(
        materialize(superseded.select(F.col("id").alias("ledger_id")))
    )
    current_updates = matched.filter(F.isnotnull("ledger_id")).join(
        superseded_ids, "ledger_id", "left_anti"
    )
    return matched.filter(F.isnull("ledger_id")).unionByName(current_updates)


def _lookup_existing_entries(keys: KeyLookup, hashed: DataFrame) -> DataFrame:
    return keys.find(hashed, "source_hash").toDF(
        "source_hash", "ledger_id", "ledger_month"
    )


def _value_and_match(
    books: Books,
    keys: KeyLookup,
    deduplicated: DataFrame,
    hashed: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Value the deduplicated rows in yen and join them to existing ledger entries on ``source_hash``."""
    valued, existing_entries = run_concurrently(
        books.spark,
        partial(
            value_statements,
            deduplicated,
            stored_rates(books),
            books.read("fx_monthly"),
        ),
        partial(_lookup_existing_entries, keys, hashed),
    )
    return materialize(valued.join(existing_entries, "source_hash", how))


def _upsert_entries(
    books: Books, matched: DataFrame, order_by: Sequence[str], keys: KeyLookup
) -> tuple[Replace, DataFrame]:
    """Return the ledger change and the upserted rows, each with the ``id`` of its target entry.

    Only month partitions containing an updated entry are rewritten. New entries are appended to their partitions.
    """
    rows_to_update = matched.filter(F.isnotnull("ledger_id")).withColumn(
        "id", F.col("ledger_id")
    )
    updates = rows_to_update.select("id", "ledger_month", build_update_struct())
    months, can_broadcast, inserted = run_concurrently(
        books.spark,
        partial(distinct_months, updates, "ledger_month"),
        partial(fits_broadcast, updates.select("id", "update.*")),
        lambda: build_new_entries(
            matched.filter(F.isnull("ledger_id")), order_by, keys.last_id
        ),
    )
    ledger, is_grouped = read_ledger_months(books, months)
    join_fn = join_in_place if is_grouped else join_by_month
    joined = (
        ledger.join(F.broadcast(updates), "id", "left")
        if can_broadcast
        else join_fn(ledger, updates)
    )
    existing_entries = apply_entry_updates(joined).select(
        *LEDGER_SCHEMA, F.when(F.isnotnull("update"), "updated").alias("action")
    )
    new_entries = inserted.select(*LEDGER_SCHEMA, F.lit("inserted").alias("action"))
    needs_repartition = can_broadcast and not is_grouped
    entries = (
        repartition_by_trade_month(existing_entries.union(new_entries))
        if needs_repartition
        else existing_entries.union(repartition_by_trade_month(new_entries))
    )
    upserted = rows_to_update.unionByName(inserted, allowMissingColumns=True)
    return (
        Replace(entries, months, regroup=False, grouped=True, note="action"),
        upserted,
    )


def _new_or_moved_entries(upserted: DataFrame) -> DataFrame:
    """Return new entries, plus previously edited entries that an update moves back to their statement's month."""
    return upserted.filter(~month_of("trade_date").eqNullSafe(F.col("ledger_month")))


def _commit_counts(matched: DataFrame) -> DataFrame:
    return matched.selectExpr(
        "sum(staged) AS staged",
        "sum(staged - copies) AS rejected",
        "sum(greatest(copies - 1, 0)) AS repeated",
        "sum(staged) FILTER (WHERE ledger_id IS NOT NULL) AS already_loaded",
        "count_if(copies > 0) AS written",
    ).fillna(0)


def _upload_counts(parsed: DataFrame) -> DataFrame:
    staged_count = F.count("row_num")
    status = (
        F.when(F.count("upload_fault") > 0, "rejected")
        .when(staged_count == 0, "empty")
        .otherwise("loaded")
    )
    return parsed.groupBy("upload_id", "source_file").agg(
        status.alias("status"),
        staged_count.alias("staged"),
        (staged_count - F.count_if(has_valid_date())).alias("bad_date"),
    )


def _upload_report(parsed: DataFrame, matched: DataFrame) -> DataFrame:
    upsert_totals = matched.groupBy("upload_id").agg(
        F.count("ledger_id").alias("updated"),
        F.count_if(F.isnull("ledger_id")).alias("inserted"),
        yen_sum("jpy_amount").alias("written_jpy"),
    )
    counts = _upload_counts(parsed)
    return (
        counts.join(upsert_totals, "upload_id", "left")
        .fillna(0)
        .selectExpr(
            *counts.columns,
            "staged - bad_date - updated - inserted AS superseded",
            *upsert_totals.columns[1:]
        )
    )
