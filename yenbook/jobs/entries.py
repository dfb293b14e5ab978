"""Jobs that insert, update and publish ledger entries.

Entries are looked up through ``keys``, which defaults to the table store's ``LedgerKeys``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.functions.dates import month_of, parse_month
from yenbook.jobs.history import (
    PROCESSED_PATCH_TABLES,
    filter_since_batch_start,
    read_ledger_months,
    filter_unseen,
)
from yenbook.jobs.ledger_keys import KeyLookup, LedgerKeys, keys_unchanged
from yenbook.jobs.rates import stored_rates
from yenbook.operators import patches as patching
from yenbook.operators import typed_entries
from yenbook.operators.joins import broadcast_if_small, fits_broadcast, lookup_join
from yenbook.operators.months import distinct_months, join_by_month, join_in_place
from yenbook.operators.periods import control_totals
from yenbook.operators.running import with_sequential_ids
from yenbook.schemas import ENTRY_PATCHES_SCHEMA
from yenbook.session import run_concurrently
from yenbook.sources.books import Append, Books, Replace, CommitStep
from yenbook.sources.scratch import materialize


def publish_ledger(books: Books, ledger: DataFrame) -> DataFrame:
    """Overwrite the ledger, partitioned by month, and return control totals for the written data."""
    books.commit(ledger=Replace(ledger))
    return control_totals(books.read("ledger"))


def load_requests(
    books: Books,
    requests: DataFrame,
    step: CommitStep | None = None,
    keys: KeyLookup | None = None,
) -> DataFrame:
    """Insert manual entries whose hash is not yet in the ledger, and return ``request_receipts``.

    Invalid requests go to ``rejected_requests`` as submitted. ``request_origins`` records which request created each
    entry. An entry is rewritten only if an earlier request with the same hash arrives late with different text.
    """
    keys = keys or LedgerKeys(books)
    valued = materialize(
        typed_entries.value_requests(
            typed_entries.validate_requests(requests), stored_rates(books)
        )
    )
    deduplicated = materialize(
        typed_entries.get_first_request_per_hash(
            valued, keys.find(valued, "source_hash")
        )
    )
    created = materialize(
        with_sequential_ids(
            deduplicated.filter(F.isnull("id")),
            typed_entries.REQUEST_ORDER,
            keys.last_id,
        )
    )
    existing = deduplicated.filter(F.isnotnull("id"))
    origin_requests = created
    ledger_change = Append(typed_entries.as_ledger_entries(created))
    if books.has("request_origins"):
        late_requests = materialize(
            typed_entries.find_out_of_order_requests(
                existing, books.read("request_origins")
            )
        )
        ledger_change = _with_text_updates(books, ledger_change, late_requests)
        origin_requests = created.unionByName(late_requests, allowMissingColumns=True)
    rejected = valued.filter(F.isnotnull("reject_reason")).select(
        "as_typed.*", "reject_reason"
    )
    keys.commit(
        created,
        step,
        ledger=ledger_change,
        request_origins=Append(typed_entries.build_entry_origins(origin_requests)),
        rejected_requests=Append(
            filter_unseen(books, "rejected_requests", rejected, "request_id")
        ),
        request_receipts=Replace(
            typed_entries.build_receipts(valued, created, existing)
        ),
    )
    return books.read("request_receipts")


def _with_text_updates(
    books: Books, inserts: Append, late_requests: DataFrame
) -> Append | Replace:
    """Combine the inserts with text updates from late-arriving requests, skipping entries edited since loading."""
    text_updates = late_requests.filter(
        typed_entries.typed_fields_digest() != F.col("booked_wording")
    )
    if not (months := distinct_months(text_updates, "trade_date")):
        return inserts
    stored = books.read("ledger", months)
    digests = stored.select(
        "id",
        typed_entries.typed_fields_digest().alias("booked_wording"),
        "category_id",
        "source",
    )
    updated = materialize(
        digests.join(broadcast_if_small(text_updates), ["id", "booked_wording"]).select(
            stored.columns
        )
    )
    unchanged = stored.join(broadcast_if_small(updated.select("id")), "id", "left_anti")
    return Replace(inserts.rows.unionByName(updated), months, kept=unchanged)


def apply_patches(
    books: Books,
    patches: DataFrame,
    clearing: bool = False,
    step: CommitStep | None = None,
    keys: KeyLookup | None = None,
) -> DataFrame:
    """Patch ledger entries, rewriting only the affected month partitions, and return ``patch_report``.

    Applied patches are recorded in ``applied_patches``, and rejected ones in ``rejected_patches`` with their status.
    A patch in either table is skipped on redelivery, so it cannot modify an entry that was assigned its target id later.
    Under the current rules, late-arriving patches are merged in timestamp order. ``clearing`` selects the legacy rules,
    which apply each run on top of the previous one. The commit records the number of ``patches`` applied to each entry.
    """
    rules = patching.CLEARING_RULES if clearing else patching.CURRENT_RULES
    if books.has("applied_patches"):
        patches = materialize(
            filter_unseen(books, PROCESSED_PATCH_TABLES, patches, "patch_id")
        )
    keys = keys or LedgerKeys(books)
    ids = patches.select(F.col("entry_id").alias("id"))
    target_keys = materialize(
        keys.find(ids, "id").join(ids.distinct(), "id", "left_semi")
    )
    if clearing:
        # These rules also need the stored numeric values, which are only available in the entries' month partitions.
        validated = patching.validate_patches(
            patches,
            books.read("ledger", distinct_months(target_keys, "month_start")),
            rules,
        )
    else:
        validated = patching.validate_patches_against_entries(
            patches, target_keys.drop("source_hash"), rules
        )
    validated = materialize(validated)
    edits = patching.applied(validated)
    merged_edits = (
        patching.merge_clearing_edits(edits)
        if clearing
        else patching.merge_edits(edits, _read_applied_edits(books, edits))
    )
    date_updates = merged_edits.select(
        "id", F.col("set_trade_date.value").alias("trade_date"), "ledger_month"
    )
    keys.commit(
        date_updates.filter(month_of("trade_date") != F.col("ledger_month")).join(
            target_keys, "id"
        ),
        step,
        ledger=_rewrite_edited_months(books, edits, merged_edits),
        applied_patches=Append(edits.select(*patches.columns)),
        rejected_patches=Append(
            patching.refused(validated).select(*patches.columns, "status")
        ),
        patch_report=Replace(
            validated.groupBy("status").agg(F.count("*").alias("patches"))
        ),
    )
    return books.read("patch_report")


def _rewrite_edited_months(
    books: Books, edits: DataFrame, merged_edits: DataFrame
) -> Replace:
    """Build the overwrite for edited month partitions. Unchanged entries are shuffled only if not clustered by month."""
    months, can_broadcast = run_concurrently(
        books.spark,
        partial(distinct_months, edits, "booked.month_start"),
        partial(fits_broadcast, edits.select(*ENTRY_PATCHES_SCHEMA)),
    )
    stored, is_clustered = read_ledger_months(books, months)
    if not can_broadcast:
        join_func = join_in_place if is_clustered else join_by_month
        entries = patching.apply_merged_edits(join_func(stored, merged_edits))
        return Replace(entries, months, regroup=False, grouped=True, note="patches")
    unchanged = stored.join(
        F.broadcast(edits.selectExpr("entry_id AS id")), "id", "left_anti"
    )
    entries = patching.apply_merged_edits(stored.join(F.broadcast(merged_edits), "id"))
    return Replace(
        entries, months, kept=unchanged, grouped=is_clustered, note="patches"
    )


def _read_applied_edits(books: Books, edits: DataFrame) -> DataFrame | None:
    """Read previously applied edits to the same entries, limited to those that could be newer than an incoming edit."""
    if not books.has("applied_patches"):
        return None
    recent_patches = filter_since_batch_start(
        books.read("applied_patches"), edits, "received_at"
    )
    return patching.parse_edits(
        lookup_join(
            recent_patches,
            edits.select("entry_id").distinct(),
            ["entry_id"],
            "left_semi",
        )
    )


def backfill_category(
    books: Books, month: str, flow_type: str, category_id: int
) -> DataFrame:
    """Backfill missing categories for one ``YYYY-MM`` month and flow type, and return the updated entry ids."""
    month_start = parse_month(month)
    entries = patching.backfill_category(
        books.read("ledger", [month_start]), month_start, flow_type, category_id
    )
    with keys_unchanged(books):
        books.commit(
            ledger=Replace(entries, [month_start], regroup=False, note="filled")
        )
    return entries.filter("filled").select("id")
