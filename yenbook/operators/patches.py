"""Partial updates to ledger entries.

A patch is first parsed into one *edit* per ledger field: null if the field is not set, otherwise a
struct holding the new value, which may itself be null. Edits are last-write-wins per field, so an
entry's patch history can be aggregated into one row regardless of its length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.functions.dates import in_months, iso_date, trade_month
from yenbook.functions.entries import has_flow
from yenbook.functions.numbers import parse_plain_number, to_jpy
from yenbook.functions.text import empty_to_null, strip
from yenbook.operators.joins import broadcast_if_small, lookup_join
from yenbook.operators.running import (
    following,
    latest,
    position,
    with_running_aggregates,
)
from yenbook.sources.scratch import materialize
from yenbook.vocabulary import FLOWS, SEGMENTS

PATCH_ORDER = ("received_at", "patch_id")

EDITABLE_FIELDS = (
    "trade_date",
    "account_name",
    "flow_type",
    "category_name",
    "category2_name",
    "amount",
    "currency",
    "rate",
    "content",
    "memo",
    "segment",
)


@dataclass(frozen=True)
class PatchRules:
    """Patch parsing rules. ``''`` is always a valid content or memo, and null always leaves a field unchanged."""

    flows: tuple[str, ...] = ("IN", "OUT")
    ignored: tuple[str, ...] = ("category_name",)
    cleared_by_empty: tuple[str, ...] = ()
    trims_account: bool = False


CURRENT_RULES = PatchRules()
CLEARING_RULES = PatchRules(
    flows=FLOWS,
    ignored=(),
    cleared_by_empty=("category_name", "category2_name", "amount", "rate"),
    trims_account=True,
)


def _make_edit(condition: Column, value: Column) -> Column:
    return F.when(condition, F.struct(value.alias("value")))


def _apply_edit(edit_col: str, current_value: Column) -> Column:
    """Return the value set by ``edit_col``, or ``current_value`` if there is no edit."""
    return F.when(F.isnull(edit_col), current_value).otherwise(
        F.col(f"{edit_col}.value")
    )


def parse_edits(patches: DataFrame, rules: PatchRules = CURRENT_RULES) -> DataFrame:
    """Add a ``set_<field>`` edit column per editable field, the edit count ``fields_set``, and ``is_valid``."""
    raw_values = {name: F.col(name) for name in EDITABLE_FIELDS}
    raw_values["account_name"] = (
        strip("account") if rules.trims_account else F.col("account")
    )
    parsed_values = {
        "trade_date": iso_date("trade_date"),
        "amount": parse_plain_number("amount"),
        "rate": parse_plain_number("rate"),
        "segment": F.when(raw_values["segment"].isin(*SEGMENTS), raw_values["segment"]),
    }

    def parse_field(name: str) -> Column:
        text = raw_values[name]
        if name in rules.ignored:
            return _make_edit(F.lit(False), text)
        if name in ("content", "memo"):
            return _make_edit(F.isnotnull(text), text)
        if name == "flow_type":
            return _make_edit(text.isin(*rules.flows), text)
        is_set = F.isnotnull(text) if name in rules.cleared_by_empty else text != ""
        return _make_edit(
            is_set,
            parsed_values[name] if name in parsed_values else empty_to_null(text),
        )

    invalid_fields = (
        F.when((raw_values[name] != "") & F.isnull(value), name)
        for name, value in parsed_values.items()
    )
    edits = {f"set_{name}": parse_field(name) for name in EDITABLE_FIELDS}
    return patches.withColumns(
        {**edits, "is_valid": F.isnull(F.coalesce(*invalid_fields))}
    ).withColumn(
        "fields_set", F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in edits))
    )


def validate_patches(
    patches: DataFrame, ledger: DataFrame, rules: PatchRules = CURRENT_RULES
) -> DataFrame:
    """Deduplicate patches, parse their edits and assign a ``status``: empty, invalid, not_found or applied.

    ``booked`` holds the entry's ``month_start``, amount and rate before any of the patches.
    """
    entries = ledger.select("id", trade_month(), "amount", "rate")
    referenced_entries = entries.join(
        patches.select(F.col("entry_id").alias("id")).distinct(), "id", "left_semi"
    )
    return validate_patches_against_entries(
        patches, materialize(referenced_entries), rules
    )


def validate_patches_against_entries(
    patches: DataFrame, entries: DataFrame, rules: PatchRules = CURRENT_RULES
) -> DataFrame:
    """Like ``validate_patches``, given the materialized target entries. ``booked`` holds their non-id columns."""
    targets = entries.select(
        F.col("id").alias("entry_id"),
        F.struct(*entries.drop("id").columns).alias("booked"),
    )
    status = (
        F.when(F.col("fields_set") == 0, "empty")
        .when(~F.col("is_valid"), "invalid")
        .when(F.isnull("booked"), "not_found")
        .otherwise("applied")
    )
    joined = lookup_join(patches.distinct(), targets, ["entry_id"])
    return parse_edits(joined, rules).withColumn("status", status).drop("is_valid")


def applied(validated_patches: DataFrame) -> DataFrame:
    """Return the validated patches with status ``applied``."""
    return validated_patches.filter(F.col("status") == "applied")


def refused(validated_patches: DataFrame) -> DataFrame:
    """Return the patches rejected by validation."""
    return validated_patches.filter(F.col("status") != "applied")


def _last_edit(name: str, condition: Column) -> Column:
    """Aggregate to an entry's latest edit of one field, or null if that edit's patch fails ``condition``."""
    return F.max_by(
        F.when(condition, F.col(name)),
        F.when(F.isnotnull(name), F.struct(*PATCH_ORDER)),
    ).alias(name)


def _sets_amount_or_rate() -> Column:
    return F.isnotnull("set_amount") | F.isnotnull("set_rate")


def _aggregate_edits(history: DataFrame, fields: Sequence[str]) -> DataFrame:
    return history.groupBy(F.col("entry_id").alias("id")).agg(
        F.max("booked.month_start").alias("ledger_month"),
        F.count("booked").alias("patches"),
        *(_last_edit(f"set_{name}", F.isnotnull("booked")) for name in fields),
    )


def merge_edits(
    edits: DataFrame, already_applied: DataFrame | None = None
) -> DataFrame:
    """Return each entry ``id`` with its pre-edit ``ledger_month``, ``patches`` count and latest edit per field.

    ``already_applied`` holds edits already reflected in the ledger, so that a late-arriving patch does not
    overwrite a newer one.
    """
    history = (
        edits
        if already_applied is None
        else edits.unionByName(already_applied, allowMissingColumns=True)
    )
    return _aggregate_edits(history, EDITABLE_FIELDS)


def merge_clearing_edits(edits: DataFrame) -> DataFrame:
    """Merge edits parsed with ``CLEARING_RULES``. Like ``merge_edits``, but the yen value is a separate edit.

    If a patch clears or omits the amount or rate, its pre-patch value is used. If that is null, the yen value
    is left unchanged, so the result depends on patch order and not just on the final amount and rate.
    """
    previous_edits = {
        f"earlier_{name}": latest(f"set_{name}", include_own=False)
        for name in ("amount", "rate")
    }
    amount, rate = (
        F.coalesce(
            f"set_{name}.value", _apply_edit(f"earlier_{name}", F.col(f"booked.{name}"))
        )
        for name in ("amount", "rate")
    )
    jpy_edit = _make_edit(
        _sets_amount_or_rate() & F.isnotnull(amount) & F.isnotnull(rate),
        to_jpy(amount, rate),
    )
    history = with_running_aggregates(
        edits, ["entry_id"], PATCH_ORDER, previous_edits
    ).withColumn("set_jpy_amount", jpy_edit)
    return _aggregate_edits(history, (*EDITABLE_FIELDS, "jpy_amount"))


def apply_merged_edits(joined: DataFrame) -> DataFrame:
    """Apply merged edits to the entries they have been joined to.

    Editing the amount or rate recomputes the yen value. Changing the date or currency does not trigger a rate lookup.
    """
    if "set_jpy_amount" in joined.columns:
        jpy_amount = _apply_edit("set_jpy_amount", F.col("jpy_amount"))
    else:
        jpy_amount = F.when(_sets_amount_or_rate(), to_jpy("amount", "rate")).otherwise(
            F.col("jpy_amount")
        )
    edited = joined.withColumns(
        {name: _apply_edit(f"set_{name}", F.col(name)) for name in EDITABLE_FIELDS}
    )
    return edited.withColumn("jpy_amount", jpy_amount)


def get_last_patch_per_column(edits: DataFrame) -> DataFrame:
    """Return the latest ``patch_id`` per entry and column. Amount and rate edits also count for ``jpy_amount``."""
    is_set = {name: F.isnotnull(f"set_{name}") for name in EDITABLE_FIELDS} | {
        "jpy_amount": _sets_amount_or_rate()
    }
    edited_cols = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in is_set.items()))
    )
    changes = edits.select(
        "entry_id", *PATCH_ORDER, F.explode(edited_cols).alias("column_name")
    )
    return changes.groupBy("entry_id", "column_name").agg(
        F.max(F.struct(*PATCH_ORDER))["patch_id"].alias("patch_id")
    )


def with_patch_counts(ledger: DataFrame, applied_patches: DataFrame) -> DataFrame:
    """Add ``patches``, the number of applied patches per entry."""
    counts = applied_patches.groupBy(F.col("entry_id").alias("id")).agg(
        F.count("*").alias("patches")
    )
    return ledger.join(counts, "id", "left").fillna({"patches": 0})


def build_version_history(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each edited entry, with validity intervals. Version 0 is the original entry."""
    fields = [name for name in EDITABLE_FIELDS if name not in CURRENT_RULES.ignored]
    new_values = (F.col(f"set_{name}.value").alias(name) for name in fields)
    is_repriced = F.when(_sets_amount_or_rate(), True).alias("is_repriced")
    changes = materialize(
        edits.select(
            F.col("entry_id").alias("id"), *PATCH_ORDER, *new_values, is_repriced
        )
    )
    edited_ids = broadcast_if_small(changes.select("id").distinct())
    # The original entry has a null timestamp, so it sorts before its patches.
    originals = materialize(
        ledger.join(edited_ids, "id", "left_semi").select("id", *fields, "jpy_amount")
    )
    forward_fills = {
        f"current_{name}": latest(name)
        for name in (*fields, "jpy_amount", "is_repriced")
    }
    versions = with_running_aggregates(
        originals.unionByName(changes, allowMissingColumns=True),
        ["id"],
        PATCH_ORDER,
        {**forward_fills, "number": position(), "valid_to": following("received_at")},
    )
    repriced_jpy = F.when(
        F.col("current_is_repriced"), to_jpy("current_amount", "current_rate")
    )
    return versions.select(
        "id",
        (F.col("number") - 1).cast("int").alias("version_no"),
        "patch_id",
        F.col("received_at").alias("valid_from"),
        "valid_to",
        *(F.col(f"current_{name}").alias(name) for name in fields),
        repriced_jpy.otherwise(F.col("current_jpy_amount")).alias("jpy_amount"),
    )


def backfill_category(
    ledger: DataFrame, month: date, flow: str, category_id: int
) -> DataFrame:
    """Backfill null ``category_id`` values for one month and flow type, flagging the updated rows as ``filled``."""
    needs_backfill = (
        in_months("trade_date", [month]) & has_flow(flow) & F.isnull("category_id")
    )
    new_category_id = F.when(needs_backfill, category_id).otherwise(
        F.col("category_id")
    )
    return ledger.withColumns(
        {"category_id": new_category_id, "filled": needs_backfill}
    )
