"""Column expressions that classify ledger entries for reports and sign their amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from yenbook.functions.text import ColumnOrName, to_column, empty_to_null, null_to_empty
from yenbook.vocabulary import (
    ANY_CURRENCY,
    ANY_SEGMENT,
    CATEGORY_SEPARATOR,
    DELETED,
    MONTH_END_BALANCE,
    TRANSFER_CATEGORY,
    VIEW_SEGMENTS,
)


def has_flow(*flow_types: str) -> Column:
    """Check whether the entry's flow type exactly matches one of the given values."""
    return F.col("flow_type").isin(*flow_types)


def is_transfer() -> Column:
    """Check whether the entry is a transfer between the owner's accounts. Never null."""
    return null_to_empty("category2_name").startswith(TRANSFER_CATEGORY)


def is_deleted() -> Column:
    """Check whether the memo marks the entry as soft-deleted. Never null."""
    return null_to_empty("memo").contains(DELETED)


def is_stated_balance() -> Column:
    """Check whether the entry records a month-end balance rather than a transaction."""
    return has_flow("CF_IN") & F.col("category2_name").eqNullSafe(MONTH_END_BALANCE)


def is_movement() -> Column:
    """Check whether the entry changes its account's balance. Includes transfers."""
    is_cash_flow = has_flow("IN", "CF_IN", "OUT", "CF_OUT") & F.isnotnull("amount")
    return is_cash_flow & ~is_deleted() & ~is_stated_balance()


def on_dashboard(
    keep_null_memo: bool = False, include_unassigned: bool = False
) -> Column:
    """Check whether the entry is included in the dashboard.

    Transfers and deleted entries are always excluded. Entries with a null memo or segment are
    excluded unless ``keep_null_memo`` or ``include_unassigned`` is set, respectively.
    """
    condition = ~is_transfer() & ~is_deleted()
    if not keep_null_memo:
        condition &= F.isnotnull("memo")
    if not include_unassigned:
        condition &= F.isnotnull("segment")
    return condition


def resolve_view(view: str) -> str:
    """Return the trimmed view name, falling back to ``total`` if it is unknown."""
    return view.strip() if view.strip() in VIEW_SEGMENTS else "total"


def in_view(view: str) -> Column:
    """Check whether the entry's segment belongs to the view. Views include their investment segment."""
    return F.col("segment").isin(*VIEW_SEGMENTS[resolve_view(view)])


def covering_views() -> Column:
    """Return an array of the names of all views that include the entry's segment."""
    return F.array_compact(
        F.array(*(F.when(in_view(view), view) for view in VIEW_SEGMENTS))
    )


def matches_segment(segment_filter: Column | str) -> Column:
    """Check whether the entry passes a segment filter. Unlike a view, a filter requires an exact match."""
    return F.lit(segment_filter == ANY_SEGMENT) | (F.col("segment") == segment_filter)


def matches_currency(currency_filter: Column | str) -> Column:
    """Check whether the entry passes a currency filter, using an exact string match."""
    return F.lit(currency_filter == ANY_CURRENCY) | (
        F.col("currency") == currency_filter
    )


def net_flow_value(value: ColumnOrName = "jpy_amount") -> Column:
    """Return the value's contribution to net flow: unchanged for IN, negated for OUT, otherwise null."""
    return F.when(has_flow("IN"), to_column(value)).when(
        has_flow("OUT"), F.negative(value)
    )


def signed_value(value: ColumnOrName) -> Column:
    """Return a movement's signed value: unchanged for inflows, negated otherwise."""
    return F.when(has_flow("IN", "CF_IN"), to_column(value)).otherwise(
        F.negative(value)
    )


def category_path() -> Column:
    """Concatenate both category levels, or return ``''`` if the first level is null."""
    path = F.concat_ws(
        CATEGORY_SEPARATOR, "category_name", empty_to_null("category2_name")
    )
    return F.when(F.isnull("category_name"), "").otherwise(path)
