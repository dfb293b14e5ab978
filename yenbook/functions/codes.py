"""Normalization of currency, flow type and segment codes.

Each ingestion path normalizes codes differently. The hashes of existing ledger entries depend on the
result, so the three currency rules are deliberately kept separate.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from yenbook.functions.text import (
    ColumnOrName,
    empty_to_null,
    map_values,
    null_to_empty,
    strip,
)
from yenbook.vocabulary import (
    CURRENCY_ALIASES,
    FLOW_ALIASES,
    FLOWS,
    SEGMENT_LABELS,
    SEGMENTS,
    YEN,
)


def _resolve_alias(code: Column) -> Column:
    return F.coalesce(map_values(code, CURRENCY_ALIASES), empty_to_null(code))


def catalog_currency(text: ColumnOrName) -> Column:
    """Normalize a code for the currency catalog: trim, uppercase and resolve aliases. Return null if blank."""
    return _resolve_alias(F.upper(strip(text)))


def typed_currency(text: ColumnOrName) -> Column:
    """Normalize a manually entered currency code. Only A-Z are kept, so ``NT$`` becomes ``NT`` and ``円`` null."""
    return _resolve_alias(F.regexp_replace(F.upper(text), "[^A-Z]", ""))


def clean_statement_code(text: ColumnOrName) -> Column:
    """Remove spaces from a statement code and uppercase it, without resolving aliases."""
    return F.upper(F.translate(null_to_empty(text), " \N{IDEOGRAPHIC SPACE}", ""))


def statement_currency(text: ColumnOrName) -> Column:
    """Normalize a statement currency code and resolve aliases. Blank values and ``円`` map to JPY."""
    cleaned_code = clean_statement_code(text)
    return F.coalesce(
        map_values(cleaned_code, {"": YEN, "円": YEN, **CURRENCY_ALIASES}), cleaned_code
    )


def typed_flow(text: ColumnOrName) -> Column:
    """Map a case-insensitive name or legacy alias to one of the four flow types, or null if unrecognized."""
    return map_values(
        F.upper(strip(text)), {flow: flow for flow in FLOWS} | FLOW_ALIASES
    )


def typed_segment(text: ColumnOrName) -> Column:
    """Map an English or Japanese label to a segment, or null if unrecognized."""
    return map_values(
        strip(text), {segment: segment for segment in SEGMENTS} | SEGMENT_LABELS
    )


def statement_segment(text: ColumnOrName) -> Column:
    """Map a Japanese label to a segment, or null if there is no exact match."""
    return map_values(text, SEGMENT_LABELS)


def parse_symbols(symbols_csv: str) -> list[str]:
    """Split comma-separated codes, then trim, uppercase and deduplicate them, preserving order."""
    return list(
        dict.fromkeys(
            code.strip().upper() for code in symbols_csv.split(",") if code.strip()
        )
    )
