"""Parsing, formatting and arithmetic for monetary values. Values that overflow their type become null."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from yenbook.functions.text import ColumnOrName, to_column, match_or_empty, map_values
from yenbook.schemas import AMOUNT_TYPE, RATE_TYPE, YEN_TOTAL_TYPE, YEN_VALUE_TYPE

_NOT_NUMERIC = r"[^0-9.\-]"
# Only ideographs, tags and private-use characters lie beyond Unicode's first two planes.
_CODE_POINT_LIMIT = 0x20000


@cache
def _build_nfkc_numeric_map() -> dict[str, str]:
    """Map non-ASCII characters to the digits, decimal points and minus signs in their NFKC form, if any."""
    normal_forms = {
        char: unicodedata.normalize("NFKC", char)
        for char in map(chr, range(0x80, _CODE_POINT_LIMIT))
        if unicodedata.decomposition(char)
    }
    return {
        char: numeric
        for char, form in normal_forms.items()
        if (numeric := re.sub(_NOT_NUMERIC, "", form))
    }


def _normalize_numerals(text: Column) -> Column:
    """Apply NFKC normalization to numeric characters without a Python UDF.

    Most input needs only one-to-one translation (``１``). The rare characters that expand
    to several (``⑫``, ``½``) fall back to a slower per-character lookup.
    """
    single_char_map = {
        char: form for char, form in _build_nfkc_numeric_map().items() if len(form) == 1
    }
    multi_char_map = {
        char: form for char, form in _build_nfkc_numeric_map().items() if len(form) > 1
    }
    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    mapped = F.array_join(
        F.transform(
            chars, lambda char: F.coalesce(map_values(char, multi_char_map), char)
        ),
        "",
    )
    expanded = F.when(
        F.translate(text, "".join(multi_char_map), "") == text, text
    ).otherwise(mapped)
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text).otherwise(
        F.translate(
            expanded, "".join(single_char_map), "".join(single_char_map.values())
        )
    )


def lenient_number(text: ColumnOrName, data_type: str = AMOUNT_TYPE) -> Column:
    """Parse a bank-formatted number: ``¥1,200`` and ``１２００円`` both become 1200.

    Only digits, decimal points and minus signs are kept, so ``▲500`` parses as +500 and ``1e3`` as 13.
    """
    cleaned = F.regexp_replace(_normalize_numerals(to_column(text)), _NOT_NUMERIC, "")
    return match_or_empty(cleaned, r"-?\d++(?:\.\d++)?").try_cast(data_type)


def strict_number(text: ColumnOrName) -> Column:
    """Parse a manually entered number, allowing a sign and exponent but no separators or symbols."""
    matched = match_or_empty(text, r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?")
    # Check the magnitude as a double first to avoid expanding an extreme exponent into digits.
    magnitude = F.abs(matched.try_cast("double"))
    return F.when(magnitude < 1e-9, F.lit(0).cast(AMOUNT_TYPE)).when(
        magnitude < 1e13, matched.try_cast(AMOUNT_TYPE)
    )


def parse_plain_number(text: ColumnOrName) -> Column:
    """Parse a number consisting of an optional sign, digits and an optional fractional part."""
    return match_or_empty(text, r"[+-]?\d++(?:\.\d++)?").try_cast(AMOUNT_TYPE)


def number_text(number: ColumnOrName) -> Column:
    """Format a number in plain notation without trailing fractional zeros: ``100``, ``0.5``."""
    # Outside ANSI mode, cast can produce scientific notation such as 1E-8; try_cast never does.
    formatted = to_column(number).cast("decimal(38,8)").try_cast("string")
    return F.regexp_replace(formatted, r"\.?0++$", "")


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two scale-8 decimals, keeping all 16 places. Return null if both are a billion or more.

    Spark rounds the product of two ``decimal(20,8)`` values to 13 places, and double rounding can
    change the last digit. Narrowing either factor to nine integer digits keeps the product exact.
    """
    left = to_column(left).cast(AMOUNT_TYPE)
    right = to_column(right).cast(AMOUNT_TYPE)
    return F.coalesce(
        left * right.try_cast("decimal(17,8)"), left.try_cast("decimal(17,8)") * right
    )


def to_jpy(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Convert an amount to yen at the given rate, rounding half away from zero to four decimal places."""
    return exact_product(amount, rate).try_cast(YEN_VALUE_TYPE)


def to_whole_jpy(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Convert an amount to whole yen at the given rate, rounding half toward positive infinity."""
    return F.floor(
        F.floor(exact_product(amount, rate), 1) + F.lit("0.5").cast("decimal(1,1)")
    )


def yen_sum(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum yen values across rows, optionally filtered by ``where``. Return 0 if there are none."""
    filtered_value = value if where is None else F.when(where, to_column(value))
    return F.coalesce(F.sum(filtered_value), F.lit(0)).cast(YEN_TOTAL_TYPE)


def mean_rate(sample: ColumnOrName) -> Column:
    """Average a column of doubles into a rate with eight decimal places.

    Samples are summed as decimals unless one overflows, so row order cannot affect
    the last stored digit.
    """
    decimal_sample = to_column(sample).try_cast("decimal(28,16)")
    no_overflow = F.count(decimal_sample) == F.count(sample)
    return F.when(no_overflow, F.avg(decimal_sample).try_cast(RATE_TYPE)).otherwise(
        F.avg(sample).try_cast(RATE_TYPE)
    )
