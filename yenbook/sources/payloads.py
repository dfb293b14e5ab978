"""Flatten raw quote provider responses into daily quotes and price ticks.

Each ``kind`` has its own body format::

    timeseries  {"rates": {"2025-07-03": {"USD": 0.0069}}}   units per base, by day and currency
    convert     {"result": 0.0069}                           units of symbol per base on the requested day
    snapshot    {"rates": {"JPY": 170.1, "USD": 1.17}}       units per base on the requested day
    chart       {"prices": [[1751500800000, 108000.5]]}      epoch milliseconds and USD price, for one coin

Bodies are parsed as variants rather than with a fixed schema, so a string or malformed value is
skipped without invalidating the rest of the payload.
"""

from collections.abc import Callable
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.frames import spread, with_columns_no_inline
from yenbook.functions.dates import iso_date
from yenbook.functions.text import map_values
from yenbook.functions.variants import parse_array_with_duplicate_keys
from yenbook.vocabulary import COIN_SYMBOLS

QUOTE_KINDS = ("timeseries", "convert", "snapshot")
TICK_KIND = "chart"

# Sort key for payloads: a later payload supersedes an earlier one.
FETCH_ORDER = ("fetched_at", "payload_id")

# Randomly generated per application so that a response body cannot spoof it.
_END_SENTINEL = uuid4().hex
# Any valid body up to this size fits in a variant. Above it, Spark cannot tell oversized JSON from malformed JSON.
_SURELY_READABLE_BYTES = 32 * 2**20
_MILLIS_UNTIL_YEAR_10000 = 253_402_300_800_000
# Maximum object nesting depth to read: the body, its rates, and a single day's rates.
_OBJECT_LEVELS = 3


@cache
def _wrapped_body() -> Column:
    """Parse ``body`` and the end sentinel as a variant array. For duplicate keys, the last value wins.

    Spark ignores trailing content after the first JSON value; wrapping the body in an array makes it a parse error.
    The slower parser that allows duplicate keys is only a fallback for bodies that look like a complete object.
    """
    wrapped_json = F.concat(F.lit("["), "body", F.lit(f',"{_END_SENTINEL}"]'))
    looks_like_object = F.col("body").rlike(r"(?s)\A\s*+\{.*\}\s*+\z")
    return F.coalesce(
        F.try_parse_json(wrapped_json),
        F.when(
            looks_like_object,
            parse_array_with_duplicate_keys(wrapped_json, _OBJECT_LEVELS),
        ),
    )


def _with_parsed_body(payloads: DataFrame) -> DataFrame:
    """Add the parsed body used by ``_get_json_field`` and a ``fault`` error code, which is null for valid payloads."""
    has_sentinel = F.try_variant_get("wrapped", "$[1]", "string").eqNullSafe(
        _END_SENTINEL
    )
    parse_error = F.when(
        F.octet_length("body") > _SURELY_READABLE_BYTES, "too_large"
    ).otherwise("bad_json")
    error_code = (
        F.when(~F.col("http_status").eqNullSafe(200), "http_error")
        .when(~(has_sentinel & F.col("body").rlike(r"\A\s*\{")), parse_error)
        .when(
            F.to_json(F.try_variant_get("wrapped", "$[0].success", "variant"))
            == "false",
            "refused",
        )
    )
    return (
        spread(payloads)
        .withColumn("wrapped", _wrapped_body())
        .withColumn("fault", error_code)
    )


def _get_json_field(name: str, data_type: str) -> Column:
    """Extract a field from a valid payload's body. Any part that does not match ``data_type`` is null."""
    return F.when(
        F.isnull("fault"), F.try_variant_get("wrapped", f"$[0].{name}", data_type)
    )


def _number(value: Column) -> Column:
    """Return a finite JSON number as a double, else null. Strings and infinities serialize quoted, so the cast fails."""
    return F.to_json(value).try_cast("double")


def _values_by_day() -> Column:
    """Normalize any kind of fiat payload to a nested map of day -> currency -> value."""
    kind = F.col("kind")
    day = F.col("request_date").cast("string")
    convert_result = F.create_map("symbol", _get_json_field("result", "variant"))
    return (
        F.when(
            kind == "timeseries",
            _get_json_field("rates", "map<string,map<string,variant>>"),
        )
        .when(
            kind == "snapshot",
            F.create_map(day, _get_json_field("rates", "map<string,variant>")),
        )
        .when(
            (kind == "convert") & F.isnotnull("symbol"),
            F.create_map(day, convert_result),
        )
    )


def _chart_elements() -> Column:
    return F.when(
        F.col("kind") == TICK_KIND, _get_json_field("prices", "array<array<variant>>")
    )


def _millis_to_timestamp(millis: Column) -> Column:
    is_valid_epoch = (
        (millis >= 0) & (millis < _MILLIS_UNTIL_YEAR_10000) & (millis == F.rint(millis))
    )
    return F.when(is_valid_epoch, F.timestamp_millis(millis.cast("bigint")))


def _parse_quote_values(values: Column) -> Column:
    return F.transform_values(values, lambda _, value: _number(value))


def _to_number_pair(element: Column) -> Column:
    """Convert a chart element to a ``(millis, usd_price)`` struct. Non-numeric values become null."""
    return F.struct(
        _number(F.get(element, 0)).alias("millis"),
        _number(F.get(element, 1)).alias("usd_price"),
    )


def fiat_quotes(payloads: DataFrame) -> DataFrame:
    """Return one row per payload row, day and currency. ``quote`` is units of ``currency`` per unit of ``base``."""
    return _flatten_quotes(
        _with_parsed_body(payloads.filter(F.col("kind").isin(*QUOTE_KINDS))),
        _values_by_day(),
        _parse_quote_values,
    )


def _flatten_quotes(
    payloads: DataFrame, values_by_day: Column, parse_quotes: Callable[[Column], Column]
) -> DataFrame:
    request_columns = (*FETCH_ORDER, "kind", "base")
    return (
        payloads.select(
            *request_columns, F.explode(values_by_day).alias("day", "values")
        )
        .withColumn("quote_date", iso_date("day"))
        .select(
            *request_columns,
            "quote_date",
            F.explode(parse_quotes(F.col("values"))).alias("currency", "quote"),
        )
        .dropna(subset=["quote_date", "quote"])
    )


def snapshot_quotes(payloads: DataFrame) -> DataFrame:
    """Return each snapshot with its ``quotes`` as a single map (null if invalid), for computing cross rates."""
    raw_rates = _get_json_field("rates", "map<string,variant>")
    snapshots_df = with_columns_no_inline(
        _with_parsed_body(payloads.filter(F.col("kind") == "snapshot")),
        quotes=_parse_quote_values(raw_rates),
    )
    return snapshots_df.select(*FETCH_ORDER, "base", "request_date", "quotes")


def coin_ticks(payloads: DataFrame) -> DataFrame:
    """Return one row per payload row and valid chart tick. ``symbol`` is null for unmapped coins."""
    return _flatten_ticks(
        _with_parsed_body(payloads.filter(F.col("kind") == TICK_KIND)),
        F.transform(_chart_elements(), _to_number_pair),
    )


def _flatten_ticks(payloads: DataFrame, pairs: Column) -> DataFrame:
    return (
        payloads.select(
            *FETCH_ORDER,
            F.col("symbol").alias("coin_id"),
            F.posexplode(pairs).alias("index", "tick"),
        )
        .select(
            *FETCH_ORDER,
            (F.col("index") + 1).alias("element_no"),
            "coin_id",
            map_values("coin_id", COIN_SYMBOLS).alias("symbol"),
            _millis_to_timestamp(F.col("tick.millis")).alias("ts"),
            "tick.usd_price",
        )
        .dropna(subset=["ts", "usd_price"])
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload row once, for jobs that materialize the result and derive several outputs from it.

    Invalid payloads get a ``reject_reason`` and keep their body. Valid payloads have their parsed values instead,
    ready to be flattened by ``parsed_quotes`` and ``parsed_ticks``.
    """
    return _with_parsed_body(payloads).select(
        *payloads.drop("body").columns,
        F.when(F.isnotnull("fault"), F.col("body")).alias("body"),
        F.col("fault").alias("reject_reason"),
        F.transform_values(
            _values_by_day(), lambda _, values: _parse_quote_values(values)
        ).alias("quotes_by_day"),
        F.transform(_chart_elements(), _to_number_pair).alias("pairs"),
    )


def parsed_quotes(parsed_df: DataFrame) -> DataFrame:
    """Flatten the output of ``parse_payloads`` into the same rows as ``fiat_quotes``."""
    return _flatten_quotes(parsed_df, F.col("quotes_by_day"), lambda quotes: quotes)


def parsed_ticks(parsed_df: DataFrame) -> DataFrame:
    """Flatten the output of ``parse_payloads`` into the same rows as ``coin_ticks``."""
    return _flatten_ticks(parsed_df, F.col("pairs"))


def unusable_payloads(payloads: DataFrame) -> DataFrame:
    """Return the distinct invalid payloads with their ``reject_reason``."""
    validated_df = with_columns_no_inline(
        _with_parsed_body(payloads), reject_reason=F.col("fault")
    )
    return (
        validated_df.filter(F.isnotnull("reject_reason"))
        .select(*payloads.columns, "reject_reason")
        .distinct()
    )


def payload_outcomes(payloads: DataFrame) -> DataFrame:
    """Return the request metadata and ``outcome`` for each payload row.

    The outcome is the first match among ``http_error``, ``bad_json``, ``refused``, ``no_samples`` and ``ok``.
    A body over 32 MiB that fails to parse is reported as ``too_large`` rather than ``bad_json``.
    """

    def has_positive_quote(day_entry: Column) -> Column:
        return F.isnotnull(iso_date(day_entry["key"])) & F.exists(
            F.map_values(day_entry["value"]), lambda v: _number(v) > 0
        )

    def is_valid_tick(element: Column) -> Column:
        tick = _to_number_pair(element)
        return F.isnotnull(_millis_to_timestamp(tick["millis"])) & F.isnotnull(
            tick["usd_price"]
        )

    has_samples = F.exists(
        F.map_entries(_values_by_day()), has_positive_quote
    ) | F.exists(_chart_elements(), is_valid_tick)
    outcome = F.coalesce("fault", F.when(has_samples, "ok").otherwise("no_samples"))
    return _with_parsed_body(payloads).select(
        *payloads.drop("body").columns, outcome.alias("outcome")
    )
