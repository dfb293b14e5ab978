"""Helpers for dates, months and UTC timestamps. A month is always represented by its first day."""

import re
from collections.abc import Collection
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from yenbook.functions.text import ColumnOrName, to_column, match_or_empty


def parse_month(text: str) -> date:
    """Parse a ``YYYY-MM`` month. Raise ``ValueError`` if it is invalid."""
    match = re.fullmatch(r"(?!0000)([0-9]{4})-(0[1-9]|1[0-2])", text.strip())
    if not match:
        raise ValueError(f"a month is written YYYY-MM, not {text!r}")
    return date(int(match[1]), int(match[2]), 1)


def parse_year(year: int | str) -> list[date]:
    """Parse a ``YYYY`` year into its twelve months. Raise ``ValueError`` if it is invalid."""
    if not re.fullmatch(r"(?!0000)[0-9]{4}", str(year).strip()):
        raise ValueError(f"a year is written YYYY, not {year!r}")
    return [date(int(year), month_num, 1) for month_num in range(1, 13)]


def month_before(month: date) -> date:
    """Return the previous calendar month."""
    return (
        date(month.year - 1, 12, 1)
        if month.month == 1
        else date(month.year, month.month - 1, 1)
    )


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def open_months(run_time: datetime, month: str | None = None) -> list[date]:
    """Return the months a rate sync may update: ``month`` if valid, otherwise the previous and current months."""
    try:
        return [parse_month(month or "")]
    except ValueError:
        current_month = as_utc(run_time).date().replace(day=1)
        return [month_before(current_month), current_month]


def iso_date(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM-DD`` date, returning null if it is invalid."""
    return match_or_empty(text, r"(?!0000)\d{4}-\d{2}-\d{2}").try_cast("date")


def has_statement_date_shape(text: ColumnOrName) -> Column:
    """Check for a year, month and day separated by ``-`` or ``/``, without validating the date itself."""
    return F.coalesce(
        to_column(text).rlike(r"\A\d{4}[-/]\d{1,2}[-/]\d{1,2}\z"), F.lit(False)
    )


def statement_date(text: ColumnOrName) -> Column:
    """Parse a statement date such as ``2025/7/3``, returning null if it is invalid."""
    return match_or_empty(
        F.translate(text, "/", "-"), r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"
    ).try_cast("date")


def month_of(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def trade_month() -> Column:
    """Return the month of ``trade_date``, aliased as ``month_start``."""
    return month_of("trade_date").alias("month_start")


def format_month(month: ColumnOrName) -> Column:
    """Format a month as ``YYYY-MM``."""
    return F.date_format(month, "yyyy-MM")


def in_months(day: str, months: Collection[date] | None) -> Column:
    """Check whether the date column ``day`` falls in one of ``months``; ``None`` matches all rows.

    The predicate uses date ranges so that Parquet row groups can be skipped, even when it is negated.
    """
    if not months:
        return F.lit(months is None)
    starts = sorted(
        month
        for month in set(months)
        if month == date.min or month_before(month) not in months
    )
    previous_months = {month_before(month) for month in months if month != date.min}
    ends = sorted(set(months) - previous_months)
    predicates = (
        f"{day} BETWEEN DATE '{start}' AND last_day(DATE '{end}')"
        for start, end in zip(starts, ends)
    )
    return F.expr(" OR ".join(predicates))


def date_literal(day: date) -> Column:
    """Return a date literal. Casting from a string avoids time zone and legacy calendar conversions."""
    return F.lit(day.isoformat()).cast("date")


def format_utc_minute(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM`` in UTC, regardless of the session time zone."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    return F.substring_index(utc_ntz.cast("string"), ":", 2)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def months_late(day: ColumnOrName, received_at: ColumnOrName) -> Column:
    """Count calendar months from ``day`` to ``received_at`` in UTC. At 0 or 1, the month of ``day`` is still open."""
    return F.months_between(month_of(utc_day(received_at)), month_of(day)).cast("int")
