"""Transform staged statement rows into ledger entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yenbook.frames import spread
from yenbook.functions.codes import (
    statement_currency,
    statement_segment,
    clean_statement_code,
)
from yenbook.functions.dates import has_statement_date_shape, statement_date
from yenbook.functions.fingerprints import statement_hash
from yenbook.functions.numbers import to_jpy
from yenbook.functions.text import empty_to_null, null_to_empty
from yenbook.operators.joins import last_per_key, prefilter_by_batch_keys, lookup_join
from yenbook.operators.running import with_sequential_ids
from yenbook.operators.valuation import with_month_rate
from yenbook.schemas import LEDGER_SCHEMA, STAGED_ROWS_SCHEMA, YEN_VALUE_TYPE
from yenbook.vocabulary import COINS, CURRENCY_ALIASES, DOLLAR, STABLECOINS

AUDIT_COUNT_COLUMNS = (
    "staged",
    "bad_date",
    "already_loaded",
    "repeats",
    "to_update",
    "to_insert",
)
# Ledger columns that are overwritten when a statement row matches an entry by hash.
UPDATE_COLUMNS = tuple(
    name for name in LEDGER_SCHEMA if name not in ("id", "category_id", "source_hash")
)


def conform_staging(generation: DataFrame) -> DataFrame:
    """Conform staging rows from any older schema to the current one, based only on their columns.

    ``category2_name`` is the legacy name of ``category_name``. Any other missing columns are filled with null.
    """
    if "category_name" not in generation.columns:
        generation = generation.withColumnRenamed("category2_name", "category_name")
    existing_columns = set(generation.columns)
    return generation.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in STAGED_ROWS_SCHEMA.items()
        )
    )


def date_reject_reason() -> Column:
    """Return a staged row's reject reason, ``date_shape`` or ``date_value``, or null if its date is valid."""
    return F.when(~has_statement_date_shape("trade_date"), "date_shape").when(
        ~has_valid_date(), "date_value"
    )


def has_valid_date() -> Column:
    """Return whether a staged row has a valid trade date."""
    return F.isnotnull(statement_date("trade_date"))


def get_invalid_date_rows(staged: DataFrame) -> DataFrame:
    """Return the staged rows with invalid dates, unchanged except for an added ``reject_reason``."""
    return staged.filter(~has_valid_date()).withColumn(
        "reject_reason", date_reject_reason()
    )


def normalize_statements(staged: DataFrame) -> DataFrame:
    """Normalize staged text columns into ledger fields and add a ``reject_reason`` for invalid dates.

    Flow types and signs are not validated, and missing values get defaults.
    """
    return staged.withColumns(
        {
            "reject_reason": date_reject_reason(),
            "trade_date": statement_date("trade_date"),
            "account_name": null_to_empty("account_name"),
            "flow_type": F.upper(null_to_empty("flow_type")),
            "category_name": empty_to_null("category_name"),
            "category2_name": empty_to_null("category2"),
            "amount": F.coalesce("amount", F.lit(0)),
            "currency": statement_currency("currency"),
            "content": null_to_empty("content"),
            "memo": null_to_empty("memo"),
            "segment": statement_segment("segment"),
        }
    ).drop("category2")


def value_statements(staged: DataFrame, rates: DataFrame, fx: DataFrame) -> DataFrame:
    """Normalize valid staged rows and resolve their ``rate``, ``rate_origin`` and ``jpy_amount``.

    A statement row is never rejected for a missing rate; ``rate_origin`` records any fallback. Rate and
    yen value are resolved independently: the monthly table takes precedence for crypto rates, while the
    file's own numbers always take precedence for the value.
    """
    entries = normalize_statements(
        staged.withColumn("spelling", clean_statement_code("currency"))
    )
    coin_codes = [
        *COINS,
        *(alias for alias, code in CURRENCY_ALIASES.items() if code in COINS),
    ]
    manual_rates = fx.filter(F.col("currency").isin(coin_codes)).selectExpr(
        "currency AS spelling", "month_start", "rate_month_avg AS fx_rate"
    )
    with_rates = lookup_join(
        with_month_rate(entries, rates), manual_rates, ["spelling", "month_start"]
    )

    is_coin = F.col("currency").isin(*COINS)
    is_dollar = F.col("currency").isin(DOLLAR, *STABLECOINS)
    rate_origin = (
        F.when(is_coin & F.isnotnull("jpy_rate"), "table")
        .when(F.isnotnull("rate"), "file")
        .when(F.isnotnull("jpy_rate"), "table")
        .when(F.isnotnull("fx_rate"), "fx")
        .when(is_dollar, "missing")
        .otherwise("default")
    )
    rate = F.coalesce(
        F.when(is_coin, F.col("jpy_rate")),
        "rate",
        "jpy_rate",
        "fx_rate",
        F.when(~is_dollar, 1),
    )
    conversion_rate = F.coalesce(
        "rate", "jpy_rate", F.when(is_coin | is_dollar, 0).otherwise(1)
    )
    jpy_amount = F.when(
        F.isnull("jpy_amount"), to_jpy("amount", conversion_rate)
    ).otherwise(F.col("jpy_amount").try_cast(YEN_VALUE_TYPE))
    valued = with_rates.withColumns(
        {"rate": rate, "rate_origin": rate_origin, "jpy_amount": jpy_amount}
    )
    return valued.select(*entries.drop("spelling").columns, "rate_origin")


def with_source_hash(staged: DataFrame) -> DataFrame:
    """Add each staged row's ``source_hash``."""
    return staged.withColumn("source_hash", statement_hash())


def deduplicate_by_hash(hashed: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the last valid row per ``source_hash``, sorted by ``order_by``, or any row if none is valid.

    ``staged`` counts all rows with that hash and ``copies`` counts the valid ones. The result is partitioned
    by hash alone, so joining it to the ledger does not shuffle it again.
    """
    flagged = hashed.withColumn("is_dated", has_valid_date())
    counts = F.count("*").alias("staged"), F.count_if("is_dated").alias("copies")
    return last_per_key(
        flagged, ["source_hash"], ["is_dated", *order_by], *counts
    ).drop("is_dated")


def filter_valid_rows(deduplicated: DataFrame) -> DataFrame:
    """Filter the output of ``deduplicate_by_hash`` to rows with a valid date."""
    return deduplicated.filter(F.col("copies") > 0)


def get_ledger_ids_by_hash(ledger: DataFrame, hashed: DataFrame) -> DataFrame:
    """Build a ``source_hash`` to ``ledger_id`` lookup for the staged rows from any table of entries.

    All months are searched, because an edit can move an entry to another month and keep its hash.
    """
    return prefilter_by_batch_keys(ledger, hashed, "source_hash").selectExpr(
        "source_hash", "id AS ledger_id"
    )


def build_update_struct() -> Column:
    """Build the ``update`` struct from a valued row, holding the new values for the entry with the same hash."""
    return F.struct(
        *(
            F.lit("csv").alias(name) if name == "source" else name
            for name in UPDATE_COLUMNS
        )
    ).alias("update")


def apply_entry_updates(joined: DataFrame) -> DataFrame:
    """Apply each entry's joined ``update`` struct, if any. Null fields also overwrite existing values."""
    values = {
        name: F.when(F.isnull("update"), F.col(name)).otherwise(F.col("update")[name])
        for name in UPDATE_COLUMNS
    }
    return joined.withColumns(values)


def build_new_entries(
    unmatched: DataFrame, order_by: Sequence[str], last_id: int
) -> DataFrame:
    """Build new entries from valued rows, adding defaults and ids after ``last_id``, sequenced by ``order_by``."""
    defaults = {"source": F.lit("csv"), "category_id": F.lit(None).cast("bigint")}
    return with_sequential_ids(
        unmatched, [*order_by, "source_hash"], last_id
    ).withColumns(defaults)


def import_audit(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count, per file name, the rows a commit would reject, drop as duplicates, update and insert."""
    hashed = with_source_hash(spread(staged))
    hash_counts = (
        hashed.withColumn("dated_id", F.when(has_valid_date(), F.col("id")))
        .groupBy("source_hash", "source_file")
        .agg(
            F.count("*").alias("rows"),
            F.count("dated_id").alias("dated"),
            F.max("dated_id").alias("last_id"),
        )
    )
    # A colon in a file name can cause a hash collision between rows of two files. Only one of them is kept.
    is_latest = F.col("last_id") == F.max("last_id").over(
        Window.partitionBy("source_hash")
    )
    is_kept = F.col("kept")
    is_in_ledger = F.isnotnull("ledger_id")
    return (
        hash_counts.withColumn("kept", is_latest)
        .join(get_ledger_ids_by_hash(ledger, hashed), "source_hash", "left")
        .groupBy("source_file")
        .agg(
            F.sum("rows").alias("staged"),
            (F.sum("rows") - F.sum("dated")).alias("bad_date"),
            F.sum(F.when(is_in_ledger, F.col("rows")).otherwise(0)).alias(
                "already_loaded"
            ),
            (F.sum("dated") - F.count_if(is_kept)).alias("repeats"),
            F.count_if(is_kept & is_in_ledger).alias("to_update"),
            F.count_if(is_kept & ~is_in_ledger).alias("to_insert"),
        )
    )


def import_audit_totals(audit: DataFrame) -> DataFrame:
    """Sum the import audit counts across all files into a single row."""
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in AUDIT_COUNT_COLUMNS
    )
    return audit.agg(F.count("*").alias("files"), *totals)


def preview_staging(staged: DataFrame, rows_per_file: int = 3) -> DataFrame:
    """Return the first staged rows of each file, with their ``list_position`` and ``source_hash``."""
    # Spark pushes the row_number limit below the shuffle, so a large file costs no more than a small one.
    row_number = F.row_number().over(
        Window.partitionBy("source_file").orderBy("row_num", "id")
    )
    return with_source_hash(
        staged.withColumn("list_position", row_number).filter(
            F.col("list_position") <= rows_per_file
        )
    )
