"""Transform manual entry requests into ledger entries and receipts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.frames import spread, with_columns_no_inline
from yenbook.functions.codes import typed_currency, typed_flow, typed_segment
from yenbook.functions.dates import iso_date
from yenbook.functions.fingerprints import entry_hash
from yenbook.functions.numbers import strict_number, to_jpy, to_whole_jpy
from yenbook.functions.text import empty_to_null, strip
from yenbook.operators.joins import first_per_key, prefilter_by_batch_keys, lookup_join
from yenbook.operators.valuation import with_month_rate
from yenbook.schemas import LEDGER_SCHEMA, STATED_YEN_TYPE
from yenbook.vocabulary import YEN

REQUEST_ORDER = ("received_at", "request_id")

_REQUIRED_FIELDS = ("trade_date", "account_name", "flow_type", "amount", "currency")
_FREE_TEXT_FIELDS = (
    "account_name",
    "category_name",
    "category2_name",
    "content",
    "memo",
)


def _normalized_fields() -> dict[str, Column]:
    """Return the normalization expression for each field. Blank or invalid values become null."""
    return {
        **{name: empty_to_null(strip(name)) for name in _FREE_TEXT_FIELDS},
        "trade_date": iso_date(strip("trade_date")),
        "flow_type": typed_flow("flow_type"),
        "amount": strict_number(strip("amount")),
        "currency": typed_currency("currency"),
        "supplied_rate": strict_number(strip("rate")),
        "segment": typed_segment("segment"),
    }


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate, normalize and validate requests. ``reject_reason`` names the first invalid required field.

    ``as_typed`` preserves the raw request so that a rejected one can be corrected.
    """
    checks = {name: F.isnotnull(name) for name in _REQUIRED_FIELDS} | {
        "amount": F.col("amount") > 0
    }
    reason = F.coalesce(
        *(F.when(is_valid, None).otherwise(name) for name, is_valid in checks.items())
    )
    deduplicated = requests.distinct().withColumn(
        "as_typed", F.struct(*requests.columns)
    )
    return (
        with_columns_no_inline(deduplicated, **_normalized_fields())
        .drop("rate")
        .withColumn("reject_reason", reason)
    )


def value_requests(validated: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate``, ``rate_origin``, ``jpy_amount`` and ``source_hash``, all null for rejected requests.

    A supplied rate takes precedence over the monthly rate. Unlike a statement row, a request is rejected
    if it has no positive rate (``rate``) or if its value cannot be stored (``jpy_amount``).
    """
    reason = F.coalesce(
        "reject_reason",
        F.when(F.col("rate") > 0, None).otherwise("rate"),
        F.when(F.isnull("jpy_amount"), "jpy_amount"),
    )
    derived_columns = {
        "rate": F.col("rate"),
        "rate_origin": F.when(F.isnull("supplied_rate"), "table").otherwise("supplied"),
        "jpy_amount": F.col("jpy_amount"),
        "source_hash": entry_hash(),
    }
    is_accepted = F.isnull("reject_reason")
    with_rates = with_month_rate(validated, rates).withColumn(
        "rate", F.coalesce("supplied_rate", "jpy_rate")
    )
    # Preventing inlining also splits the generated code, which would otherwise be too large for the JVM to compile.
    valued = with_columns_no_inline(
        with_rates, jpy_amount=to_jpy("amount", "rate")
    ).withColumn("reject_reason", reason)
    return valued.select(
        *validated.columns,
        *(
            F.when(is_accepted, value).alias(name)
            for name, value in derived_columns.items()
        )
    )


def get_first_request_per_hash(valued: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the earliest accepted request per hash, with the ``id`` of the matching ``existing`` entry, or null."""
    accepted = valued.filter(F.isnull("reject_reason")).drop("as_typed")
    first_requests = first_per_key(accepted, ["source_hash"], REQUEST_ORDER)
    return first_requests.join(
        existing.select("source_hash", "id"), "source_hash", "left"
    )


def typed_fields_digest() -> Column:
    """Return a digest of an entry's user-entered fields. Unlike ``source_hash``, it preserves field boundaries."""
    return F.md5(
        F.to_json(
            F.struct(
                *dict.fromkeys(
                    [*_REQUIRED_FIELDS, *_FREE_TEXT_FIELDS, "rate", "segment"]
                )
            )
        )
    )


def build_entry_origins(requests: DataFrame) -> DataFrame:
    """Build lineage records for the valued requests that created entries."""
    return requests.select(
        "id",
        "source_hash",
        *REQUEST_ORDER,
        typed_fields_digest().alias("booked_wording")
    )


def find_out_of_order_requests(
    matched_requests: DataFrame, stored_origins: DataFrame
) -> DataFrame:
    """Return requests received before their entry's originating request, with that request's ``booked_wording``."""
    request_order = F.struct(*REQUEST_ORDER)
    entry_key = ["id", "source_hash"]
    earliest_origins = first_per_key(
        prefilter_by_batch_keys(stored_origins, matched_requests, "id"),
        entry_key,
        REQUEST_ORDER,
    )
    origin_lookup = earliest_origins.select(
        *entry_key, request_order.alias("origin"), "booked_wording"
    )
    return (
        matched_requests.join(origin_lookup, entry_key)
        .filter(request_order < F.col("origin"))
        .drop("origin")
    )


def as_ledger_entries(created: DataFrame) -> DataFrame:
    """Conform valued requests that have been assigned an ``id`` to the ledger schema."""
    return created.withColumns(
        {"source": F.lit("manual"), "category_id": F.lit(None).cast("bigint")}
    ).select(*LEDGER_SCHEMA)


def build_receipts(
    valued: DataFrame, created: DataFrame, existing: DataFrame
) -> DataFrame:
    """Build one receipt per request, with its status (``created``, ``existing`` or ``rejected``) and entry id."""
    entries = created.selectExpr(
        "source_hash", "id AS entry_id", "request_id AS creator"
    ).unionByName(
        existing.selectExpr("source_hash", "id AS entry_id"), allowMissingColumns=True
    )
    is_rejected = F.isnotnull("reject_reason")
    results = valued.select(
        "request_id", "reject_reason", "source_hash", "rate", "jpy_amount"
    )
    status = (
        F.when(is_rejected, "rejected")
        .when(F.expr("request_id = creator"), "created")
        .otherwise("existing")
    )
    return (
        lookup_join(results.filter(~is_rejected), entries, ["source_hash"])
        .unionByName(results.filter(is_rejected), allowMissingColumns=True)
        .withColumn("status", status)
        .select(
            "request_id",
            "status",
            "reject_reason",
            "entry_id",
            "source_hash",
            "rate",
            "jpy_amount",
        )
    )


def check_missing_fields(requests: DataFrame) -> DataFrame:
    """Report all missing fields of each request, including segment, or its whole-yen value if none are missing.

    This legacy check only tests that a date is present, not that it is valid, and uses no rate table.
    """
    fields = _normalized_fields() | {"trade_date": empty_to_null(strip("trade_date"))}
    missing_fields = F.array_compact(
        F.array(
            *(F.when(F.isnull(name), name) for name in (*_REQUIRED_FIELDS, "segment"))
        )
    )
    jpy_amount = F.when(
        F.col("currency") == YEN, F.col("amount").cast(STATED_YEN_TYPE)
    ).otherwise(to_whole_jpy("amount", "supplied_rate").try_cast(STATED_YEN_TYPE))
    checked = spread(requests).withColumns(fields).withColumn("lacking", missing_fields)
    return checked.select(
        "request_id",
        F.array_join("lacking", ",").alias("missing"),
        F.size("lacking").alias("missing_count"),
        F.when(F.size("lacking") == 0, jpy_amount).alias("jpy_amount"),
    ).distinct()
