"""Data quality checks for values that staging would drop or misparse in uploaded statements.

Statements are parsed leniently: unknown columns are ignored and numeric cells are stripped to their digits.
These checks show where that happens, while the files can still be corrected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.frames import with_columns_no_inline
from yenbook.functions.numbers import lenient_number
from yenbook.functions.text import map_values
from yenbook.schemas import STAGED_ROWS_SCHEMA, STATED_YEN_TYPE
from yenbook.sources.statements import (
    NUMBER_FIELDS,
    validate_uploads,
    parse_raw_records,
)
from yenbook.vocabulary import HEADER_ALIASES

# Cells that staging parses correctly: a number with a standard sign and separators, plus an optional currency and remark.
_CURRENCY_PATTERN = (
    r"(?:[A-Z]{0,2}\p{Sc}|[A-Z]{3,4}|[Yy]en|円|元|ドル|ユーロ|ウォン|\\)"
)
_NUMBER_PATTERN = r"(?:[0-9０-９]+|[1-9１-９][0-9０-９]{0,2}(?:[,，'\p{Zs}][0-9０-９]{3})+)(?:[.．][0-9０-９]+)?"
_REMARK_PATTERN = r"[(（][^\p{N}()（）百千万億兆]*[)）]"
_SAFE_NUMBER_PATTERN = r"\p{Zs}*".join(
    [
        r"\A[-+－＋]?",
        f"{_CURRENCY_PATTERN}?",
        "[-+－＋]?",
        _NUMBER_PATTERN,
        f"{_CURRENCY_PATTERN}?",
        rf"(?:{_REMARK_PATTERN})?\z",
    ]
)
# Negative-number notations that are stripped with the other symbols: triangles, dashes and enclosing parentheses.
_DROPPED_SIGN_PATTERN = (
    r"[▲△▼▽]|\A\P{N}*[−ー\p{Pd}]|\A\P{N}*[(（][^)）]*\p{N}[^)）]*[)）]"
)
# A digit followed by a multiplier or an exponent.
_DROPPED_SCALE_PATTERN = (
    r"\p{Nd}[\p{Zs}(（]*(?:[十百千万億兆]|[eE]\+?\p{Nd}|(?:[kKmMbB]|bn)(?![A-Za-z]))"
)
_FINDING_TYPES = ("unreadable", "sign_lost", "scale_lost", "unusual_form")


def upload_rejections(uploads: DataFrame) -> DataFrame:
    """Return the uploads that staging would reject entirely, with the reason and the first invalid record."""
    validated = with_columns_no_inline(
        validate_uploads(uploads),
        reject_reason=F.col("upload_fault"),
        faulty_row_num=F.col("faulty_row_num"),
    )
    rejected = validated.filter(F.isnotnull("reject_reason"))
    return rejected.select(
        "upload_id", "source_file", "reject_reason", "faulty_row_num"
    )


def header_usage(uploads: DataFrame) -> DataFrame:
    """Summarize each ``header`` in the valid uploads, with the staging ``field`` it maps to, or null if ignored."""
    field_by_alias = {
        alias: field for field, aliases in HEADER_ALIASES.items() for alias in aliases
    }
    headers = F.when(F.isnull("upload_fault"), F.array_distinct("header"))
    return (
        validate_uploads(uploads)
        .withColumn("records", F.size("records"))
        .select(
            "uploaded_at", "records", "rows_before", F.explode(headers).alias("header")
        )
        .groupBy("header")
        .agg(
            map_values("header", field_by_alias).alias("field"),
            F.count_if(F.col("rows_before") == 0).alias("uploads"),
            F.sum("records").alias("records"),
            F.min("uploaded_at").alias("first_seen"),
            F.max("uploaded_at").alias("last_seen"),
        )
    )


def misread_numbers(uploads: DataFrame) -> DataFrame:
    """Return the numeric cells whose parsed ``value`` does not match the raw ``cell``, each with its ``finding``.

    The finding is ``unreadable`` if no number can be parsed, ``sign_lost`` for cells like ``▲500`` and ``¥(500)``,
    ``scale_lost`` for cells like ``3百万円`` and ``1e3``, and ``unusual_form`` for any other cell, such as
    ``1.234,56``, that is not a plain number with an optional currency.
    """
    numeric_cells = parse_raw_records(uploads).select(
        "upload_id", "source_file", "row_num", F.inline(_parse_numeric_cells())
    )
    return numeric_cells.withColumn("finding", _classify_finding()).filter(
        F.isnotnull("finding")
    )


def review_uploads(uploads: DataFrame) -> DataFrame:
    """Return one ``verdict`` per upload, so that hand-edited files can be sent back before anything is staged.

    An upload is ``rejected`` if it has a ``reject_reason``, ``empty`` if it has no records, ``doubtful`` if staging
    would misparse any of its numbers, and ``ready`` otherwise. ``first_row_num`` is the first record to correct
    (0 for the header), and each finding type of ``misread_numbers`` is counted in a column of the same name.
    """
    upload_columns = ("upload_id", "source_file", "upload_fault", "faulty_row_num")
    numeric_cells = (
        parse_raw_records(uploads)
        .select(*upload_columns, "row_num", F.inline(_parse_numeric_cells()))
        .withColumn("finding", _classify_finding())
    )
    upload_stats = numeric_cells.groupBy(*upload_columns).agg(
        F.zeroifnull(F.max("row_num")).alias("records"),
        F.min(F.when(F.isnotnull("finding"), F.col("row_num"))).alias(
            "misread_row_num"
        ),
        *(F.count_if(F.col("finding") == name).alias(name) for name in _FINDING_TYPES),
    )
    verdict = (
        F.when(F.isnotnull("upload_fault"), "rejected")
        .when(F.col("records") == 0, "empty")
        .when(F.isnotnull("misread_row_num"), "doubtful")
        .otherwise("ready")
    )
    return upload_stats.select(
        "upload_id",
        "source_file",
        verdict.alias("verdict"),
        F.col("upload_fault").alias("reject_reason"),
        F.coalesce("faulty_row_num", "misread_row_num").alias("first_row_num"),
        "records",
        *_FINDING_TYPES,
    )


def _parse_numeric_cells() -> Column:
    """Return a record's numeric cells as structs of ``field``, raw ``cell`` and the ``value`` that staging parses."""
    parsed_cells = (
        F.struct(
            F.lit(name).alias("field"),
            F.col(name).alias("cell"),
            lenient_number(name, STAGED_ROWS_SCHEMA[name])
            .cast(STATED_YEN_TYPE)
            .alias("value"),
        )
        for name in NUMBER_FIELDS
    )
    return F.array(*parsed_cells)


def _classify_finding() -> Column:
    cell, value = F.col("cell"), F.col("value")
    return (
        F.when(F.isnotnull(cell) & F.isnull(value), "unreadable")
        .when(F.isnull(cell) | (value == 0) | cell.rlike(_SAFE_NUMBER_PATTERN), None)
        .when((value > 0) & cell.rlike(_DROPPED_SIGN_PATTERN), "sign_lost")
        .when(cell.rlike(_DROPPED_SCALE_PATTERN), "scale_lost")
        .otherwise("unusual_form")
    )
