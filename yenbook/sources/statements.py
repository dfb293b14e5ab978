"""Parse and validate CSV statements whose headers vary by file.

Spark's CSV reader applies one header to all files and cannot reject an entire file, so each upload is read
as a single string and split into records and cells with regular expressions. An upload either holds its content in
``body`` or references a file, as in ``inbox``. Large files are split into parts that are validated independently.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yenbook.frames import spread
from yenbook.functions.numbers import lenient_number
from yenbook.functions.text import null_to_empty, strip
from yenbook.operators.joins import broadcast_if_small
from yenbook.schemas import STAGED_ROWS_SCHEMA
from yenbook.session import MAX_UPLOAD_BYTES, option
from yenbook.sources.file_parts import split_files, as_single_parts, with_bodies
from yenbook.sources.scratch import materialize
from yenbook.vocabulary import HEADER_ALIASES

UPLOAD_COLUMNS = ("upload_id", "source_file", "uploaded_at")
RECORD_COLUMNS = ("row_num", *HEADER_ALIASES)
NUMBER_FIELDS = ("amount", "rate", "jpy_amount")
REJECTION_COLUMNS = ("upload_fault", "faulty_row_num", "rejected_body")

_PER_UPLOAD_COLUMNS = (*UPLOAD_COLUMNS, *REJECTION_COLUMNS)
_VALIDATED_COLUMNS = (*_PER_UPLOAD_COLUMNS, "header", "records", "rows_before")
# File-level errors, followed by record-level errors. If several apply, the first in this order is reported.
_FILE_ERRORS = ("changed", "bad_encoding")
_UPLOAD_ERRORS = (*_FILE_ERRORS, "broken_quoting", "too_large", "cell_count")

# RFC 4180, except that a quoted cell may be padded. Possessive quantifiers keep matching linear.
_SPACE = r"\p{IsWhite_Space}*+"
_PADDING = r"[\p{IsWhite_Space}&&[^\r\n]]*+"
_QUOTED = r'(?:"[^"]*+")++'
_VALID_CELL = rf'(?:[^",\r\n]*+(?!")|{_PADDING}{_QUOTED}{_PADDING})'
_WELL_QUOTED = rf"\A(?:{_VALID_CELL}[,\r\n])*+\z"
_VALID_PREFIX_WITH_N_COMMAS = (
    rf"\A{_SPACE}(?:(?:{_VALID_CELL},){{%d}}+{_VALID_CELL}[\r\n]{_SPACE})*+"
)
_NEXT_RECORD = rf'{_SPACE}((?:[^"\r\n]++|{_QUOTED})*+)'
_NEXT_CELL = rf'\G((?:[^",]++|{_QUOTED})*+),'


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per record of each valid upload, with its cells normalized into the staging fields.

    Empty and rejected uploads each produce a single row with a null ``row_num``. See ``validate_uploads``
    for the columns that describe a rejection.
    """
    numeric_columns = {
        name: lenient_number(name, STAGED_ROWS_SCHEMA[name]) for name in NUMBER_FIELDS
    }
    code_columns = {
        "flow_type": F.upper(F.coalesce("flow_type", F.lit("IN"))),
        "currency": F.upper("currency"),
    }
    return parse_raw_records(uploads).withColumns(numeric_columns | code_columns)


def parse_raw_records(uploads: DataFrame) -> DataFrame:
    """Like ``parse_uploads``, but leave each field as a raw string."""
    exploded_df = (
        validate_uploads(uploads)
        .withColumn("places", _alias_positions(F.col("header")))
        .select(
            *_PER_UPLOAD_COLUMNS,
            "places",
            "rows_before",
            F.posexplode_outer("records").alias("index", "record"),
        )
        .withColumn("row_num", F.col("rows_before") + F.col("index") + 1)
    )
    # A single task splits each body. Repartition so that records are parsed in parallel, even for a large upload.
    return _resolve_fields(exploded_df.repartition("upload_id", "row_num"))


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return each upload with its parsed ``header`` and raw ``records``, or its ``upload_fault`` if invalid.

    A valid file that was split yields one row per part with records; ``rows_before`` counts records in earlier parts.

    The error code is ``broken_quoting``, ``cell_count`` or one from ``file_parts.with_bodies``. ``faulty_row_num`` is
    the first record with any error (0 for the header), or null for file-level errors. The content of a rejected
    upload is kept in ``rejected_body``, unless the file was split.
    """
    if "body" in uploads.columns:
        return _finalize_whole_files(_validate_csv_bodies(spread(uploads)))
    is_large = F.col("length") > option(uploads.sparkSession, MAX_UPLOAD_BYTES)
    small_df = _finalize_whole_files(
        _validate_csv_bodies(with_bodies(as_single_parts(uploads.filter(~is_large))))
    )
    large_df = uploads.filter(is_large)
    return (
        small_df
        if large_df.isEmpty()
        else small_df.union(
            _reconcile_file_parts(
                _validate_csv_bodies(with_bodies(split_files(large_df)))
            )
        )
    )


def _build_record_columns(line_offset: Column) -> dict[str, Column]:
    first_record_pos = F.when(line_offset > 0, 1).otherwise(2)
    records = F.when(
        F.isnull("upload_fault"), F.slice("lines", first_record_pos, F.size("lines"))
    )
    return {
        "records": records,
        "rows_before": F.greatest(line_offset - 1, F.lit(0)).cast("int"),
    }


def _finalize_whole_files(validated_df: DataFrame) -> DataFrame:
    rejected_body = F.when(F.isnotnull("upload_fault"), F.col("body"))
    return validated_df.withColumns(
        {"rejected_body": rejected_body, **_build_record_columns(F.lit(0))}
    ).select(*_VALIDATED_COLUMNS)


def _reconcile_file_parts(validated_df: DataFrame) -> DataFrame:
    """Apply each file's header and overall validation result to its independently validated parts.

    A file is valid if every part is valid and starts with the same cell count as the header. Parts are materialized so
    that the staged content is exactly what was validated. The windows process only per-part metadata, not records.
    """
    metadata_columns = (
        "upload_id",
        "start",
        "header",
        "upload_fault",
        "faulty_row_num",
        "line_count",
    )
    line_counts_df = validated_df.withColumn("line_count", F.size("lines"))
    parts_df = materialize(
        line_counts_df.select(*metadata_columns, "source_file", "uploaded_at", "lines")
    )
    running_window = Window.partitionBy("upload_id").orderBy("start")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = parts_df.select(
        *metadata_columns,
        (F.sum("line_count").over(running_window) - F.col("line_count")).alias(
            "lines_before"
        ),
        F.first("header", ignorenulls=True).over(file_window).alias("file_header"),
    )
    has_cell_count_mismatch = F.array_size("header") != F.array_size("file_header")
    part_error = F.coalesce(
        "upload_fault", F.when(has_cell_count_mismatch, "cell_count")
    )
    error_line = F.col("lines_before") + F.when(has_cell_count_mismatch, 0).otherwise(
        F.zeroifnull("faulty_row_num")
    )
    upload_error = F.min_by(
        part_error, F.array_position(F.lit(list(_UPLOAD_ERRORS)), part_error)
    ).over(file_window)
    first_error_line = F.min(F.when(F.isnotnull(part_error), error_line)).over(
        file_window
    )
    has_records = F.isnull(upload_error) & (
        F.col("line_count") > (F.col("lines_before") == 0).cast("int")
    )
    is_file_placeholder = (F.col("start") == 0) & (
        F.isnotnull(upload_error) | (F.sum("line_count").over(file_window) < 2)
    )
    results_df = offsets_df.select(
        *("upload_id", "start", "lines_before"),
        F.col("file_header").alias("header"),
        upload_error.alias("upload_fault"),
        F.when(~upload_error.isin(*_FILE_ERRORS), first_error_line)
        .cast("int")
        .alias("faulty_row_num"),
        (has_records | is_file_placeholder).alias("is_needed"),
    )
    required_parts_df = broadcast_if_small(materialize(results_df.filter("is_needed")))
    joined_df = parts_df.select(*UPLOAD_COLUMNS, "start", "lines").join(
        required_parts_df, ["upload_id", "start"]
    )
    rejected_body = F.lit(None).cast("string")
    return joined_df.withColumns(
        {"rejected_body": rejected_body, **_build_record_columns(F.col("lines_before"))}
    ).select(*_VALIDATED_COLUMNS)


def _validate_csv_bodies(uploads: DataFrame) -> DataFrame:
    """Add each body's non-blank ``lines``, its first line parsed as ``header``, and any error code and error line."""
    file_error = F.col("file_fault") if "file_fault" in uploads.columns else F.lit(None)
    text = F.col("text")
    has_parse_error = F.isnotnull("upload_fault") & F.isnull(file_error)
    is_first_part = F.col("start") == 0 if "start" in uploads.columns else F.lit(True)
    has_bom = is_first_part & F.col("body").startswith("\N{BYTE ORDER MARK}")
    comma_count = F.greatest(F.array_size("header") - 1, F.lit(0))
    valid_prefix_regex = F.format_string(_VALID_PREFIX_WITH_N_COMMAS, comma_count)
    parse_error = (
        F.when(F.rlike(text, F.concat(valid_prefix_regex, F.lit(r"\z"))), None)
        .when(text.rlike(_WELL_QUOTED), "cell_count")
        .otherwise("broken_quoting")
    )
    return (
        uploads.withColumn(
            "text",
            F.concat(F.substr("body", F.when(has_bom, 2).otherwise(1)), F.lit("\n")),
        )
        .withColumn("lines", _lines(text))
        .withColumn("header", _parse_cells(F.get("lines", 0)))
        .withColumn("upload_fault", F.coalesce(file_error, parse_error))
        .withColumn(
            "faulty_row_num",
            F.when(
                has_parse_error,
                F.size(_lines(F.regexp_substr(text, valid_prefix_regex))),
            ),
        )
    )


def _lines(text: Column) -> Column:
    return F.array_remove(
        F.regexp_extract_all(null_to_empty(text), F.lit(_NEXT_RECORD)), ""
    )


def _parse_cells(record: Column) -> Column:
    """Split a record into unquoted, trimmed cells."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(cell, r'(?s)"(.*)"', 1), F.lit('""'), F.lit('"')
        )
        return strip(F.when(cell.contains('"'), unescaped).otherwise(cell))

    unquoted_cells = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_NEXT_CELL)), unquote
    )
    return F.when(record.contains('"'), unquoted_cells).otherwise(
        F.transform(F.split(record, ","), strip)
    )


def _alias_positions(header: Column) -> Column:
    """Return each field's alias positions by priority, indexed from the end so that the last duplicate header wins."""
    aliases = F.lit([list(names) for names in HEADER_ALIASES.values()])

    def find_positions(names: Column) -> Column:
        positions = F.transform(
            names, lambda name: -F.array_position(F.reverse(header), name)
        )
        return F.array_remove(positions.cast("array<int>"), 0)

    return F.transform(aliases, find_positions)


def _resolve_fields(records_df: DataFrame) -> DataFrame:
    cells = F.col("cells")

    def get_first_non_empty(positions: Column) -> Column:
        return F.get(
            F.array_remove(
                F.transform(positions, lambda pos: F.element_at(cells, pos)), ""
            ),
            0,
        )

    # Referencing the cells column twice stops Spark from inlining it and re-splitting the record for every alias.
    field_values = F.when(
        F.isnotnull(cells), F.transform("places", get_first_non_empty)
    )
    return (
        records_df.withColumn("cells", _parse_cells(F.col("record")))
        .withColumn("picked", field_values)
        .withColumns(
            {name: F.get("picked", index) for index, name in enumerate(HEADER_ALIASES)}
        )
        .select(*_PER_UPLOAD_COLUMNS, *RECORD_COLUMNS)
    )
