"""Column expressions shared by the corpus operators."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.functions.text import ColumnOrName, null_to_empty

WORD = r"[^\x20\x09-\x0D]+"
_SCAN_CHUNK_SIZE = 256


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of the given SQL type from a single JSON string, which Spark constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def array_scan(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan: ``initial``, followed by the state after applying ``step`` to each value.

    Appending to an array copies it, so states are accumulated in small chunks.
    """

    def append_chunk(chunks: Column, chunk_start: Column) -> Column:
        def append_state(states: Column, value: Column) -> Column:
            return F.array_append(states, step(F.element_at(states, -1), value))

        states = F.aggregate(
            F.slice(values, chunk_start, _SCAN_CHUNK_SIZE),
            F.slice(F.element_at(chunks, -1), -1, 1),
            append_state,
        )
        return F.array_append(chunks, F.slice(states, 2, _SCAN_CHUNK_SIZE))

    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_CHUNK_SIZE)
    )
    return F.flatten(F.aggregate(chunk_starts, F.array(F.array(initial)), append_chunk))


def uniform_from_hash(*values: ColumnOrName) -> Column:
    """Hash the values to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2.0**52


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged. Null is treated as empty."""
    text = null_to_empty(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def extract_words(text: ColumnOrName, pattern: str = WORD) -> Column:
    """Extract all ``pattern`` matches, by default tokens delimited by ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count tokens delimited by ASCII whitespace. Returns 0 for null."""
    return F.size(extract_words(text)).cast("bigint")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any of the same name.

    The struct passes through a generator so that Spark does not inline it into later filters and projections.
    """
    temp_name = unique_column_name(df, "values")
    computed = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    fields = computed.schema[temp_name].dataType.names
    return computed.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def pack_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``temp_columns`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items())
    )


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, which replace any fields of the same name."""
    row_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in row_fields), *extra_columns
    )
