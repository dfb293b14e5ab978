"""Read input tables and validate them against their declared schemas."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yenbook.schemas import TABLE_SCHEMAS
from yenbook.session import run_concurrently


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong data type."""


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table's Parquet file or directory within ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def declared(df: DataFrame, name: str) -> DataFrame:
    """Validate a DataFrame against the named table's schema and select the declared columns in order.

    Spark would read a missing column as nulls and fail on a type mismatch deep inside a task, so both
    are checked here to fail fast.
    """
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{column} is {actual_types[column]}, not {expected_type}"
            if column in actual_types
            else f"{column} is missing"
        )
        for column, expected_type in TABLE_SCHEMAS[name].items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise SchemaMismatchError(
            f"table {name} does not have its declared layout: {'; '.join(errors)}"
        )
    return (
        df
        if list(actual_types) == list(TABLE_SCHEMAS[name])
        else df.select(*TABLE_SCHEMAS[name])
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named input table from a folder and validate its schema."""
    return declared(spark.read.parquet(table_path(folder, name)), name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables from a folder concurrently, returning them in the order given."""
    return run_concurrently(
        spark, *(partial(read_table, spark, folder, name) for name in names)
    )


def empty_table(spark: SparkSession, layout: dict[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in layout.items()
    )
    return spark.range(1).selectExpr(*columns).limit(0)
