"""Predicates on a known set of keys that support pushdown and data skipping in Spark and Parquet."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# With more ranges, Spark's generated code for the filter would exceed the JVM method size limit.
_MAX_RANGES = 200


def in_keys(col_name: str, keys: Collection[int | str]) -> Column:
    """Build an ``IN`` predicate on the keys, which supports bucket pruning, dictionary filtering and Bloom filters."""
    literals = (
        (
            f"{key}L"
            if isinstance(key, int)
            else f"CAST(X'{key.encode().hex()}' AS STRING)"
        )
        for key in keys
    )
    return F.expr(f"`{col_name}` IN ({', '.join(literals)})") if keys else F.lit(False)


def in_covering_ranges(col_name: str, values: Collection[int]) -> Column:
    """Build a predicate that covers all values with a bounded number of ranges, split at the widest gaps.

    Parquet checks each range against the min/max statistics of every row group and page, whereas for a long
    ``IN`` list it uses only the smallest and largest values.
    """
    ordered = sorted(set(values))
    indices_by_gap = sorted(
        range(1, len(ordered)), key=lambda i: ordered[i - 1] - ordered[i]
    )
    split_points = sorted(
        i for i in indices_by_gap[: _MAX_RANGES - 1] if ordered[i] - ordered[i - 1] > 1
    )
    bounds = zip([0, *split_points], [*split_points, len(ordered)]) if ordered else ()
    return F.expr(
        _balanced_or(
            [
                _range_predicate(col_name, ordered[start], ordered[stop - 1])
                for start, stop in bounds
            ]
        )
    )


def _range_predicate(col_name: str, low: int, high: int) -> str:
    return (
        f"`{col_name}` = {low}L"
        if low == high
        else f"`{col_name}` >= {low}L AND `{col_name}` <= {high}L"
    )


def _balanced_or(predicates: list[str]) -> str:
    """Combine predicates into a balanced OR tree to limit recursion depth in Spark and Parquet."""
    if len(predicates) < 2:
        return predicates[0] if predicates else "false"
    return f"({_balanced_or(predicates[: len(predicates) // 2])}) OR ({_balanced_or(predicates[len(predicates) // 2 :])})"
