"""Detection of values that recommitting statements would overwrite.

A statement row overwrites nearly every column of the entry with the same hash. Edits do not change that hash, so
restaging an old file silently reverts all later corrections and restores deleted entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.functions.numbers import number_text
from yenbook.operators.patches import get_last_patch_per_column
from yenbook.operators.statements import UPDATE_COLUMNS
from yenbook.schemas import LEDGER_SCHEMA
from yenbook.vocabulary import DELETED


def find_overwritten_values(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per entry and column that ``update`` would change, with the old and new values as strings.

    ``entries`` must already reflect the applied ``edits`` and include the ``update`` and ``staged_id`` columns.
    ``lost_patch_id`` is the last patch that set the column; ``revives`` flags a memo losing its soft-delete marker.
    """

    def diff_column(name: str) -> Column:
        old, new = F.col(name), F.col("update")[name]
        to_string = (
            number_text
            if LEDGER_SCHEMA[name].startswith("decimal")
            else lambda value: value.cast("string")
        )
        string_values = to_string(old).alias("old_value"), to_string(new).alias(
            "new_value"
        )
        return F.when(
            ~old.eqNullSafe(new),
            F.struct(F.lit(name).alias("column_name"), *string_values),
        )

    def has_delete_marker(memo_col: str) -> Column:
        return F.col(memo_col).contains(DELETED).eqNullSafe(True)

    differences = F.inline(F.array_compact(F.array(*map(diff_column, UPDATE_COLUMNS))))
    changes = entries.select(F.col("id").alias("entry_id"), differences, "staged_id")
    return changes.join(
        get_last_patch_per_column(edits), ["entry_id", "column_name"], "left"
    ).select(
        *changes.columns,
        F.col("patch_id").alias("lost_patch_id"),
        (
            (F.col("column_name") == "memo")
            & has_delete_marker("old_value")
            & ~has_delete_marker("new_value")
        ).alias("revives"),
    )
