"""Skew-tolerant row numbers, running totals and forward fills over ordered groups.

A window processes each group in a single task, which fails when one account or month holds a third of the
ledger. Rows are therefore range-partitioned into slices, using boundaries from a small sample. The window
runs per group and slice, and groups that span several slices are then corrected using partial aggregates of
their other slices. The choice of boundaries affects load balancing only, never the result.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from yenbook.frames import with_columns_no_inline
from yenbook.functions.text import ColumnOrName
from yenbook.session import SLICE_ROWS, option, get_shuffle_partitions
from yenbook.sources.scratch import materialize

# Slices are hash-partitioned across tasks, so use several per task to balance the load.
_SLICES_PER_TASK = 4
# Caps the size of the sample, the boundaries and the broadcast partial aggregates, regardless of row count.
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate split into four steps so that it can be computed per slice.

    ``in_slice`` computes the value within the row's slice. ``summary`` computes a slice's partial aggregate,
    given its sort key. ``from_other_slices`` derives a slice's carry value from its group's partial aggregates,
    and ``combine`` merges the local value with that carry value, which is null if there is none.
    """

    in_slice: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    from_other_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(own: Column, others: Column) -> Column:
    return F.coalesce(own + others, own, others)


def position() -> RunningAggregate:
    """Build an aggregate for the 1-based row number within the group."""
    return RunningAggregate(
        lambda window: F.row_number().over(window).cast("bigint"),
        lambda order: F.count("*"),
        lambda count, window: F.sum(count).over(_preceding_frame(window)),
        _null_safe_add,
    )


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate for the cumulative sum, including the current row."""
    return RunningAggregate(
        lambda window: F.sum(value).over(_cumulative_window(window)),
        lambda order: F.sum(value),
        lambda total, window: F.sum(total).over(_preceding_frame(window)),
        _null_safe_add,
    )


def group_total(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate for the sum over the entire group."""
    return RunningAggregate(
        lambda window: F.sum(value).over(_unbounded_frame(window)),
        lambda order: F.sum(value),
        lambda total, window: F.sum(total).over(_unbounded_frame(window)),
        lambda slice_sum, group_sum: F.coalesce(group_sum, slice_sum),
    )


def preceding_min(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate for the minimum over all preceding rows."""
    return RunningAggregate(
        lambda window: F.min(value).over(_preceding_frame(window)),
        lambda order: F.min(value),
        lambda slice_min, window: F.min(slice_min).over(_preceding_frame(window)),
        F.least,
    )


def latest(value: ColumnOrName, *, include_own: bool = True) -> RunningAggregate:
    """Build an aggregate for the last non-null value so far, including the current row if ``include_own`` is set."""
    frame = _cumulative_window if include_own else _preceding_frame
    return RunningAggregate(
        lambda window: F.last(value, ignorenulls=True).over(frame(window)),
        lambda order: F.max_by(value, F.when(F.isnotnull(value), order)),
        lambda last, window: F.last(last, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        F.coalesce,
    )


def following(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate for the next row's value, or null for the group's last row. ``value`` must be non-null."""
    return RunningAggregate(
        lambda window: F.lead(value).over(window),
        lambda order: F.min_by(value, order),
        lambda first, window: F.lead(first).over(window),
        F.coalesce,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *passes: Mapping[str, RunningAggregate],
    slice_rows: float = math.inf,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and sorted ascending by ``order``, which must have no ties.

    Each pass maps new column names to aggregates and may reference columns from earlier passes. All passes
    share one shuffle of the rows. The input is read more than once, so materialize it if it is expensive.
    ``slice_rows`` can lower the slice size below ``spark.yenbook.sliceRows``.
    """
    boundaries = _sample_slice_boundaries(df, keys, order, slice_rows)
    if not boundaries:
        window = Window.partitionBy(*keys or [F.lit(0)]).orderBy(*order)
        for aggregates in passes:
            df = df.withColumns(
                {name: agg.in_slice(window) for name, agg in aggregates.items()}
            )
        return df
    df = _with_slice(df, keys, order, boundaries)
    for aggregates in passes:
        df = _aggregate_by_slice(df, keys, order, aggregates)
    return df.drop("_slice", "_straddler")


def get_max_id(table: DataFrame) -> int:
    """Return the table's maximum ``id``, or 0 if it is empty."""
    return table.agg(F.max("id")).first()[0] or 0


def with_sequential_ids(df: DataFrame, order: Sequence[str], last_id: int) -> DataFrame:
    """Assign consecutive ``id`` values sorted by ``order``, starting at ``last_id + 1``."""
    numbered = with_running_aggregates(df, [], order, {"_number": position()})
    return numbered.withColumn("id", F.col("_number") + last_id).drop("_number")


def _group_key(keys: Sequence[str]) -> Column:
    return F.struct(*keys) if keys else F.lit(0)


def _place(group: Column, order: Sequence[str]) -> Column:
    """Build a global sort key from the group key followed by the ordering columns."""
    return F.struct(group.alias("group"), F.struct(*order).alias("order"))


def _sample_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_rows: float = math.inf,
) -> list[Row]:
    """Return sorted boundaries that split large groups evenly, as rows of ``json`` and ``group_hash``.

    The list is empty if no group is large enough to split. The sample size depends on the number of
    slices, not the number of rows.
    """
    spark, row_count = df.sparkSession, df.count()
    slice_rows = min(slice_rows, option(spark, SLICE_ROWS))
    num_slices = min(
        row_count // slice_rows,
        _SLICES_PER_TASK * get_shuffle_partitions(spark),
        _MAX_SLICES,
    )
    if num_slices < 2:
        return []
    stride = min(_SAMPLES_PER_SLICE, row_count // num_slices)
    sample = df.select(_place(_group_key(keys), order).alias("place")).sample(
        num_slices * stride / row_count, seed=1
    )
    quantiles = F.filter(
        F.sort_array(F.collect_list("place")),
        lambda _, index: index % stride == stride - 1,
    )
    boundaries_df = sample.agg(quantiles.alias("cuts")).select(
        F.explode("cuts").alias("cut")
    )
    boundary_json = F.to_json(
        "cut", {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    )
    boundaries = boundaries_df.select(
        boundary_json.alias("json"), F.xxhash64("cut.group").alias("group_hash")
    ).collect()
    # A group with only one boundary is smaller than two slices, so it is not split.
    boundaries_per_group = Counter(boundary.group_hash for boundary in boundaries)
    return [
        boundary
        for boundary in boundaries
        if boundaries_per_group[boundary.group_hash] > 1
    ]


def _with_slice(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries: list[Row]
) -> DataFrame:
    """Assign ``_slice`` by binary search, and set ``_straddler`` to the group key if the group contains a boundary.

    All other groups are left unsplit in slice 0.
    """
    group_hashes = ", ".join({str(boundary.group_hash) for boundary in boundaries})
    sliced_df = (
        df.withColumn("_straddler", _group_key(keys))
        .withColumn(
            "_straddler",
            F.expr(f"if(xxhash64(_straddler) IN ({group_hashes}), _straddler, NULL)"),
        )
        .withColumn(
            "_place",
            F.when(F.isnotnull("_straddler"), _place(F.col("_straddler"), order)),
        )
        .withColumn("_slice", F.lit(0))
    )
    pivots_schema = ArrayType(sliced_df.schema["_place"].dataType)
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = ",".join(
            boundary.json for boundary in boundaries[2**level - 1 :: 2 ** (level + 1)]
        )
        in_upper_half = F.col("_place") >= F.get(
            F.from_json(F.lit(f"[{pivots}]"), pivots_schema), "_slice"
        )
        sliced_df = sliced_df.withColumn(
            "_slice", F.col("_slice") * 2 + F.when(in_upper_half, 1).otherwise(0)
        )
    return with_columns_no_inline(sliced_df, _slice=F.col("_slice")).drop("_place")


def _slice_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    # Partitioning by _straddler lets Spark push filters on it down below the windows.
    return Window.partitionBy(*keys, "_slice", "_straddler").orderBy(*order)


def _join_carry_values(df: DataFrame, carry_df: DataFrame) -> DataFrame:
    # At most two groups touch a slice's boundaries, so the broadcast has at most 2 * _MAX_SLICES rows.
    return df.join(F.broadcast(carry_df), ["_straddler", "_slice"], "left")


def _aggregate_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = _slice_window(keys, order)
    carry_window = Window.partitionBy("_straddler").orderBy("_slice")
    local_df = df.withColumns(
        {name: agg.in_slice(window) for name, agg in aggregates.items()}
    )
    dtypes = dict(local_df.dtypes)
    partial_aggs = []
    carry_exprs = {}
    combined_exprs = {}
    for name, agg in aggregates.items():
        carry_col = f"_carry_{name}"
        partial_aggs.append(agg.summary(F.struct(*order)).alias(carry_col))
        carry_exprs[carry_col] = agg.from_other_slices(
            F.col(carry_col), carry_window
        ).cast(dtypes[name])
        combined_exprs[name] = agg.combine(F.col(name), F.col(carry_col)).cast(
            dtypes[name]
        )
    split_groups = df.filter(F.isnotnull("_straddler")).groupBy("_straddler", "_slice")
    carry_df = split_groups.agg(*partial_aggs).withColumns(carry_exprs)
    return (
        _join_carry_values(local_df, carry_df)
        .withColumns(combined_exprs)
        .select(*local_df.columns)
    )


def with_opening_state(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    factor: Column,
    term: Column,
) -> DataFrame:
    """Add the state before each row under the linear recurrence ``state = state * factor + term``.

    The state is a double and starts at 0 in each group. Affine steps compose into a single affine step,
    so each slice is reduced to one step that is carried into the group's later slices.
    """
    steps = df.withColumns(
        {"_factor": factor.cast("double"), "_term": term.cast("double")}
    )
    boundaries = _sample_slice_boundaries(df, keys, order)
    if not boundaries:
        return _compose_affine_steps(steps, keys, order).select(
            *df.columns, F.col("_offset").alias(output_col)
        )
    local_df = materialize(
        _compose_affine_steps(
            _with_slice(steps, keys, order, boundaries), [*keys, "_slice"], order
        )
    )
    cumulative_step = F.expr(
        "named_struct('_factor', _scale * _factor, '_term', _offset * _factor + _term)"
    )
    slice_steps = (
        local_df.filter(F.isnotnull("_straddler"))
        .groupBy("_straddler", "_slice")
        .agg(F.max_by(cumulative_step, F.struct(*order)).alias("step"))
        .select("_straddler", "_slice", "step.*")
    )
    carry_df = _compose_affine_steps(
        slice_steps, ["_straddler"], ["_slice"]
    ).selectExpr("_straddler", "_slice", "_offset AS _carry")
    opening_state = F.expr("coalesce(_carry, 0) * _scale + _offset")
    return _join_carry_values(local_df, carry_df).select(
        *df.columns, opening_state.alias(output_col)
    )


def _compose_affine_steps(
    steps: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_scale`` and ``_offset``, the composition of all preceding steps with the same keys.

    Window functions cannot express a recurrence, so this runs a prefix scan over sorted Arrow batches. Within a
    batch, each row starts with the previous row's step and doubles its range until it covers all preceding steps.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale, offset = 1.0, 0.0
        for batch in batches:
            is_first, factors, terms = (
                np.asarray(batch[name]) for name in ("_first", "_factor", "_term")
            )
            scales = np.where(is_first, 1.0, np.append(scale, factors[:-1]))
            offsets = np.where(is_first, 0.0, np.append(offset, terms[:-1]))
            indices, stride = np.arange(batch.num_rows), 1
            group_positions = indices - np.maximum.accumulate(indices * is_first)
            while len(indices := indices[group_positions[indices] >= stride]):
                offsets[indices] += offsets[indices - stride] * scales[indices]
                scales[indices] *= scales[indices - stride]
                stride *= 2
            scale = scales[-1] * factors[-1]
            offset = offsets[-1] * factors[-1] + terms[-1]
            yield batch.append_column("_scale", pa.array(scales)).append_column(
                "_offset", pa.array(offsets)
            )

    flagged = steps.withColumn(
        "_first", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    )
    new_fields = [
        StructField("_scale", DoubleType()),
        StructField("_offset", DoubleType()),
    ]
    return flagged.sortWithinPartitions(*keys, *order).mapInArrow(
        scan_batches, StructType([*flagged.schema, *new_fields])
    )
