"""Resample sources to target sizes by entropy balancing (Hainmueller, 2012).

Among all sampling rates that give each source its target token count, entropy balancing selects those closest to
one copy per document in relative entropy. The rates are exponentially tilted: ``min(most_copies, exp(tilt * size))``,
with one multiplier ``tilt`` per source. The multipliers minimize a convex dual whose gradient is each source's
excess token count, and Newton's method finds them with one aggregation per step. The rates are then rounded to
integer copy counts so that rounding errors cancel within each source.

Documents with the same source and size form a *cell* and share a rate, so all steps run on per-cell counts. Sources
are never collected to the driver, so there is no limit on their number or size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yenbook.llm.columns import (
    nested_literal,
    pack_row,
    uniform_from_hash,
    unpack_row,
    with_struct_fields,
    word_count,
)
from yenbook.llm.workers import map_groups
from yenbook.operators.joins import choose_join_strategy, lookup_join
from yenbook.operators.running import (
    group_total,
    position,
    running_sum,
    with_running_aggregates,
)
from yenbook.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Convergence tolerance relative to the target. Rounding compensates for the residual error.
_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 100
# Exclusive upper bound of each document's uniform draw (``lot``), which starts at 0.
_DRAW_BUCKETS = 256


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The ``None`` key applies to documents with a null source."""
    weight_map = nested_literal(
        {name: weight for name, weight in weights.items() if name is not None},
        "map<string,double>",
    )
    weight = F.when(F.isnull("source"), F.lit(weights.get(None))).otherwise(
        F.try_element_at(weight_map, "source")
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(default))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", F.isnull("source"))
        ranked = with_running_aggregates(
            flagged, [], ["is_null", "source"], {"rank": position()}
        )
        weight = F.get(
            nested_literal(list(weights), "array<double>"),
            ((F.col("rank") - 1) % len(weights)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    The total size, ``budget`` times the corpus size, is allocated to sources by weight. No document is sampled more
    than ``most_copies`` times; a source's shortfall is redistributed among the others. Rates are tilted by
    ``size ** length_power``: 1 keeps documents closest to one copy each, and 0 makes rates independent of length.
    """

    weigh: WeightFunction
    budget: float = 1.0
    most_copies: int = 3
    length_power: float = 1.0
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return each row's key, source, ``size``, ``rate`` and ``copies``, with its source's ``source_size`` and ``target``.

    ``size`` defaults to the word count of the full ``text``. A null size counts as 0, and rows of size 0 get no
    copies. Null is treated as its own source; a source without a positive weight has a target of 0. ``copies`` is the
    rate rounded up or down based on a hash of the key, so results are deterministic regardless of partitioning. Rows
    with the same key, source and size are rounded the same way. Other columns are not read, and empty input returns
    no rows.
    """
    metrics = materialize(
        docs.select(
            F.col(key).alias("key"),
            F.inline(F.array(_document_metrics(config, key, source, size))),
        )
    )
    plan = _with_copies(metrics, _compute_quotas(metrics, config))
    id_cols = F.col("key").alias(key), F.col("origin.source").alias(source)
    return plan.select(*id_cols, "size", "source_size", "target", "rate", "copies")


def mix(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Replicate each row, unchanged, according to its ``copies`` count from ``plan_mix``."""
    rows = with_struct_fields(
        pack_row(docs, measures=_document_metrics(config, key, source, size)),
        F.col("measures"),
    ).drop("measures")
    plan = _with_copies(rows, _compute_quotas(materialize(rows.drop("row")), config))
    return unpack_row(
        plan.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
    )


def _document_metrics(
    config: MixConfig, key: str, source: str, size: Column | None
) -> Column:
    """Build a struct of a document's source, size and uniform draw. ``origin`` wraps the source for null-safe joins."""
    return F.struct(
        F.struct(F.col(source).alias("source")).alias("origin"),
        F.greatest(word_count("text") if size is None else size, F.lit(0))
        .cast("bigint")
        .alias("size"),
        (uniform_from_hash(F.lit(config.seed), key) * _DRAW_BUCKETS).alias("lot"),
    )


def _with_copies(df: DataFrame, quotas: DataFrame) -> DataFrame:
    rounded_up = F.coalesce(F.col("lot") < F.col("cutoff"), F.lit(False)).cast("int")
    return lookup_join(df, quotas, ["origin", "size"]).withColumn(
        "copies", F.floor("rate") + rounded_up
    )


def _compute_quotas(metrics: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each cell's source totals, sampling ``rate`` and ``cutoff``. Documents that draw below the cutoff round up."""
    cells = metrics.groupBy("origin", "size").agg(F.count("*").alias("documents"))
    cells = materialize(
        cells.withColumn(
            "leverage", F.when(F.col("size") > 0, F.pow("size", config.length_power))
        )
    )
    cell_rates = lookup_join(
        cells,
        _solve_tilts(cells, _compute_source_targets(cells, config), config),
        ["origin"],
    ).select(
        "origin",
        "size",
        "documents",
        "source_size",
        "target",
        _rate(config).alias("rate"),
    )
    # A source has at most one cell per length, so the group size does not grow with its document count.
    rounded = map_groups(
        cell_rates,
        ["origin"],
        _round_cells,
        f"{cell_rates.schema.toNullable().toDDL()}, rounded_up bigint",
    )
    return materialize(_with_cutoffs(materialize(rounded.drop("documents")), metrics))


def _with_cutoffs(cells: DataFrame, metrics: DataFrame) -> DataFrame:
    """Convert each cell's ``rounded_up`` count into a ``cutoff`` without ranking its documents.

    Draws are counted in integer buckets, so the histogram stays small for any cell size. The cutoff is interpolated
    within the bucket that contains it. It is inexact only if that bucket has several draws, whose count bounds the error.
    """
    histogram = metrics.groupBy("origin", "size", F.floor("lot").alias("range")).agg(
        F.count("*").alias("lots")
    )
    count_below = F.sum("lots").over(
        Window.partitionBy("origin", "size").orderBy("range")
    ) - F.col("lots")
    cutoff = F.expr(
        "max(range + least((rounded_up - below) / lots, 1)) FILTER (WHERE below < rounded_up) AS cutoff"
    )
    buckets = lookup_join(
        histogram.withColumn("below", count_below), cells, ["origin", "size"]
    )
    return buckets.groupBy(*cells.drop("rounded_up").columns).agg(cutoff)


def _compute_source_targets(cells: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, and minimum, token-weighted mean and maximum leverage.

    Targets are ``min(supply, level * weight)``, found by water-filling. Assuming that only the first k sources to run
    out are exhausted never overestimates the level and is exact for some k, so the maximum over k is the true level.
    """
    tokens = F.col("size") * F.col("documents")
    sources = cells.groupBy("origin").agg(
        F.sum(tokens).alias("source_size"),
        F.min("leverage").alias("least"),
        F.try_divide(F.sum(tokens * F.col("leverage")), F.sum(tokens)).alias("mean"),
        F.max("leverage").alias("greatest"),
    )
    weighted = config.weigh(
        materialize(sources.withColumn("source", F.col("origin.source")))
    ).withColumns(
        {
            "weight": F.greatest("weight", F.lit(0.0)),
            "supply": F.col("source_size") * float(config.most_copies),
        }
    )
    supply = F.when(F.col("weight") > 0, F.col("supply")).otherwise(0.0)
    aggregates = {
        "corpus": group_total("source_size"),
        "weights": group_total("weight"),
        "weights_so_far": running_sum("weight"),
        "supply_so_far": running_sum(supply),
    }
    ordered = with_running_aggregates(
        weighted.withColumn("lasts", F.try_divide("supply", "weight")),
        [],
        ["lasts", "origin"],
        aggregates,
    )
    remaining_budget = (
        F.col("corpus") * config.budget - F.col("supply_so_far") + F.col("supply")
    )
    level_expr = F.max(remaining_budget / F.expr("weights - weights_so_far + weight"))
    [(level,)] = ordered.filter("weight > 0").agg(level_expr).collect()
    return weighted.withColumn(
        "target", F.least("supply", F.col("weight") * (level or 0.0))
    )


def _rate(config: MixConfig) -> Column:
    """Return the capped sampling rate, or 0 if tilt is null (source has no target) or leverage is null (cell has no tokens)."""
    return F.least(
        F.zeroifnull(F.exp(F.col("tilt") * F.col("leverage"))),
        F.lit(float(config.most_copies)),
    )


def _solve_tilts(cells: DataFrame, targets: DataFrame, config: MixConfig) -> DataFrame:
    """Solve for each source's ``tilt`` by Newton's method on the dual. Sources are disjoint, so the Hessian is diagonal.

    The cap on copies flattens the dual, which can make a step overshoot. The root is therefore bracketed by ``low``
    and ``high`` bounds with the same sign as the root, and a step outside them falls back to their geometric mean.
    """
    log_ratio = F.log(F.try_divide("target", "source_size"))
    bounds = log_ratio / F.col("least"), log_ratio / F.col("greatest")
    initial_tilt = F.when(F.col("target") >= F.col("supply"), float("inf")).otherwise(
        log_ratio / F.col("mean")
    )
    initial_state = (
        initial_tilt.alias("tilt"),
        F.least(*bounds).alias("low"),
        F.greatest(*bounds).alias("high"),
    )
    duals = materialize(
        targets.select("origin", "source_size", "target", *initial_state)
    )
    state_cols = duals.columns
    join = choose_join_strategy(duals)
    rate = _rate(config)
    expected_tokens = F.col("documents") * F.col("size") * rate
    gradient = (F.sum(expected_tokens) - F.col("target")).alias("gradient")
    curvature = F.sum(
        F.when(rate < config.most_copies, expected_tokens * F.col("leverage"))
    ).alias("curvature")
    for _ in range(_MAX_NEWTON_STEPS):
        derivatives = (
            join(cells, duals, ["origin"], "inner")
            .groupBy(*state_cols)
            .agg(gradient, curvature)
        )
        updated = materialize(_newton_step(derivatives))
        duals = updated.select(*state_cols)
        if updated.filter("NOT is_settled").isEmpty():
            return duals
    raise RuntimeError(f"the mix did not settle in {_MAX_NEWTON_STEPS} steps")


def _newton_step(derivatives: DataFrame) -> DataFrame:
    bracketed = derivatives.withColumns(
        {
            "is_settled": F.abs("gradient") <= F.col("target") * _TOLERANCE,
            "low": F.expr("if(gradient < 0, tilt, low)"),
            "high": F.expr("if(gradient > 0, tilt, high)"),
            "newton": F.expr("tilt - try_divide(gradient, curvature)"),
        }
    )
    next_tilt = F.expr(
        "if(newton > low AND newton < high, newton, sign(low) * sqrt(low * high))"
    )
    return bracketed.withColumn(
        "tilt", F.when(F.col("is_settled"), F.col("tilt")).otherwise(next_tilt)
    )


def _round_cells(cells: pa.Table) -> pa.Table:
    """Add ``rounded_up``, the number of documents whose rate is rounded up, to each cell of one source.

    Cells are processed in descending size order, each compensating as far as possible for the accumulated error.
    """
    cells = cells.sort_by([("size", "descending")])
    sizes, doc_counts, rates = (
        cells[name].to_numpy() for name in ("size", "documents", "rate")
    )
    residual = cells["target"][0].as_py() - float(np.sum(sizes * doc_counts * rates))
    rounded_up = np.zeros(len(cells), np.int64)
    for i in np.flatnonzero(rates % 1):
        residual += rates[i] % 1 * doc_counts[i] * sizes[i]
        rounded_up[i] = min(max(round(residual / sizes[i]), 0), doc_counts[i])
        residual -= rounded_up[i] * sizes[i]
    return cells.append_column("rounded_up", pa.array(rounded_up))
