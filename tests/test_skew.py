"""Tests that skew-handling operators match naive implementations and balance work across partitions."""

import random
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import table, sorted_tuples
from yenbook.operators import running
from yenbook.operators import similar_files as near_files
from yenbook.operators.accounts import name_variants
from yenbook.operators.categories import totals_by_path
from yenbook.operators.components import find_component_roots
from yenbook.operators.joins import prefilter_by_batch_keys, lookup_join, upsert
from yenbook.operators.months import join_by_month
from yenbook.operators.similar_files import find_similar_files
from yenbook.session import BROADCAST_BYTES


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with about 50% of rows on one hot key, 10% null keys and many null values."""
    rng = random.Random(3)
    keys = ["hot"] * 5 + [None, *"abcd"]
    rows = [
        (rng.choice(keys), position, rng.choice([None, None, rng.randint(-9, 9)]))
        for position in range(2000)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "key string, place int, value int")


def _largest_partition_share(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_sliced_running_aggregates_match_window_functions(lopsided, as_if_huge):
    actual = running.with_running_aggregates(
        lopsided,
        ["key"],
        ["place"],
        {
            "number": running.position(),
            "total": running.running_sum("value"),
            "overall": running.group_total("value"),
            "latest": running.latest("value"),
            "earlier": running.latest("value", include_own=False),
            "next": running.following("place"),
        },
        {"lowest": running.preceding_min("total")},
    )
    ordered_window = Window.partitionBy("key").orderBy("place")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected = lopsided.select(
        "*",
        F.row_number().over(ordered_window).alias("number"),
        F.sum("value").over(ordered_window).alias("total"),
        F.sum("value").over(Window.partitionBy("key")).alias("overall"),
        F.last("value", True).over(ordered_window).alias("latest"),
        F.last("value", True).over(preceding_window).alias("earlier"),
        F.lead("place").over(ordered_window).alias("next"),
    ).withColumn("lowest", F.min("total").over(preceding_window))
    assert sorted_tuples(actual, *expected.columns) == sorted_tuples(expected)


def test_state_propagates_across_slices(lopsided, as_if_huge):
    steps = lopsided.fillna({"value": 5})
    actual = running.with_opening_state(
        steps, ["key"], ["place"], "state", F.abs("value") / 9, F.col("value")
    )
    expected_states = {}
    for key, _, value, state in sorted_tuples(actual, "key", "place", "value", "state"):
        assert state == pytest.approx(expected_states.get(key, 0))
        expected_states[key] = expected_states.get(key, 0) * abs(value) / 9 + value


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, lopsided, as_if_huge, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4)], "key string, label int"
    )
    expected = lopsided.join(lookup_df, "key", how)
    assert sorted_tuples(
        lookup_join(lopsided, lookup_df, ["key"], how), *expected.columns
    ) == sorted_tuples(expected)


def test_hot_key_is_split_across_partitions(spark, lopsided, as_if_huge, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, label int")
    assert _largest_partition_share(lopsided.join(lookup_df, "key", "left")) > 0.45
    assert _largest_partition_share(lookup_join(lopsided, lookup_df, ["key"])) < 0.3
    assert (
        _largest_partition_share(
            running.with_running_aggregates(
                lopsided, ["key"], ["place"], {"n": running.position()}
            )
        )
        < 0.3
    )


def test_duplicate_rows_with_unhashable_columns_are_split_across_partitions(
    spark, as_if_huge, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    columns = (
        "if(id % 3 = 0, -1, id) AS key",
        "map('a', 1) AS `odd.name`",
        "parse_json('[1]') AS extra",
    )
    joined = lookup_join(
        spark.range(3_000).selectExpr(*columns), spark.range(-1, 5).toDF("key"), ["key"]
    )
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 3_000
        and max(partition_sizes) < 600
        and joined.columns == ["key", "odd.name", "extra"]
    )


def test_join_by_month_allocates_partitions_in_proportion_to_row_count(
    spark, as_if_huge, configure
):
    configure({"spark.sql.shuffle.partitions": "64"})
    date_expr = (
        "add_months(DATE '2023-01-15', if(id % 3 = 0, 7, int(id % 35))) AS trade_date"
    )
    entries = spark.range(64_000).selectExpr("id", date_expr)
    changes = entries.where("id % 2 = 0").selectExpr(
        "id", "trunc(trade_date, 'month') AS ledger_month", "-id AS new"
    )
    joined = join_by_month(entries, changes)
    assert sorted_tuples(joined, "id", "new") == [
        (entry_id, None if entry_id % 2 else -entry_id) for entry_id in range(64_000)
    ]
    rows_per_file = (
        joined.groupBy(F.spark_partition_id().alias("task"), "trade_date")
        .count()
        .toPandas()
    )
    assert (
        rows_per_file.groupby("task")["count"].sum().max() < 1.2 * 1_000
        and len(rows_per_file) < 64 + 35
    )


def test_rows_with_identical_timestamps_are_split_across_partitions(
    lopsided, as_if_huge, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = lopsided.withColumn(
        "at", F.lit("2025-07-01T00:00:00.123456Z").cast("timestamp")
    )
    assert (
        _largest_partition_share(running.with_sequential_ids(df, ["at", "place"], 0))
        < 0.5
    )


def test_month_with_many_category_paths_is_split_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    entries = [
        {"category_name": str(i), "flow_type": "OUT", "jpy_amount": 2}
        for i in range(500)
    ]
    totals = totals_by_path(table(spark, "ledger", entries))
    assert sorted_tuples(totals, "out_share") == [(1 / 500,)] * 500
    assert _largest_partition_share(totals) < 0.5


@pytest.mark.parametrize(("broadcast_bytes", "picked"), [(10_000, 3), (500, 3), (0, 5)])
def test_batch_key_prefilter_keeps_each_matching_row_once(
    spark, configure, broadcast_bytes, picked
):
    configure({BROADCAST_BYTES: str(broadcast_bytes)})
    matches = sorted_tuples(
        prefilter_by_batch_keys(
            spark.range(6), spark.range(1, 9, 2).union(spark.range(5, 6)), "id"
        )
    )
    assert len(matches) == len(set(matches)) == picked and {(1,), (3,), (5,)} <= set(
        matches
    )


def test_account_with_many_name_variants_is_split_across_partitions(
    spark, as_if_huge, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    spellings = [f"a{' ' * width}b" for width in range(600)]
    names = [*spellings, "Ａb", "Ａb", "alone", "", " "]
    variants = name_variants(
        table(spark, "ledger", [{"account_name": name} for name in names])
    )
    assert sorted_tuples(variants) == sorted(
        [("Ａb", "ab", "Ａb", 2), *((name, "ab", "Ａb", 1) for name in spellings)]
    )
    assert _largest_partition_share(variants) < 0.3


def test_upsert_overwrites_existing_value_with_null(spark):
    stored = spark.createDataFrame([(1, "old"), (2, "old")], "key int, value string")
    batch = spark.createDataFrame([(2, None), (3, None)], "key int, value string")
    assert sorted_tuples(upsert(stored, batch, ["key"])) == [
        (1, "old", "kept"),
        (2, None, "updated"),
        (3, None, "inserted"),
    ]


def test_connected_components_of_long_chains_and_star_graph(spark):
    shuffled_nodes = random.Random(5).sample(range(1000, 1300), 300)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2300, n) for n in range(2000, 2301)),
    ]
    roots = find_component_roots(
        spark.createDataFrame(edges, "one int, other int"), "one", "other"
    )
    nodes = {node for edge in edges for node in edge}
    assert sorted_tuples(roots) == sorted(
        (node, node // 1000 * 1000) for node in nodes if node % 1000
    )


@pytest.mark.parametrize("min_percent", [50, 80])
def test_similar_files_match_brute_force_jaccard(spark, min_percent):
    rng = random.Random(11)
    files = {
        f"{n:03}.csv": {int(rng.expovariate(0.25)) for _ in range(rng.randint(1, 30))}
        for n in range(150)
    }
    rows = [
        {"source_file": name, "amount": record}
        for name, records in files.items()
        for record in records
    ]
    expected = [
        (file_a, file_b, len(files[file_a] & files[file_b]))
        for file_a, file_b in combinations(files, 2)
        if len(files[file_a] & files[file_b]) * 100
        >= len(files[file_a] | files[file_b]) * min_percent
    ]
    actual = find_similar_files(table(spark, "staged_rows", rows), min_percent)
    assert (
        expected
        and sorted_tuples(actual, "file_a", "file_b", "shared_records") == expected
    )


def test_frequent_records_generate_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(5)
    candidate_counts = []
    original_overlaps = near_files._overlaps
    monkeypatch.setattr(
        near_files,
        "_overlaps",
        lambda *dfs: candidate_counts.append(dfs[0].count()) or original_overlaps(*dfs),
    )
    rows = [
        {"source_file": str(n), "amount": record}
        for n in range(2_000)
        for record in rng.sample(range(60), 10)
    ]
    assert (
        find_similar_files(table(spark, "staged_rows", rows)).isEmpty()
        and candidate_counts[0] < 2_000
    )
