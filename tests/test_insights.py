"""Tests that compare approximate aggregates with exact results and evaluate models on held-out entries."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.stages import recorded_stages
from tests.support import connect_duckdb, table, sorted_tuples
from yenbook.jobs import models
from yenbook.operators import account_models, estimates, label_prediction
from yenbook.plans.definitions import definition
from yenbook.plans.insights import queries
from yenbook.session import BROADCAST_BYTES, BLOCKING_KEYS_PER_TASK
from yenbook.sources.books import create_temp_store
from yenbook.sources.tables import read_table

JULY, AUGUST = date(2025, 7, 1), date(2025, 8, 1)


@pytest.fixture
def long_tail(spark):
    """Return spending entries whose account and description cardinality far exceeds what the sketches track exactly."""
    df = table(spark, "ledger", [{"flow_type": "OUT"}]).withColumn(
        "id", F.explode(F.expr("sequence(1, 200000)"))
    )
    content = F.expr("string(if(id % 2 = 0, id, -floor(pow(id, 0.41))))")
    return df.repartition(5).withColumns(
        {"content": content, "account_name": F.expr("string(id % 150000)")}
    )


def test_active_accounts(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT period_name, view_name, count(*), count(DISTINCT account_name)
        FROM ledger, unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all']) AS p(period_name),
             unnest(['total', split_part(segment, '_', 1)]) AS v(view_name)
        WHERE segment IS NOT NULL AND account_name <> ''
        GROUP BY ALL ORDER BY ALL
        """)
    for actual, expected in zip(
        sorted_tuples(queries.approx_active_accounts(spark, folder)),
        exact.fetchall(),
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=0.03, abs=1
        )


def test_active_accounts_with_high_cardinality(long_tail):
    assert estimates.estimate_active_accounts(
        long_tail
    ).first().accounts == pytest.approx(150_000, rel=0.03)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT month_start, flow_type, list(jpy_amount ORDER BY jpy_amount) FROM ({definition("marked_entries")})
        WHERE sign <> 0 AND jpy_amount IS NOT NULL AND NOT is_transfer AND NOT is_deleted
        GROUP BY ALL ORDER BY ALL
        """)
    estimated = sorted_tuples(queries.approx_amount_quantiles(spark, folder))
    for actual, (month, flow, values) in zip(estimated, exact.fetchall(), strict=True):
        assert actual[:3] == (month, flow, len(values))
        for q, value in zip((0.5, 0.9, 0.99), actual[3:]):
            tolerance = 0.002 * len(values) + 1
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= q * len(values)
                <= bisect_right(values, value) + tolerance
            )


def _assert_payee_counts_within_tolerance(ledger_df) -> None:
    exact = Counter(
        content
        for flow, content in sorted_tuples(ledger_df, "flow_type", "content")
        if flow == "OUT" and content
    )
    total = exact.total()
    estimated = sorted_tuples(estimates.estimate_frequent_payees(ledger_df))
    frequent_payees = {
        content for content, count in exact.items() if count >= 0.002 * total
    }
    assert frequent_payees and frequent_payees <= {
        content for content, _, _ in estimated
    }
    for content, count, total_entries in estimated:
        assert total_entries == total and 0 <= count - exact[content] <= 0.0005 * total
        assert exact[content] >= 0.0015 * total


def test_frequent_payees(spark, folder):
    _assert_payee_counts_within_tolerance(read_table(spark, folder, "ledger"))


def test_frequent_payees_without_any_spending(spark):
    assert (
        estimates.estimate_frequent_payees(
            table(spark, "ledger", [{"content": "salary"}])
        ).collect()
        == []
    )


def test_frequent_payees_with_high_cardinality(long_tail):
    _assert_payee_counts_within_tolerance(long_tail)


@pytest.mark.parametrize(
    ("job", "report", "floor"),
    [
        (models.propose_categories, "category_accuracy", 0.7),
        (models.propose_segments, "segment_accuracy", 0.88),
    ],
)
def test_predictions_beat_baseline_on_holdout_set(spark, sample, job, report, floor):
    store = create_temp_store(spark, sample, "ledger")
    predictions = sorted_tuples(job(store, JULY))
    is_correct = [
        label == predicted
        for _, usage, label, predicted, _ in predictions
        if usage == "test"
    ]
    metrics = store.read(report).first()
    assert all(
        predicted is not None and 0 < confidence < 1
        for *_, predicted, confidence in predictions
    )
    assert metrics.accuracy == pytest.approx(np.mean(is_correct))
    assert metrics.accuracy > floor > metrics.baseline_accuracy


@pytest.mark.parametrize(
    ("query", "label"),
    [
        (queries.category_prediction, "category_id"),
        (queries.segment_prediction, "segment"),
    ],
)
def test_every_non_training_entry_gets_label_seen_in_training(
    spark, awkward, query, label
):
    entries = sorted_tuples(
        read_table(spark, awkward, "ledger"), "id", label, "trade_date"
    )
    train_labels = {
        entry_id: value
        for entry_id, value, day in entries
        if value is not None and day < JULY
    }
    expected = [
        (entry_id, "test" if value else "fill", value)
        for entry_id, value, _ in entries
        if entry_id not in train_labels
    ]
    predictions = sorted_tuples(query(spark, awkward))
    assert [prediction[:3] for prediction in predictions] == expected
    assert {prediction[3] for prediction in predictions} <= set(train_labels.values())


def test_holdout_labels_and_category_names_do_not_leak_into_predictions(spark, awkward):
    ledger_df = read_table(spark, awkward, "ledger")
    relabelled = F.when(F.col("trade_date") < JULY, F.col("category_id")).otherwise(
        F.col("id")
    )
    altered_df = ledger_df.withColumns(
        {
            "category_id": relabelled,
            "category_name": F.lit("x"),
            "category2_name": F.lit("y"),
        }
    )
    expected, actual = (
        sorted_tuples(
            label_prediction.predict_categories(df, JULY),
            "id",
            "predicted_id",
            "confidence",
        )
        for df in (ledger_df, altered_df)
    )
    assert expected == actual


def test_unseen_features_predict_majority_class_and_untrained_model_predicts_null(
    spark,
):
    train_rows = [
        {"trade_date": "2025-01-01", "segment": segment}
        for segment in ("personal", "personal", "corporate")
    ]
    ledger_df = table(
        spark,
        "ledger",
        [*train_rows, {"account_name": "new", "category_name": "new", "segment": None}],
    )
    assert sorted_tuples(label_prediction.predict_segments(ledger_df, JULY)) == [
        (4, "fill", None, "personal", 0.4)
    ]
    untrained_df = label_prediction.predict_segments(ledger_df, date(2020, 1, 1))
    assert (
        sorted_tuples(untrained_df, "predicted_segment", "confidence")
        == [(None, None)] * 4
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_rows_per_task_stay_bounded_with_many_features(
    spark, configure, broadcast_bytes
):
    configure(
        {
            BLOCKING_KEYS_PER_TASK: "2000",
            BROADCAST_BYTES: str(broadcast_bytes),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    payees = ["the north rail company", "a corner tea shop"]
    train_rows = [
        {"trade_date": "2025-01-01", "content": text, "category_id": n}
        for n, text in enumerate(payees)
    ]
    ledger_df = table(
        spark, "ledger", [*train_rows, *({"content": text} for text in payees * 2_500)]
    )
    predictions_df = label_prediction.predict_categories(ledger_df, JULY)
    with recorded_stages(spark) as stages:
        predictions = sorted_tuples(predictions_df, "id", "predicted_id", "confidence")
    assert predictions == [(i + 3, i % 2, 1 / 3) for i in range(5_000)]
    assert (
        max(
            stage.rows_received / stage.tasks
            for stage in stages
            if stage.rows_received > 20_000
        )
        < 2_500
    )


def test_clusters_are_compact_and_converged(spark, folder):
    accounts = sorted_tuples(queries.account_clusters(spark, folder))
    exact = connect_duckdb(folder).sql(f"""
        SELECT ln(count(*)), avg(ln(1 + abs(yen))), avg((sign = -1)::INT), avg((currency <> 'JPY')::INT),
               avg(is_transfer::INT)
        FROM ({definition("marked_entries")}) WHERE account_name <> '' GROUP BY account_name ORDER BY account_name
        """)
    features = np.array([row[1:6] for row in accounts])
    labels = np.array([row[6] for row in accounts])
    np.testing.assert_allclose(features, exact.fetchall())
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(6)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.97
    assert distances[labels, np.arange(len(labels))].sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize("names", [[], ["A", "B", ""]])
def test_clustering_handles_empty_input_and_identical_features(spark, names):
    clusters_df = account_models.cluster_accounts(
        table(spark, "ledger", [{"account_name": name} for name in names])
    )
    assert sorted_tuples(clusters_df, "account_name", "cluster_no") == [
        (name, 0) for name in names if name
    ]


def test_forecast_beats_naive_baseline(spark, sample):
    store = create_temp_store(spark, sample, "ledger")
    rows = sorted_tuples(
        models.forecast_spending(store, AUGUST),
        "actual_jpy",
        "naive_jpy",
        "forecast_jpy",
    )
    actual, naive, forecast = np.log1p(np.array(rows, dtype=float)).T
    errors = store.read("forecast_errors").first()
    assert errors[1:] == pytest.approx(
        [np.sqrt(np.mean((predicted - actual) ** 2)) for predicted in (forecast, naive)]
    )
    assert errors.forecast_error < 0.85 * errors.naive_error


def test_forecast_includes_actual_and_baseline_spending(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT account_name, month::DATE, sum(if(month_start = month, yen, 0)),
               sum(if(month_start = '2025-07-01', yen, 0))
        FROM ({definition("marked_entries")}), range(DATE '2025-08-01', DATE '2025-11-01', INTERVAL 1 MONTH) AS m(month)
        WHERE sign = -1 AND yen > 0 AND NOT is_transfer AND NOT is_deleted
        GROUP BY ALL HAVING min(trade_date) < '2025-08-01' ORDER BY ALL
        """)
    forecast = sorted_tuples(queries.outflow_forecast(spark, folder))
    assert [row[:4] for row in forecast] == exact.fetchall()
    assert all(0 <= row[4] < float("inf") for row in forecast)


def test_forecast_trains_only_on_data_before_cutoff(spark):
    spend_by_date = {
        "2025-06-01": 100,
        "2025-07-31": 100,
        "2025-07-02": -5,
        "2025-07-03": None,
        "2025-09-01": 9000,
    }
    entries = [
        {"flow_type": "OUT", "trade_date": day, "jpy_amount": amount}
        for day, amount in spend_by_date.items()
    ]
    new_account_entry = {
        "flow_type": "OUT",
        "account_name": "B",
        "trade_date": "2025-08-01",
        "jpy_amount": 1,
    }
    rows = sorted_tuples(
        account_models.forecast_spending(
            table(spark, "ledger", [*entries, new_account_entry]), AUGUST
        )
    )
    assert [row[0] for row in rows] == ["A"] * 3
    assert [row[2:] for row in rows] == [
        (actual, 100, pytest.approx(100)) for actual in (0, 9000, 0)
    ]
