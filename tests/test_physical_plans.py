"""Tests for physical plan properties that affect performance on a large ledger."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from yenbook.plans.audits import queries as audits
from yenbook.plans.entries import queries as entries
from yenbook.plans.holdings import queries as holdings
from yenbook.plans.rates import queries as rates
from yenbook.plans.reports import queries as reports
from yenbook.plans.statements import queries as statements
from yenbook.sources.payloads import coin_ticks, fiat_quotes, unusable_payloads
from yenbook.sources.statements import parse_uploads
from yenbook.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        plan_text = capsys.readouterr().out
        assert not re.search("Python|CartesianProduct|NestedLoop", plan_text)
        return plan_text

    return explain


@pytest.fixture
def plans_run(spark, sample, as_if_huge, monkeypatch):
    """Capture the physical plans of a query's writes and result, using the large-table code paths."""
    dfs, original_write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: dfs.append(self._df) or original_write(self, path),
    )

    def capture_plans(query) -> list:
        dfs.append(query(spark, sample))
        plans = (df._jdf.queryExecution().executedPlan() for df in dfs)
        return [
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
            for plan in plans
        ]

    return capture_plans


def _count_ledger_shuffles(node, shuffles_above: int = 0) -> int:
    """Count the shuffles downstream of scans that read full ledger rows."""
    children = [node.children().apply(i) for i in range(node.children().size())]
    if not children:
        return shuffles_above * (
            {"id", "source", "memo"} <= set(node.schema().fieldNames())
        )
    return sum(
        _count_ledger_shuffles(child, shuffles_above + (node.nodeName() == "Exchange"))
        for child in children
    )


def _ledger_scans(plan_text: str) -> list[str]:
    return [node for node in plan_text.split("\n\n") if "ledger.parquet" in node]


@pytest.mark.parametrize(
    "report",
    [
        reports.dashboard_summary,
        reports.period_summary,
        reports.flow_breakdown,
        reports.gross_totals,
        reports.account_month_over_month,
        reports.category_path_totals,
    ],
)
def test_report_scans_ledger_once_with_column_pruning(spark, sample, plan, report):
    plan_text = plan(report(spark, sample))
    [scan] = _ledger_scans(plan_text)
    assert (
        "content" not in scan and "source_hash" not in scan and "Join" not in plan_text
    )


def test_month_filter_is_pushed_down(spark, sample, plan):
    [scan] = _ledger_scans(plan(reports.dashboard_summary(spark, sample, "2025-07")))
    assert (
        "GreaterThanOrEqual(trade_date,2025-06-01), LessThanOrEqual(trade_date,2025-07-31)"
        in scan
    )


def test_rate_lookup_does_not_shuffle_ledger(spark, sample, plan):
    plan_text = plan(audits.valuation_audit(spark, sample))
    shuffles = [
        node for node in plan_text.split("\n\n") if re.match(r"\(\d+\) Exchange", node)
    ]
    assert "BroadcastHashJoin" in plan_text and not any(
        "jpy_amount" in shuffle for shuffle in shuffles
    )


@pytest.mark.parametrize(
    "merge",
    [
        statements.statement_commit,
        entries.entry_patch_apply,
        entries.entry_patch_clearing,
        entries.category_backfill,
    ],
)
def test_large_merge_shuffles_ledger_once(plans_run, merge):
    *write_plans, result_plan = plans_run(merge)
    assert (
        sum(map(_count_ledger_shuffles, write_plans)) == 1
        and "Exchange" not in result_plan.toString()
    )


def test_sliced_median_ranks_rows_once(plans_run):
    assert (
        max(
            plan.toString().count("- Exchange")
            for plan in plans_run(audits.amount_outliers)
        )
        <= 4
    )


def test_crypto_moving_average_cost_uses_two_arrow_passes(plans_run):
    assert (
        sum(
            plan.toString().count("MapInArrow")
            for plan in plans_run(holdings.crypto_moving_average_cost)
        )
        == 2
    )


def test_preview_applies_partial_limit_before_shuffle(spark, sample, plan):
    assert re.search(
        r"row_number\(\), 3, Partial", plan(statements.staging_preview(spark, sample))
    )


@pytest.mark.parametrize("read", [fiat_quotes, coin_ticks, unusable_payloads])
def test_payload_is_parsed_once(spark, sample, plan, read):
    assert (
        plan(read(read_table(spark, sample, "rate_payloads"))).count("parseJson") == 1
    )


@pytest.mark.parametrize("read", [fiat_quotes, coin_ticks, unusable_payloads])
def test_fallback_json_parser_runs_once(spark, sample, plan, read):
    assert (
        plan(read(read_table(spark, sample, "rate_payloads"))).count("from_json") == 1
    )


@pytest.mark.parametrize("extract", [rates.fx_quote_extract, rates.coin_tick_extract])
def test_extract_parses_payloads_once_without_shuffle(
    spark, sample, monkeypatch, extract
):
    def with_plan_capture(write):
        def wrapper(self, *args):
            plans.append(self._df._jdf.queryExecution().executedPlan().toString())
            write(self, *args)

        return wrapper

    plans = []
    monkeypatch.setattr("yenbook.frames.count_inputs", lambda df: 10_000)
    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    extract(spark, sample)
    [parse_plan] = [plan_text for plan_text in plans if "parseJson" in plan_text]
    assert parse_plan.count("parseJson") == 1 and "Exchange" not in parse_plan


def test_cleaning_uses_no_python_udfs(spark, sample, plan):
    plan(parse_uploads(read_table(spark, sample, "statement_files")))
    plan(entries.entry_valuation(spark, sample))


@pytest.mark.parametrize(
    "query",
    [
        entries.entry_valuation,
        entries.entry_missing_fields,
        entries.entry_patch_outcomes,
        statements.statement_valuation,
        statements.statement_dedupe,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, sample, configure, capsys, query
):
    configure({"spark.sql.adaptive.enabled": "false"})
    query(spark, sample).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
