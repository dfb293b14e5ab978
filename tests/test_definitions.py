"""Check that every query with a reference SQL definition returns the same result as that SQL."""

import importlib
import inspect
import pkgutil
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import run_reference_sql, diff_results, write_input_tables
from yenbook import plans
from yenbook.jobs.entries import apply_patches
from yenbook.jobs.statements import commit_staging
from yenbook.plans.definitions import has_definition
from yenbook.schemas import LEDGER_SCHEMA
from yenbook.sources.books import create_temp_store


def _all_queries() -> dict:
    packages = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    ]
    modules = [
        importlib.import_module(f"yenbook.plans.{package}.queries")
        for package in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }


QUERIES = {
    name: query for name, query in _all_queries().items() if has_definition(name)
}

# Queries with a separate code path for data too large to broadcast or sort in a single task.
SPLIT_AT_SCALE_QUERIES = [
    "account_assets",
    "account_running_balance",
    "already_loaded_rows",
    "amount_outliers",
    "closed_month_restatements",
    "commit_overwrites",
    "cross_rate_paths",
    "crypto_fifo_cost",
    "crypto_moving_average_cost",
    "double_booked_entries",
    "entry_listing",
    "entry_patch_clearing",
    "entry_version_history",
    "ledger_key_audit",
    "ledger_revalue",
    "manual_entry_load",
    "similar_statement_files",
    "statement_commit",
    "stored_rate_audit",
    "trade_day_valuation",
    "transfer_account_groups",
    "transfer_matching",
    "user_changes_apply",
]

# Queries that read timestamps or format numbers, and so could be affected by session configuration.
CONFIG_SENSITIVE_QUERIES = [
    "crypto_average_sync",
    "entry_valuation",
    "statement_dedupe",
    "stream_late_entries",
    "user_listing",
]


def _check(spark, folder: str, name: str) -> pa.Table:
    result = QUERIES[name](spark, folder).toArrow()
    assert diff_results(result, run_reference_sql(folder, name)) == ""
    return result


@pytest.fixture(scope="class")
def checks(request, spark, sample, awkward):
    """Run the class's selected checks in a thread pool, since one small query leaves most cores idle."""
    folders = {"sample": sample, "awkward": awkward}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            _check, spark, folders[case["tables"]], case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SPLIT_AT_SCALE_QUERIES)
def test_matches_reference_when_hot_keys_are_split(spark, awkward, as_if_huge, name):
    _check(spark, awkward, name)


class TestOnALedgerStoredByMonth:
    """Tests on a ledger partitioned by month, where small batches avoid shuffling unchanged entries."""

    @pytest.fixture
    def books(self, spark, awkward):
        store = create_temp_store(
            spark,
            awkward,
            "ledger",
            "staged_rows",
            "entry_patches",
            "fx_monthly",
            "crypto_monthly",
        )
        store.compact("ledger")
        return store

    @staticmethod
    def _check_ledger(store, folder: str, name: str) -> None:
        assert (
            diff_results(
                store.read("ledger").toArrow(),
                run_reference_sql(folder, name).select(list(LEDGER_SCHEMA)),
            )
            == ""
        )

    @pytest.mark.parametrize("is_huge", [False, True])
    def test_commit_staging_matches_reference(self, books, awkward, request, is_huge):
        if is_huge:
            request.getfixturevalue("as_if_huge")
        commit_staging(books)
        self._check_ledger(books, awkward, "statement_commit")

    @pytest.mark.parametrize(
        ("name", "clearing"),
        [("entry_patch_apply", False), ("entry_patch_clearing", True)],
    )
    def test_apply_patches_matches_reference(self, books, awkward, name, clearing):
        apply_patches(books, books.read("entry_patches"), clearing)
        self._check_ledger(books, awkward, name)

    def test_apply_patches_matches_reference_above_broadcast_threshold(
        self, books, awkward, as_if_huge
    ):
        apply_patches(books, books.read("entry_patches"))
        self._check_ledger(books, awkward, "entry_patch_apply")


@pytest.mark.parametrize("name", CONFIG_SENSITIVE_QUERIES)
def test_matches_reference_in_non_utc_time_zone_without_ansi_mode(
    spark, awkward, configure, name
):
    configure(
        {"spark.sql.session.timeZone": "Asia/Tokyo", "spark.sql.ansi.enabled": "false"}
    )
    _check(spark, awkward, name)


@pytest.mark.parametrize(
    "name", ["month_close", "rate_coverage", "transfer_account_groups"]
)
def test_matches_reference_on_empty_tables(spark, tmp_path, name):
    assert _check(spark, write_input_tables(tmp_path), name).num_rows == 0


def test_diff_results_detects_mismatches():
    result = pa.table({"key": [1, 2], "value": [0.5, None]})
    assert diff_results(result, result.take([1, 0])) == ""
    assert diff_results(result, result.slice(0, 1))
    assert diff_results(result, pa.table({"key": [1, 2], "value": [0.5, 0.0]}))
    assert diff_results(result, pa.table({"key": [1, 2], "value": [0.5001, None]}))
    assert diff_results(result, pa.table({"key": [1.0, 2.0], "value": [0.5, None]}))
