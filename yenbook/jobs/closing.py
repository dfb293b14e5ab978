"""Month-end close: apply all pending changes, then refresh exchange rates, in one resumable run."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from yenbook.jobs.entries import apply_patches, load_requests
from yenbook.jobs.ledger_keys import KeyLookup
from yenbook.jobs.rates import sync_rates
from yenbook.jobs.statements import commit_staging
from yenbook.operators import dashboard
from yenbook.sources.books import Books, Replace, CommitStep


def close_books(
    books: Books,
    name: str,
    patches: DataFrame,
    requests: DataFrame,
    payloads: DataFrame,
    keys: KeyLookup | None = None,
) -> DataFrame:
    """Apply patches, commit staging, load manual entries and sync rates. Return a before/after dashboard comparison.

    Each job commits together with its step number under the close's ``name``, so rerunning with the same name
    resumes after the last completed job. Per-job row counts are written to ``close_report``.
    """
    jobs = (
        partial(_save_opening_dashboard, books),
        partial(apply_patches, books, patches, keys=keys),
        partial(commit_staging, books, keys=keys),
        partial(load_requests, books, requests, keys=keys),
        partial(sync_rates, books, payloads),
        partial(_save_close_results, books),
    )
    for step_number, job in enumerate(jobs):
        step = CommitStep(f"close {name}", step_number)
        if not books.has_taken(step):
            job(step=step)
    return books.read("close_dashboard")


def _save_opening_dashboard(books: Books, step: CommitStep) -> None:
    books.commit(
        step, opening_dashboard=Replace(dashboard.summary(books.read("ledger")))
    )


def _save_close_results(books: Books, step: CommitStep) -> None:
    counts_by_job = {
        "apply_patches": books.read("patch_report"),
        "commit_staging": books.read("commit_report").unpivot(
            [], None, "outcome", "rows"
        ),
        "load_requests": books.read("request_receipts").groupBy("status").count(),
        "sync_rates": books.read("sync_report").selectExpr(
            "'revalued'", "coalesce(sum(revalued), 0)"
        ),
    }
    reports = (
        df.toDF("outcome", "rows").selectExpr(f"'{job}' AS job", "*")
        for job, df in counts_by_job.items()
    )
    comparison = dashboard.compare_summaries(
        books.read("opening_dashboard"), dashboard.summary(books.read("ledger"))
    )
    books.commit(
        step,
        close_dashboard=Replace(comparison),
        close_report=Replace(reduce(DataFrame.unionByName, reports)),
    )
