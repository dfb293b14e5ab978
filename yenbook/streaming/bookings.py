"""Streaming writers for the ledger and its staging table.

Each micro-batch runs the regular batch job. Hashes and patch IDs must be retained indefinitely, which rules out
watermarks, so state lives in the table store. Every function returns a writer: set a trigger and start it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from yenbook.jobs.entries import apply_patches, load_requests
from yenbook.jobs.statements import load_uploads, stage_uploads
from yenbook.sources.books import Books
from yenbook.streaming.feeds import build_store_writer


def book_uploads(
    books: Books, uploads: DataFrame, name: str = "uploads"
) -> DataStreamWriter:
    """Commit CSV uploads as they arrive. The latest upload of a record wins, regardless of arrival order.

    Each upload source needs a unique ``name``, which identifies its checkpoint.
    """
    return build_store_writer(
        uploads,
        books,
        name,
        lambda batch_df, step: load_uploads(books, batch_df, step=step),
    )


def stage_arrivals(
    books: Books, uploads: DataFrame, name: str = "staging"
) -> DataStreamWriter:
    """Stage CSV uploads as they arrive, to be reviewed and committed separately."""
    return build_store_writer(
        uploads,
        books,
        name,
        lambda batch_df, step: stage_uploads(books, batch_df, step=step),
    )


def book_requests(books: Books, requests: DataFrame) -> DataStreamWriter:
    """Post each manual entry to the ledger exactly once, however often or late it is resent."""
    return build_store_writer(
        requests,
        books,
        "requests",
        lambda batch_df, step: load_requests(books, batch_df, step=step),
    )


def book_patches(books: Books, patches: DataFrame) -> DataStreamWriter:
    """Apply patches in order of their received time, handling late, out-of-order and duplicate delivery."""
    return build_store_writer(
        patches,
        books,
        "patches",
        lambda batch_df, step: apply_patches(books, batch_df, step=step),
    )
