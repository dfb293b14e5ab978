"""Export reports as JSON Lines for consumers outside Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.functions.dates import format_month
from yenbook.operators import dashboard, periods
from yenbook.schemas import to_ddl
from yenbook.sources.books import Books, Replace
from yenbook.sources.files import replace_file
from yenbook.vocabulary import ANY_CURRENCY, ANY_SEGMENT


def export_dashboard(books: Books, output_dir: str | None = None) -> DataFrame:
    """Write one document per month to ``dashboard.json`` in ``output_dir``, then read them back and return them.

    ``output_dir`` defaults to ``exports`` under the store's root. Every export overwrites the same file,
    which stays small because its size is bounded by the number of months.
    """
    documents = dashboard.to_documents(dashboard.summary(books.read("ledger")))
    lines = sorted(
        line for (line,) in documents.select(F.to_json(F.struct("*"))).collect()
    )
    path = f"{output_dir or books.root + '/exports'}/dashboard.json"
    replace_file(books.spark, path, "".join(f"{line}\n" for line in lines).encode())
    return books.spark.read.schema(to_ddl(dashboard.DOCUMENT_SCHEMA)).json(
        path, mode="FAILFAST"
    )


def export_entry_screen(
    books: Books,
    month: str | None = None,
    segment: str = ANY_SEGMENT,
    currency: str = ANY_CURRENCY,
    exclude_transfer: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Write ``screen_summaries`` (one row per month) and ``screen_rows``, then read both back and return them.

    Entries are not nested in their monthly summary because they would not fit in a single document. Each
    export is a full snapshot in a new folder, listed by ``Books.folders``.
    """
    query_args = (books.read("ledger"), month, segment, currency, exclude_transfer)
    month_label = format_month("month_start").alias("month")
    summaries = periods.period_summary(*query_args).select(
        month_label,
        F.col("segment_filter").alias("segment"),
        F.col("currency_filter").alias("currency"),
        F.lit(exclude_transfer).alias("exclude_transfer"),
        F.struct(
            "in_jpy", "out_jpy", "total_jpy", "prev_total_jpy", "mom_diff_jpy"
        ).alias("summary"),
    )
    entries = (
        periods.list_entries(*query_args).select(month_label, "*").drop("month_start")
    )
    books.commit(screen_summaries=Replace(summaries), screen_rows=Replace(entries))
    return books.read("screen_summaries"), books.read("screen_rows")
