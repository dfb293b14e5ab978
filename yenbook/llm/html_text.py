"""Extract visible text from HTML pages."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.llm.columns import pack_row
from yenbook.llm.html_layout import MAX_PADDING, visible_text
from yenbook.llm.html_tree import ParsedPage
from yenbook.llm.workers import split_batch
from yenbook.workers import map_batches

_PAGES_PER_BATCH = 512


def extract_text(
    pages: DataFrame, html: str = "html", most_padding: int | None = MAX_PADDING
) -> DataFrame:
    """Replace the HTML column with each page's ``title`` and visible ``text``, in one pass without a shuffle.

    All text a browser would display is kept, including navigation and footers. Scripts, styles, comments and content
    hidden by attributes or the page's CSS are dropped. Paragraphs and headings are separated by a blank line, list
    items get markers and indentation, and table cells are aligned in columns. Each run of added spaces is limited
    to ``most_padding``; pass ``None`` to align cells and indents of any width exactly.

    Pages are parsed in full, even if very long, truncated or misnested. Null HTML yields null text, and HTML with no
    visible content yields an empty string. A missing title is null. Duplicate rows are preserved, and empty input
    yields empty output. Other columns pass through, except that existing ``title`` or ``text`` columns are replaced.
    """
    passthrough_cols = [
        name
        for name in pages.columns
        if name.lower() not in (html.lower(), "title", "text")
    ]
    # Alias passthrough columns by position, since Arrow functions do not support every column name.
    aliased_cols = (
        F.col("row")[name].alias(f"column_{index}")
        for index, name in enumerate(passthrough_cols)
    )
    input_df = pack_row(pages, text=F.make_valid_utf8(html)).select(
        *aliased_cols, F.lit("").alias("title"), "text"
    )
    extract = partial(_extract_batch, most_padding=most_padding)
    return map_batches(input_df, extract, input_df.schema.toNullable().toDDL()).toDF(
        *passthrough_cols, "title", "text"
    )


def _extract_batch(
    batch: pa.RecordBatch, most_padding: int | None
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batch(batch, _PAGES_PER_BATCH):
        titles, texts = zip(
            *(_title_and_text(html, most_padding) for html in chunk["text"].to_pylist())
        )
        with_title = chunk.drop_columns(["title", "text"]).append_column(
            "title", pa.array(titles, pa.string())
        )
        yield with_title.append_column("text", pa.array(texts, pa.string()))


def _title_and_text(
    html: str | None, most_padding: int | None
) -> tuple[str | None, str | None]:
    if html is None:
        return None, None
    page = ParsedPage(html)
    return page.title, visible_text(page, most_padding)
