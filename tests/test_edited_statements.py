"""Check parsing of hand-edited uploads against a character-by-character reference CSV parser."""

import re
import unicodedata
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import table, sorted_tuples
from yenbook.operators.upload_checks import review_uploads
from yenbook.plans.statements.queries import edited_statement_review
from yenbook.sources.statements import RECORD_COLUMNS, parse_uploads
from yenbook.sources.tables import read_table, table_path
from yenbook.vocabulary import HEADER_ALIASES

INTEGER_DIGITS = {"amount": 12, "rate": 12, "jpy_amount": 16}


def read_lines(body: str) -> tuple[list[list[str]], bool]:
    """Return the CSV rows before the first parse error, including the header, and whether the file is valid."""
    lines, cells, cell, state = [], [], "", "plain"
    for char in body.removeprefix("\N{BYTE ORDER MARK}") + "\n":
        if state == "quoted":
            state, cell = ("closed", cell) if char == '"' else (state, cell + char)
        elif char == '"' and state == "closed":
            state, cell = "quoted", cell + char
        elif char == '"' and state == "plain" and not cell.strip():
            state, cell = "quoted", ""
        elif char == ",":
            cells = [*cells, cell.strip()]
            cell = ""
            state = "plain"
        elif char in "\r\n":
            if cells or cell.strip() or state != "plain":
                if lines and len(cells) + 1 != len(lines[0]):
                    return lines, False
                lines.append([*cells, cell.strip()])
            cells, cell, state = [], "", "plain"
        elif state == "plain" and char != '"':
            cell += char
        elif char.isspace():
            state = "padded"
        else:
            return lines, False
    return lines, state != "quoted"


def read_number(cell: str | None, integer_digits: int) -> Decimal | None:
    cleaned = re.sub(r"[^0-9.-]", "", unicodedata.normalize("NFKC", cell or ""))
    if not re.fullmatch(r"-?\d+(\.\d+)?", cleaned):
        return None
    number = Decimal(cleaned).quantize(
        Decimal("1e-8"), ROUND_HALF_UP, Context(prec=len(cleaned) + 9)
    )
    return number if abs(number) < 10**integer_digits else None


def read_record(header: list[str], cells: list[str]) -> tuple:
    cells_by_header = dict(zip(header, cells))
    fields = {
        field: next(filter(None, map(cells_by_header.get, aliases)), None)
        for field, aliases in HEADER_ALIASES.items()
    }
    fields["flow_type"] = (fields["flow_type"] or "IN").upper()
    fields["currency"] = fields["currency"] and fields["currency"].upper()
    return tuple(
        (
            fields
            | {
                name: read_number(fields[name], digits)
                for name, digits in INTEGER_DIGITS.items()
            }
        ).values()
    )


@pytest.fixture(scope="module")
def read_by_hand(sample) -> dict[int, tuple[list[list[str]], bool]]:
    uploads = (
        pq.read_table(table_path(sample, "edited_statement_files"))
        .sort_by("upload_id")
        .to_pylist()
    )
    return {upload["upload_id"]: read_lines(upload["body"]) for upload in uploads}


def test_valid_uploads_match_reference_parser(spark, sample, read_by_hand):
    parsed_df = parse_uploads(
        read_table(spark, sample, "edited_statement_files")
    ).filter("row_num IS NOT NULL")
    expected = [
        (upload_id, row_num, *read_record(lines[0], cells))
        for upload_id, (lines, is_valid) in read_by_hand.items()
        if is_valid
        for row_num, cells in enumerate(lines[1:], 1)
    ]
    assert (
        expected and sorted_tuples(parsed_df, "upload_id", *RECORD_COLUMNS) == expected
    )


def test_review_reports_record_count_and_first_error_per_upload(
    spark, sample, read_by_hand
):
    review_df = edited_statement_review(spark, sample)
    first_errors = [
        (upload_id, len(lines))
        for upload_id, (lines, is_valid) in read_by_hand.items()
        if not is_valid
    ]
    record_counts = [
        (upload_id, len(lines[1:]) * is_valid)
        for upload_id, (lines, is_valid) in read_by_hand.items()
    ]
    assert (
        first_errors
        and sorted_tuples(
            review_df.filter("verdict = 'rejected'"), "upload_id", "first_row_num"
        )
        == first_errors
    )
    assert sorted_tuples(review_df, "upload_id", "records") == record_counts


def test_review_assigns_expected_verdicts(spark):
    # The errors in these files are synthetic.
    bodies = [
        'amount,rate\r "¥1,200" ,1.5\r-3,',
        'amount,rate\n1,2\n▲500,五百\n3百万円,\n"1.234,56",',
        "amount,rate\n▲1,2\n3\n",
        'amo"unt\n1',
        " \namount\n",
        "",
    ]
    review_df = review_uploads(
        table(spark, "statement_files", [{"body": body} for body in bodies])
    )
    assert sorted_tuples(review_df.drop("source_file")) == [
        (1, "ready", None, None, 2, 0, 0, 0, 0),
        (2, "doubtful", None, 2, 4, 1, 1, 1, 1),
        (3, "rejected", "cell_count", 2, 0, 0, 0, 0, 0),
        (4, "rejected", "broken_quoting", 0, 0, 0, 0, 0, 0),
        (5, "empty", None, None, 0, 0, 0, 0, 0),
        (6, "empty", None, None, 0, 0, 0, 0, 0),
    ]
