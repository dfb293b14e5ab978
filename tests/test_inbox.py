"""Tests that ingestion accounts for every statement file in a folder. All data, including corrupt files, is synthetic."""

import os
import random
import subprocess
import sys
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import table, sorted_tuples
from yenbook.jobs.statements import load_uploads
from yenbook.operators.upload_checks import header_usage, upload_rejections
from yenbook.session import MAX_RECORD_BYTES, MAX_UPLOAD_BYTES
from yenbook.sources import listings
from yenbook.sources.arrivals import ArrivalReader
from yenbook.sources.books import Books
from yenbook.sources.file_parts import split_files, with_bodies
from yenbook.sources.inbox import read_statement_folder, stream_statement_folder
from yenbook.sources.statements import RECORD_COLUMNS, parse_uploads
from yenbook.sources.tables import table_path
from yenbook.streaming.bookings import book_uploads, stage_arrivals
from yenbook.streaming.feeds import catch_up

STATEMENT = "date,category2\n2025-07-01,資金移動\n"
FILES = {
    "_a 1%.csv": STATEMENT.encode(),
    ".b.csv": STATEMENT.encode(),
    "_dir/c.csv": STATEMENT.encode(),
    "_month=7/deeper/d[1].csv": STATEMENT.encode(),
    "empty.csv": b"",
    "huge.csv": (STATEMENT + "2025-07-01,資金移動\n" * 19).encode(),
    "huge_ragged.csv": (STATEMENT * 10 + "2025-07-01").encode(),
    "shift_jis.csv": STATEMENT.encode("shift_jis"),
    "_notes.txt": STATEMENT.encode(),
}
EXPECTED_OUTCOMES = [
    (".b.csv", "loaded", 1),
    ("_a 1%.csv", "loaded", 1),
    ("c.csv", "loaded", 1),
    ("d[1].csv", "loaded", 1),
    ("empty.csv", "empty", 0),
    ("huge.csv", "loaded", 20),
    ("huge_ragged.csv", "rejected", 0),
    ("shift_jis.csv", "rejected", 0),
]
EXPECTED_REJECTIONS = [
    ("huge_ragged.csv", "cell_count", 20),
    ("shift_jis.csv", "bad_encoding", None),
]


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def _land_files(inbox: Path, contents: dict[str, bytes]) -> None:
    """Write each file to a temporary path, then move it into the inbox atomically."""
    for name, content in contents.items():
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox.parent / "draft").write_bytes(content)
        (inbox.parent / "draft").replace(inbox / name)


def _collect_rejections(rejected_df) -> list[tuple]:
    return sorted_tuples(rejected_df, "source_file", "reject_reason", "faulty_row_num")


@pytest.mark.parametrize("as_stream", [False, True])
def test_hidden_empty_huge_and_misencoded_files_are_all_reported(
    spark, tmp_path, inbox, configure, as_stream
):
    configure({MAX_UPLOAD_BYTES: "100"})
    store = Books(spark, tmp_path / "books")
    _land_files(inbox, FILES)
    if as_stream:
        for _ in range(2):
            catch_up(
                book_uploads(
                    store, stream_statement_folder(spark, inbox, tmp_path / "spool")
                )
            )
    else:
        load_uploads(store, read_statement_folder(spark, inbox))
    assert (
        sorted_tuples(store.read("upload_report"), "source_file", "status", "inserted")
        == EXPECTED_OUTCOMES
    )
    assert _collect_rejections(store.read("rejected_uploads")) == EXPECTED_REJECTIONS
    assert sorted_tuples(store.read("ledger"), "category2_name") == [("資金移動",)] * 24


@pytest.mark.parametrize(
    ("stream", "report"),
    [(stage_arrivals, "staged_uploads"), (book_uploads, "loaded_uploads")],
)
def test_running_stream_reports_each_new_file_exactly_once(
    spark, tmp_path, inbox, configure, stream, report
):
    configure({MAX_UPLOAD_BYTES: "100"})
    store = Books(spark, tmp_path / "books")
    query = stream(
        store, stream_statement_folder(spark, inbox, tmp_path / "spool")
    ).start()
    try:
        query.processAllAvailable()
        _land_files(inbox, FILES)
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        EXPECTED_OUTCOMES
    )
    assert (
        sorted_tuples(store.read(report), "source_file", "status", "staged")
        == EXPECTED_OUTCOMES
    )
    assert _collect_rejections(store.read("rejected_uploads")) == EXPECTED_REJECTIONS
    assert sorted_tuples(store.read(report), "upload_id") == sorted_tuples(
        read_statement_folder(spark, inbox), "upload_id"
    )


def test_interrupted_stream_resumes_in_bounded_batches(
    spark, tmp_path, inbox, stopped_at_commit
):
    def run_stream() -> None:
        catch_up(
            stage_arrivals(
                store,
                stream_statement_folder(
                    spark, inbox, tmp_path / "spool", files_per_batch=2
                ),
            )
        )

    store = Books(spark, tmp_path / "books")
    _land_files(inbox, {f"{i}.csv": STATEMENT.encode() for i in range(5)})
    with stopped_at_commit(2):
        run_stream()
    assert store.read("staged_rows").count() == 2
    run_stream()
    assert sorted_tuples(store.read("staged_rows"), "source_file") == [
        (f"{i}.csv",) for i in range(5)
    ]
    assert len(store.folders("staged_uploads")) == 3


def test_stream_runs_outside_repo_without_pythonpath(tmp_path, inbox):
    _land_files(inbox, {"a.csv": b""})
    script = f"""
import sys
sys.path.insert(0, {str(Path(__file__).parents[1])!r})
from yenbook.session import build_session
from yenbook.sources.inbox import stream_statement_folder
spark = build_session("local[1]")
writer = stream_statement_folder(spark, {inbox.name!r}, "spool").writeStream.format("memory").queryName("seen")
writer.trigger(availableNow=True).start().awaitTermination()
print(spark.table("seen").first().source_file)
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        capture_output=True,
    )
    assert result.stdout.split()[-1:] == [b"a.csv"], result.stderr[-2_000:]


def test_nested_directories_add_no_listing_calls_or_arrow_chunks(inbox, monkeypatch):
    names = [f"{'_.'[i % 2]}{i % 20}/{i}/a {i}%.csv" for i in range(600)] + ["top.csv"]
    _land_files(
        inbox,
        {
            **dict.fromkeys(names, b"xy"),
            "_0/notes.txt": b"",
            "_0/folder.csv/notes.txt": b"",
        },
    )
    resolve_calls = []
    original_resolve = listings.resolve
    monkeypatch.setattr(
        listings,
        "resolve",
        lambda folder: resolve_calls.append(folder) or original_resolve(folder),
    )
    listing = listings.list_files_in_process(f"file:{inbox}", "*.csv")
    expected = [
        (f"file:{inbox}/{name}", 2, (inbox / name).stat().st_mtime_ns // 10**6)
        for name in names
    ]
    assert sorted(zip(*listing.to_pydict().values())) == sorted(expected)
    assert len(resolve_calls) == 21 and listing["location"].num_chunks <= 21


def test_reader_logs_oldest_files_first_and_reprocesses_replaced_files(tmp_path, inbox):
    def create_reader() -> ArrivalReader:
        return ArrivalReader(
            f"file:{inbox}",
            f"file:{tmp_path}/log",
            "*.csv",
            files_per_batch=3,
            bytes_per_batch=10,
        )

    for age, (name, size) in enumerate(
        {"e": 1, "d": 1, "c": 30, "b": 4, "a": 6}.items()
    ):
        _land_files(inbox, {f"{name}.csv": b"x" * size})
        os.utime(inbox / f"{name}.csv", (100 - age, 100 - age))
    assert create_reader().latestOffset() == {"batches": 1}
    reader = create_reader()
    assert [reader.latestOffset()["batches"] for _ in range(3)] == [2, 3, 3]
    _land_files(inbox, {"a.csv": b"y" * 6})
    batches = map(
        create_reader().read,
        reader.partitions(reader.initialOffset(), reader.latestOffset()),
    )
    names = [
        [Path(path).stem for chunk in batch for path in chunk["location"].to_pylist()]
        for batch in batches
    ]
    assert names == [["a", "b"], ["c"], ["d", "e"], ["a"]]


def test_reader_evicts_removed_files_from_state(tmp_path, inbox, monkeypatch):
    def create_reader() -> ArrivalReader:
        return ArrivalReader(
            f"file:{inbox}",
            f"file:{tmp_path}/log",
            "*.csv",
            files_per_batch=1,
            bytes_per_batch=10,
        )

    monkeypatch.setattr("yenbook.sources.arrivals._LOGGED_FILES_PER_READ", 3)
    reader = create_reader()
    for i in range(10):
        _land_files(inbox, {f"{i}.csv": b"x"})
        assert (
            reader.latestOffset() == {"batches": i + 1} and reader._known.num_rows <= 2
        )
        if i:
            (inbox / f"{i}.csv").rename(inbox / f"{i}.archived")
    assert create_reader().latestOffset() == {"batches": 10}
    _land_files(inbox, {"new.csv": b"x"})
    reader = create_reader()
    assert [reader.latestOffset()["batches"] for _ in range(2)] == [11, 11]


@pytest.mark.parametrize(
    ("stream", "report"),
    [(stage_arrivals, "staged_uploads"), (book_uploads, "loaded_uploads")],
)
def test_removed_and_restored_file_is_ingested_once(
    spark, tmp_path, inbox, stream, report
):
    store = Books(spark, tmp_path / "books")
    _land_files(inbox, {"a.csv": STATEMENT.encode()})
    query = stream(
        store, stream_statement_folder(spark, inbox, tmp_path / "spool")
    ).start()
    try:
        query.processAllAvailable()
        for old_name, new_name in [("a.csv", "a.archived"), ("a.archived", "a.csv")]:
            (inbox / old_name).rename(inbox / new_name)
            for _ in range(2):
                query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_tuples(store.read(report), "source_file", "staged") == [("a.csv", 1)]
    assert store.read("staged_rows").count() + store.read("ledger").count() == 1


def test_partially_written_file_is_deferred_until_quiet_period_elapses(
    spark, tmp_path, inbox
):
    def stage_and_collect() -> list[tuple]:
        catch_up(
            stage_arrivals(
                store,
                stream_statement_folder(
                    spark, inbox, tmp_path / "spool", quiet_seconds=600
                ),
            )
        )
        return sorted_tuples(store.read("staged_rows"), "source_file", "amount")

    def write_statement(name: str, amount: str, age: int) -> None:
        (inbox / name).write_text(f"date,amount\n2025-07-01,{amount}")
        os.utime(inbox / name, (time.time() - age,) * 2)

    store = Books(spark, tmp_path / "books")
    write_statement("slow.csv", "12", age=0)
    write_statement("wrong_clock.csv", "5", age=-86_400)
    assert stage_and_collect() == [("wrong_clock.csv", 5)]
    write_statement("slow.csv", "1200", age=601)
    assert stage_and_collect() == [("slow.csv", 1200), ("wrong_clock.csv", 5)]


def _random_csv_bodies(count: int) -> list[str]:
    rng = random.Random(7)
    cells = ["", "a", "円", ' "b,\r\n" ', '"""\n\n"""', "﻿", '"\r"']
    corruptions = ['"', ",", 'x"y"', *[""] * 40]
    line_endings = ["\n", "\r\n", "\r", "\n　 \n\n"]
    lines = [
        ",".join(rng.choices(cells, k=2))
        + rng.choice(corruptions)
        + rng.choice(line_endings)
        for _ in range(500)
    ]
    headers = ["memo,内容\n", "﻿\r\n \n\n\n\n\n\n\n\n\nmemo,内容\r", "\n" * 30]
    return [
        rng.choice(headers) + "".join(rng.choices(lines, k=rng.randrange(9))).rstrip()
        for _ in range(count)
    ]


@pytest.mark.parametrize("part_bytes", [3, 64])
def test_split_and_unsplit_files_yield_same_rows_and_errors(
    spark, sample, inbox, configure, part_bytes
):
    edited_bodies = pq.read_table(table_path(sample, "edited_statement_files"))[
        "body"
    ].to_pylist()
    bodies = {
        f"{i}.csv": body
        for i, body in enumerate(
            _random_csv_bodies(150) + edited_bodies[: 4 * part_bytes]
        )
    }
    _land_files(inbox, {name: body.encode() for name, body in bodies.items()})
    configure({MAX_UPLOAD_BYTES: str(part_bytes)})
    unsplit_df = table(
        spark,
        "statement_files",
        [{"source_file": name, "body": body} for name, body in bodies.items()],
    )
    split_df = read_statement_folder(spark, inbox)
    columns = ("source_file", "upload_fault", "faulty_row_num", *RECORD_COLUMNS)
    expected = sorted_tuples(parse_uploads(unsplit_df), *columns)
    assert sorted_tuples(parse_uploads(split_df), *columns) == expected
    assert {error for _, error, *_ in expected} == {
        None,
        "broken_quoting",
        "cell_count",
    }
    usage_columns = ("header", "uploads", "records")
    assert sorted_tuples(header_usage(split_df), *usage_columns) == sorted_tuples(
        header_usage(unsplit_df), *usage_columns
    )


def test_large_file_is_split_evenly_across_partitions(spark, inbox, configure):
    configure({MAX_UPLOAD_BYTES: "1000"})
    _land_files(inbox, {"large.csv": b"amount,memo\n" + b'1,"two\nlines"\n' * 20_000})
    splits_df = with_bodies(split_files(read_statement_folder(spark, inbox)))
    sizes = [
        size
        for _, size in splits_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("body")))
        .collect()
    ]
    assert sum(sizes) == (inbox / "large.csv").stat().st_size
    assert (
        len(sizes) == spark.sparkContext.defaultParallelism
        and max(sizes) - min(sizes) < 3_000
    )


def test_file_read_errors_are_reported_as_rejections(spark, inbox, configure):
    configure({MAX_UPLOAD_BYTES: "20", MAX_RECORD_BYTES: "100"})
    valid_csv = b"memo\n" + b"a\n" * 30
    contents = {
        "fits.csv": valid_csv + b'"' + b"\n" * 97 + b'"\n' + valid_csv,
        "long.csv": valid_csv + b'"' + b"\n" * 200 + b'"\n' + valid_csv,
        "open.csv": valid_csv + b'"' + valid_csv * 9,
        "late_byte.csv": valid_csv + b"\xff",
        "grown.csv": valid_csv,
        "gone.csv": b"memo",
    }
    _land_files(inbox, contents)
    uploads_df = read_statement_folder(spark, inbox)
    _land_files(inbox, {"grown.csv": valid_csv * 2})
    (inbox / "gone.csv").rename(inbox / "gone.txt")
    assert _collect_rejections(upload_rejections(uploads_df)) == [
        ("gone.csv", "changed", None),
        ("grown.csv", "changed", None),
        ("late_byte.csv", "bad_encoding", None),
        ("long.csv", "too_large", 31),
        ("open.csv", "broken_quoting", 31),
    ]


def test_empty_folder_yields_no_uploads_and_missing_folder_raises(spark, inbox):
    assert parse_uploads(read_statement_folder(spark, inbox)).isEmpty()
    with pytest.raises(ValueError, match="no folder"):
        read_statement_folder(spark, inbox / "misspelled")
