"""Tests for atomic writes of small files and size-bounded streaming replay of large tables."""

import errno
import os
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pyarrow.parquet as pq
import pytest

from tests.support import arrow_table
from yenbook.session import BATCH_BYTES
from yenbook.sources import files
from yenbook.streaming.feeds import catch_up, replay_table


def test_exactly_one_concurrent_create_succeeds(spark, tmp_path, monkeypatch):
    num_writers = 6
    num_rounds = 20
    original_write = files.write_file
    barrier = Barrier(num_writers, timeout=60)
    monkeypatch.setattr(
        files, "write_file", lambda *args: (original_write(*args), barrier.wait())
    )
    with ThreadPoolExecutor(num_writers) as pool:
        for round_num in range(num_rounds):
            path = f"{tmp_path}/{round_num}.json"
            futures = [
                pool.submit(files.create_text, spark, path, str(writer_id))
                for writer_id in range(num_writers)
            ]
            exception_types = [type(future.exception()) for future in futures]
            assert exception_types.count(FileExistsError) == num_writers - 1
            assert futures[int(files.read_text(spark, path))].exception() is None
    assert len(os.listdir(tmp_path)) == num_rounds


def test_create_rejects_existing_path_without_hard_link_support(
    spark, tmp_path, monkeypatch
):
    def raise_unsupported(*_):
        raise OSError(errno.ENOTSUP, "no hard links")

    monkeypatch.setattr(os, "link", raise_unsupported)
    path = f"{tmp_path}/odd name 100%/version.json"
    files.create_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "first"


def test_large_table_is_replayed_in_size_bounded_batches(spark, tmp_path, configure):
    table_dir = tmp_path / "entry_patches.parquet"
    table_dir.mkdir()
    for patch_id in range(10):
        pq.write_table(
            arrow_table("entry_patches", [{"patch_id": patch_id}]),
            table_dir / f"{patch_id}.parquet",
        )
    configure(
        {BATCH_BYTES: str(2 * max(file.stat().st_size for file in table_dir.iterdir()))}
    )
    batches = []
    patches_df = replay_table(spark, tmp_path, "entry_patches")
    writer = patches_df.writeStream.option("checkpointLocation", f"{tmp_path}/state")
    catch_up(
        writer.foreachBatch(
            lambda batch_df, _: batches.append(
                [row.patch_id for row in batch_df.collect()]
            )
        )
    )
    assert [len(batch) for batch in batches] == [2] * 5
    assert sorted(sum(batches, [])) == list(range(10))


def test_interrupted_replace_preserves_existing_file(spark, tmp_path, monkeypatch):
    def fail_mid_write(session, path: str, content: bytes) -> None:
        original_write(session, path, content[: len(content) // 2])
        raise InterruptedError

    path = f"{tmp_path}/dashboard.json"
    original_write = files.write_file
    for content in (b"first", b"second"):
        files.replace_file(spark, path, content)
    monkeypatch.setattr(files, "write_file", fail_mid_write)
    with pytest.raises(InterruptedError):
        files.replace_file(spark, path, b"third")
    assert files.read_text(spark, path) == "second" and not list(
        tmp_path.glob("*.draft")
    )
