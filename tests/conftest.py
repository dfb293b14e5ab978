"""Shared fixtures: a Spark session, sample tables, and config overrides that force the large-data code paths."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import write_input_tables
from yenbook.session import BROADCAST_BYTES, SLICE_ROWS, build_session
from yenbook.sources import files
from yenbook.sources.books import Books


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of sample tables, which contain about ten thousand entries."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write the small edge-case tables to a temporary directory and return its path."""
    return write_input_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    """Parametrize a test over the sample and edge-case input directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure):
    """Force the large-data code paths on small inputs: sliced windows, salted joins and no broadcasts."""
    configure(
        {
            SLICE_ROWS: "3",
            BROADCAST_BYTES: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def make_books(spark, tmp_path):
    """Return a factory that creates a ``Books`` seeded with the given rows."""

    def make_store(**tables: list[dict]) -> Books:
        store = Books(spark, tmp_path / "books")
        store.adopt(write_input_tables(tmp_path / "inputs", **tables), *tables)
        return store

    return make_store


@pytest.fixture
def stopped_at_commit(monkeypatch):
    """Provide a context manager that simulates a crash just before the n-th commit becomes visible."""

    @contextmanager
    def fail_at_commit(commit_number: int = 1):
        original_create_text = files.create_text
        calls = []

        def create_text_or_fail(*args):
            calls.append(args)
            if len(calls) == commit_number:
                raise InterruptedError("stopped by the test")
            original_create_text(*args)

        with monkeypatch.context() as patcher, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patcher.setattr(files, "create_text", create_text_or_fail)
            yield

    return fail_at_commit
