"""Shared pytest fixtures."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fieldobs.session import build_session
from fieldobs.sources import filesystem
from tests.awkward_data import generate_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "8g",
        # The tests run thousands of tiny tasks, for which the JVM's optimising compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory of realistic sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a directory of small input tables with many invalid records and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a directory where every input table has its schema but no rows."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(), ())
    )


@pytest.fixture(params=["sample_data", "awkward_data"])
def data(request: pytest.FixtureRequest) -> Path:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_at_commit() -> Callable[[int], AbstractContextManager]:
    """Simulate a crash: within ``stop_at_commit(n)``, a job fails after its n-th write but before committing it."""

    @contextmanager
    def fail_at_commit(commit_number: int) -> Iterator[None]:
        original_publish = filesystem.publish_text
        commit_counter = count(1)

        def publish_or_fail(*args: object) -> None:
            if next(commit_counter) == commit_number:
                raise InterruptedError("stopped by the test")
            original_publish(*args)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(filesystem, "publish_text", publish_or_fail)
            yield

    return fail_at_commit
