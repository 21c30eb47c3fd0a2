"""Shared fixtures for Spark sessions, test data directories and fault injection."""

import os
from contextlib import contextmanager

import pytest

from tallyhouse.session import build_session
from tallyhouse.storage.files import Location
from tests import awkward
from tests.support import create_warehouse, write_data_dir

_STOP_MESSAGE = "stopped by the test"
_MAX_RUNS = 50


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        # Use a time zone with DST to expose unintended conversions of timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return create_warehouse(spark, tmp_path)


@pytest.fixture(scope="module")
def despite_stops():
    """Yield a runner that retries a job, injecting a failure just before and after each commit."""
    original_rename = Location.rename
    faulty_roots = []
    failures = []

    def fail_once(phase, target):
        if (
            target.path.startswith(tuple(faulty_roots))
            and (phase, target.path) not in failures
        ):
            failures.append((phase, target.path))
            raise InterruptedError(_STOP_MESSAGE)

    def rename_with_failures(source, target):
        fail_once("before", target)
        original_rename(source, target)
        fail_once("after", target)

    def run_with_retries(warehouse, job):
        root = f"{warehouse.root.path}/"
        faulty_roots.append(root)
        for _ in range(_MAX_RUNS):
            try:
                result = job()
            except Exception as error:
                if _STOP_MESSAGE not in str(error):
                    raise
            else:
                assert any(path.startswith(root) for _, path in failures)
                return result
        pytest.fail("the job repeats writes that had already taken effect")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "rename", rename_with_failures)
        yield run_with_retries


@pytest.fixture(scope="session")
def stop_at():
    """Yield a context manager that fails a table's commit and expects ``InterruptedError``."""
    original_write_text = Location.write_text
    faulty_dirs = set()

    def write_with_failures(file, text):
        if file.path.rpartition("/")[0] in faulty_dirs:
            raise InterruptedError(_STOP_MESSAGE)
        original_write_text(file, text)

    @contextmanager
    def fail_on_commit(warehouse, table_name):
        table_dir = warehouse.table(table_name).location.path
        faulty_dirs.add(table_dir)
        with pytest.raises(InterruptedError):
            yield
        faulty_dirs.remove(table_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "write_text", write_with_failures)
        yield fail_on_commit
