import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from crossfoot.folders import Folder
from crossfoot.session import build_session
from tests.odd_rows import generate_edge_case_tables
from tests.support import write_warehouse

# The tests run many small queries, so favour fast JVM startup over peak performance.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
_STOP_MESSAGE = "stopped by the test"


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone far from UTC that observes DST to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small warehouse with many nulls, duplicates, ties and invalid dates, and return its path."""
    return write_warehouse(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(tmp_path_factory):
    """Provide a factory that writes a new warehouse and returns its path. Omitted tables are written empty."""
    return lambda **tables: write_warehouse(
        tmp_path_factory.mktemp("warehouse"), **tables
    )


@pytest.fixture
def run_with_stops(monkeypatch):
    """Provide a runner that injects a failure after each new output is published and restarts the job until it finishes.

    The runner returns the job's result and the number of injected failures.
    """
    original_publish = Folder.publish
    published = set()

    def publish_then_fail(folder, staging_dir, name, **options):
        original_publish(folder, staging_dir, name, **options)
        if (folder.path, name) not in published:
            published.add((folder.path, name))
            raise RuntimeError(_STOP_MESSAGE)

    def run(job):
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "publish", publish_then_fail)
            while True:
                try:
                    return job(), len(published)
                except (RuntimeError, StreamingQueryException) as error:
                    if _STOP_MESSAGE not in str(error):
                        raise

    return run
