import os
from functools import cache
from pathlib import Path

import pytest

from muletrace.queries import runs
from muletrace.session import build_session
from muletrace.sources.scratch import clear_scratch
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables

_cached_run = cache(runs.specified_run)


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to amortize the cost of the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # This time zone has a DST transition during the simulated month, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("muletrace-tests", conf)
    yield session
    clear_scratch(session)


@pytest.fixture(scope="session")
def sample_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)
