import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from stockflow.session import get_session
from tests.support import awkward
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "3g",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def side_by_side(request, finished_cases):
    """Run ``run_case(name)`` concurrently for all selected cases of the test and return the current case's result.

    Jobs on small tables spend most of their time waiting, so running several at once takes little longer than one.
    """

    def get_result(run_case):
        test_fn = request.function
        if test_fn not in finished_cases:
            names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_fn
            ]
            with ThreadPoolExecutor(4) as pool:
                finished_cases[test_fn] = {
                    name: pool.submit(run_case, name) for name in names
                }
        return finished_cases[test_fn][request.getfixturevalue("name")].result()

    return get_result


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def land(tmp_path):
    """Write rows to this test's data folder, adding one file per table on each call, and return the folder."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
