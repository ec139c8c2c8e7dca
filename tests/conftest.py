import os

import pytest

from stintwise.runtime import build_session
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import LARGE_INPUT_CONF, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Fail on missing join keys instead of producing a Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables, which contain about 10,000 stored laps."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write the synthetic tables from `make_edge_case_tables` and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["small", "large"])
def any_size(request, spark):
    """Run a test twice: with the default config, and with the large-input code paths forced."""
    with settings(spark, LARGE_INPUT_CONF if request.param == "large" else {}):
        yield


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Run a test against both the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
