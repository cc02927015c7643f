import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from postsignal.operators.sizing import CHUNK_BYTES, ROWS_PER_SALT, SMALL_TABLE_BYTES
from postsignal.plans.workspace import Workspace
from postsignal.session import build_session, session_defaults
from tests import brute_force
from tests.odd_tables import write_edge_case_tables

# Treat every table as large and nearly every key as skewed, so small inputs exercise the large-scale code paths.
LARGE_SCALE_CONFIG = {
    SMALL_TABLE_BYTES.setting: "0",
    ROWS_PER_SALT.setting: "5",
    CHUNK_BYTES.setting: "4000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone far from UTC, since results must not depend on the session time zone."""
    config = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(tables_root) -> str:
    return f"{tables_root}/sf0.01"


@pytest.fixture(scope="session")
def exact_baseline(data_dir):
    return brute_force.predict_kernel_ridge(data_dir)


@pytest.fixture(scope="session")
def small_dir(tables_root) -> str:
    return f"{tables_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with session_defaults(spark, LARGE_SCALE_CONFIG):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request) -> None:
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
