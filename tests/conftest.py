import os

import pytest

from gaugewell import schemas
from gaugewell.session import build_session
from gaugewell.sources.storage import create_small_df
from tests.builders import SPECS, generate_edge_case_tables, write_dataset

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession in a daylight-saving time zone to expose any dependence on the session time zone."""
    session = build_session(
        "gaugewell-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder with the sample datasets"
    )


@pytest.fixture(scope="session")
def specs(spark):
    return create_small_df(spark, SPECS, schemas.METRIC_SPEC)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )
