import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from panelmend.session import create_local_session
from panelmend.sources.scratch import SHARED_FOLDER_SETTING
from tests import made_up

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared"))}
    # Tests read the metrics of completed stages, and by default Spark evicts even some recent ones past 1,000 stages.
    settings["spark.ui.retainedStages"] = "100000"
    session = create_local_session(cores=4, memory="4g", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(sample_data: Path) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(sample_data: Path) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def hostile_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("hostile"), **made_up.hostile_tables(seed=7)
    )
