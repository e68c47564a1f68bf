import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import EdgeCaseTables
from tests.support import FORCE_SKEW_HANDLING_CONF, configured, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return EdgeCaseTables(1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def split(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the code paths for skewed keys and large tables."""
    with configured(spark, FORCE_SKEW_HANDLING_CONF):
        yield
