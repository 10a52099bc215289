import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quoteloom.session import configure
from tests.odd_data import write_edge_case_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with a half-hour offset and DST, neither of which should affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        # The next two settings let streaming jobs reuse the codegen cache across their many restarts.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["small_data", "odd_data"])
def data_dir(request) -> str:
    """Parametrize a test over the smallest provided dataset and the generated edge-case dataset."""
    return request.getfixturevalue(request.param)
