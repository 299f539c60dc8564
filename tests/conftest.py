import os
from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.scaling import as_if_large
from tillhouse.session import SETTINGS
from tillhouse.sources.store import TableStore


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Use a zone with DST to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        # Fail on implicit cross joins.
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(params=["tiny", "as if large"])
def any_size(request, spark):
    """Run a test twice: with broadcast joins, and with the join strategies for large tables."""
    with as_if_large(spark) if request.param == "as if large" else nullcontext():
        yield
