import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import make_edge_case_tables
from tests.support import configured, write_registry


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "2g")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a non-UTC zone to catch jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        # The next four settings reduce startup overhead for the many small test queries.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_registry(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_registry(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins so that jobs take their large-data code paths."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
