"""Shared pytest fixtures for the Spark session and test datasets."""

import pytest
from pyspark.sql import SparkSession

from gridtally.session import session_builder
from tests import awkward
from tests.support import table_folder

# The suite runs thousands of tiny jobs, which gain nothing from the C2 JIT or a concurrent GC.
_SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=240m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    session = (
        session_builder("gridtally tests")
        .master("local[*]")
        .config("spark.driver.extraJavaOptions", _SHORT_JOB_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings, and restore them after the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Write the small edge-case tables to a temporary folder and return its path."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(folder)
    return str(folder)


@pytest.fixture(params=["sf0.001", "awkward"])
def tables(request) -> str:
    """Return the path to a folder of tables, parametrized over the test datasets."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_tables")
    return table_folder(request.param)
