"""One Spark session for all tests, and the data folders that they share."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    # On tiny inputs the JVM's optimising compiler costs more time than it saves.
    quick_start = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("JAVA_TOOL_OPTIONS", quick_start)
    # A zone far from UTC shows up any result that depends on the session's zone.
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    """Models, but no samples at all."""
    emptied = {name: [] for name in odd_tables.TABLES if not name.startswith("forest_")}
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), **emptied)


@pytest.fixture(params=["sample_data", "odd_data", "empty_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Shrink every size limit, so that a few rows take the paths that are meant for billions."""
    for name, value in {
        "joins.RUN_BITS": 1,
        "profiling.SLICE_BITS": 2,
        "profiling.MAX_LISTED_ROWS": 5,
        "sampling.BUCKET_BITS": 2,
        "sampling.MAX_RANKED_TICKETS": 8,
        "sampling.COPIES_PER_RUN": 3,
    }.items():
        monkeypatch.setattr(f"gradewood.operators.{name}", value)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
