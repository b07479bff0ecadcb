import os

import pytest
from pyspark.sql import SparkSession

from bidlake.operators.skew import HOT_KEY_ROWS_CONF
from bidlake.storage.lake import Lake
from bidlake.storage.location import Location
from tests.awkward_tables import write_edge_case_tables
from tests.fake_feed import FakeFeed
from tests.support import LOW_HOT_KEY_THRESHOLD, setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "3")
        # Use a time zone with DST to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        # Thousands of tiny jobs run faster without the JVM's optimizing (C2) compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Directory of sample tables, with about ten thousand filing rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables that consist mostly of edge cases."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def hot_keys(spark):
    """Lower the hot key threshold so that small tables exercise the skew handling code paths."""
    with setting(spark, HOT_KEY_ROWS_CONF, LOW_HOT_KEY_THRESHOLD):
        yield


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "folder"))


@pytest.fixture
def feed_of(tmp_path):
    """Factory for a fake feed of ``size`` records, where every fourth has funding year 2024."""

    def make_feed(size, **feed_options):
        records = [
            {"row_id": n, "funding_year": "2023" if n % 4 else "2024"}
            for n in range(size)
        ]
        return FakeFeed(records, tmp_path / "requests", **feed_options)

    return make_feed
