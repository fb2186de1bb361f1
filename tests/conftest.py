"""Shared fixtures, including the Spark session and a small attribute sheet."""

import pytest

from firmfold import Catalog
from firmfold.session import session_builder
from tests.awkward import write_edge_case_tables
from tests.support import SPECS, frame

# The tests run many small query plans once each, so the optimizing JIT compiler isn't worth its overhead.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with DST, to expose any dependence on the session time zone."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def specs(spark):
    return frame(spark, "attribute_specs", SPECS)


@pytest.fixture(scope="session")
def catalog(specs):
    return Catalog.of(specs)


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
