import os
from contextlib import ExitStack

import pytest

from orderloom import settings
from orderloom.sources.scratch import scratch_schema
from orderloom.sources.tables import VersionedTable
from tests import datasets
from tests.helpers import LARGE_DATA_CONF, session_settings

QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = (
        settings.session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(folder / "warehouse"))
        .config("spark.driver.memory", "4g")
        # On inputs this small, compiling code takes longer than running it.
        .config("spark.driver.extraJavaOptions", QUICK_START_JVM)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return datasets.write_folder(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def schema(spark):
    return scratch_schema(spark)


@pytest.fixture
def table(spark, schema):
    """Return a factory that opens a fresh table handle in the test schema, as after a restart."""
    return lambda name="target", **options: VersionedTable(
        spark, f"{schema}.{name}", **options
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session config until the end of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(session_settings(spark, overrides))


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_CONF)
