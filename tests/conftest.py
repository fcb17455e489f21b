import os
import uuid

import pytest

from orderlake.session import local_session
from orderlake.sources.raw_zone import RawZone
from orderlake.sources.table import PartitionedTable
from tests.odd_snapshot import write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared session, in a time zone with DST, which must not affect any result."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    }
    session = local_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_snapshot_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return _get_snapshot_path("sf0.001")


@pytest.fixture(scope="session")
def large_data():
    return _get_snapshot_path("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def zone(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    return RawZone(spark, str(tmp_path / "raw"))


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path / "orders"))


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
