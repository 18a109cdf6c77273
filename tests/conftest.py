import os

import pytest
from mastmeter.session import create_local_session, session_settings
from mastmeter.streaming.runner import StreamRunConfig
from tests import awkward
from tests.support import FakeTopic, write_export


@pytest.fixture(scope="session")
def spark():
    # Run in UTC+05:45 to verify that results don't depend on the session time zone.
    session = create_local_session(
        "tests", 4, {"spark.sql.session.timeZone": "Asia/Kathmandu"}, memory="4g"
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that every join uses its large-table strategy."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def inbox(tmp_path):
    return FakeTopic(tmp_path / "topic")


@pytest.fixture
def run(tmp_path):
    return StreamRunConfig(str(tmp_path / "restart"), state_partitions=2)
