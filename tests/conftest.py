import os
from contextlib import contextmanager

import pytest

from stridelake.session import build_session
from stridelake.sinks.database import REHEARSAL, URL_ENV_VAR
from tests.awkward import build_edge_case_tables
from tests.helpers import write_tables
from tests.plain.reading import ReferenceDataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        # AQE would otherwise coalesce small tables into one partition, hiding bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with DST and a large UTC offset, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return ReferenceDataset(
        write_tables(
            tmp_path_factory.mktemp("awkward"), build_edge_case_tables(), files=3
        )
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return ReferenceDataset(write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(scope="session", autouse=True)
def rehearsal():
    """Override the database URL so tests never connect to a database configured in the environment."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(URL_ENV_VAR, REHEARSAL)
        yield


def load_sample_data(name):
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return ReferenceDataset(os.path.join(data_dir, name))


@pytest.fixture(scope="session")
def sample():
    return load_sample_data("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return load_sample_data("sf0.1")


@pytest.fixture(params=["awkward", "sample", "empty"])
def world(request):
    return request.getfixturevalue(request.param)
