import os

import pytest

from stillwell.operators.joins import BROADCAST_BYTES_CONF
from stillwell.session import build_session
from tests.build import StreamingDirs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST and a half-hour offset to expose time zone dependence."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler; its overhead does not pay off for thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session(4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return sample_folder("sf0.01")


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingDirs(tmp_path)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(settings):
    """Treat every table as too large to broadcast."""
    settings({BROADCAST_BYTES_CONF: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"})
