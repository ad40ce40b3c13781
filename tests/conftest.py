import os
from contextlib import chdir
from pathlib import Path

import pytest

from tests import archives
from tickmood.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession. Uses a non-UTC time zone because results must not depend on that setting."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    test_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Full JIT compilation costs more CPU time than it saves on short test jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        # Disable checksum files: the tests write many tiny files, so the overhead would dominate run time.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    # Start Spark outside the repository so that Python workers cannot import this package, as on a cluster.
    with chdir(tmp_dir):
        session = build_session("tests", test_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Directory containing the sample archives sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """An archive with enough posts to train on."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A small archive that consists largely of edge cases."""
    return archives.write_archive(
        tmp_path_factory.mktemp("awkward"), **archives.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """An archive with a model but no data rows."""
    return archives.write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def archive_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty archives."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config. Original values are restored on teardown."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate production-scale data."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
