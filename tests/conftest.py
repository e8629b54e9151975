import os
from pathlib import Path

import pytest

from linkloom import build_session, workspace
from tests import made_up
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "linkloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Small jobs are dominated by planning, compilation and file commit overhead.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Keep task metrics up to date for the tests that measure shuffles.
            "spark.ui.liveUpdate.period": "0",
            # Use a zone far from UTC to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    workspace.clear(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that contains the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return made_up.write_collection(
        made_up.edge_case_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return made_up.write_collection({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
