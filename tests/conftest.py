"""Fixtures for the shared Spark session and the sample tables under ``$TEST_DATA_DIR``."""

import os
from pathlib import Path

import pytest

from tallydock.runtime.session import build_session

pytest.register_assert_rewrite("tests.support")

DATA_DIR = os.environ.get("TEST_DATA_DIR")
# Prefer the "odd" dataset when available: it is the same size as "sf0.01" but also has nulls and duplicates.
_DEFAULT_SET = "odd" if DATA_DIR and Path(DATA_DIR, "odd").is_dir() else "sf0.01"
SAMPLE_SETS = os.environ.get("TEST_DATA_SETS", _DEFAULT_SET).split(",")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, so the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # Hadoop spawns a process for each local file it creates, so skip checksum files and _SUCCESS markers.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return session


def _get_sample_folder(name: str) -> str:
    if not DATA_DIR:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(DATA_DIR, name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return _get_sample_folder("sf0.001")


@pytest.fixture(params=SAMPLE_SETS)
def sample_dir(request) -> str:
    """Parametrize a test over the sample dataset directories."""
    return _get_sample_folder(request.param)


@pytest.fixture(params=[*SAMPLE_SETS, "made-up"])
def tables_dir(request) -> str:
    """Parametrize a test over the sample datasets and the synthetic tables from its module's ``odd_dir`` fixture."""
    return (
        request.getfixturevalue("odd_dir")
        if request.param == "made-up"
        else _get_sample_folder(request.param)
    )


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(session_settings):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
