"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from creditgrove.plans.dataset import Dataset
from creditgrove.session import build_session
from tests.odd_rows import write_with_edge_cases

# Every example triggers Spark jobs, so use a few examples with many values each and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving time and a half-hour offset exposes results that depend on the time zone.
    # Failed tasks are retried once, to mimic task retries on a cluster.
    session = build_session(
        "creditgrove-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the test tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_root):
    """Path to a dataset large enough to measure model accuracy or estimation error."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory):
    """Path to a copy of the smallest dataset with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_with_edge_cases(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture(scope="session")
def live(data):
    return data.forest()


@pytest.fixture
def out(tmp_path):
    """Path to an empty temporary directory, as a string."""
    return str(tmp_path)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_dialect(spark, request):
    """A Spark session, parametrized with ANSI mode on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session
