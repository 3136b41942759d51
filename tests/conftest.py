"""Shared pytest fixtures for the Spark session and test data directories."""

import itertools
import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from curvewatch.session import build_session
from tests.support import write_datasets

# Disable Hypothesis timing checks, since CPU contention with Spark makes them unreliable.
settings.register_profile(
    "beside_spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session with a large UTC offset to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        local_cores=os.cpu_count(),
        settings={
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample datasets for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture
def datasets(tmp_path):
    """Return a factory that writes the given rows as raw datasets and returns their directory."""
    counter = itertools.count()
    return lambda **rows: write_datasets(tmp_path / f"data-{next(counter)}", **rows)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
