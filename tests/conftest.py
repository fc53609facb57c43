"""Shared pytest fixtures."""

import pytest

from lotwise.runtime import build_session
from lotwise.warehouse import Warehouse
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a DST time zone. Results must not depend on the time zone."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # The optimising JIT and process spawn helper only add overhead to thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-Djdk.lang.Process.launchMechanism=VFORK"
        ),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Return a directory of small input tables with ties, boundary values and malformed data."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir, seed=1)
    return str(data_dir)
