import os
from pathlib import Path

import pytest

from reeltally.operators.pieces import MIN_ROWS_SETTING
from reeltally.session import build_session
from tests import samples

# Test inputs are too small to justify the overhead of the optimising JIT compiler.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.sql.execution.arrow.localRelationThreshold": "256k",
            # Disable artifact isolation so restarted streams reuse previously generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data():
    """Return the directory containing the test tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward():
    return samples.make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture
def setting(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_pieces(setting):
    """Lower the minimum chunk size so that small inputs are split like large tables."""
    setting(MIN_ROWS_SETTING, 2)


@pytest.fixture
def locations(tmp_path):
    """Return a job's output and state directories."""
    return str(tmp_path / "output"), str(tmp_path / "state")
