"""Shared fixtures: the Spark session, data directories and a small trained workspace."""

import os
import shutil
from functools import partial

import pytest

from demandloom.plans import training
from demandloom.schemas import TABLE_SCHEMAS
from demandloom.session import build_session, settings_of
from tests import awkward
from tests.building import FAST_MODELS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC to catch time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # The tests run many tiny queries, so the optimizing JIT would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def with_settings(spark):
    """Provide a context manager that temporarily overrides session settings."""
    return partial(settings_of, spark)


@pytest.fixture
def plan_of(capsys):
    """Provide a function that returns the formatted physical plan of a DataFrame."""

    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "workspace")


@pytest.fixture(scope="session")
def trained(spark, small_dir, tmp_path_factory):
    """Train small versions of both tree models; return the workspace and test-year predictions."""
    workspace_dir = str(tmp_path_factory.mktemp("trained"))
    predictions = training.train_tree_models(
        spark, small_dir, output_dir=workspace_dir, models=FAST_MODELS
    )
    return workspace_dir, predictions


@pytest.fixture
def trained_dir(trained, output_dir):
    """Return a copy of the trained workspace that a test can safely modify."""
    return shutil.copytree(trained[0], output_dir)
