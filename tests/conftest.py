"""Shared test fixtures: a local SparkSession and sample landing zones."""

import os
from functools import partial
from pathlib import Path

import pytest

from callcycle.operators.ordering import MAX_GROUP_ROWS_SETTING
from callcycle.plans import reports
from callcycle.plans.model import Model
from callcycle.session import session_builder
from tests.builders import make_five_store_dataset, write_landing
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("callcycle-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with daylight saving time to verify that no result depends on it.
        .config("spark.sql.session.timeZone", "America/Santiago")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["ordinary groups", "crowded groups"])
def any_group_size(request, spark):
    """Run a test twice: with defaults, and with all but the smallest groups treated as skewed."""
    overrides = {MAX_GROUP_ROWS_SETTING: 2} if request.param == "crowded groups" else {}
    with settings(spark, overrides):
        yield


@pytest.fixture
def landing(tmp_path):
    """Return a factory that writes a landing zone from lists of rows and returns its path."""
    return partial(write_landing, tmp_path / "landing")


@pytest.fixture(scope="session")
def scenario(tmp_path_factory) -> str:
    """Write the landing zone for the five-store scenario and return its path."""
    return write_landing(
        tmp_path_factory.mktemp("five-stores"), **make_five_store_dataset()
    )


@pytest.fixture(scope="session")
def model(spark, scenario) -> Model:
    """Build the model for the five-store scenario with the default rules."""
    full_model = Model.from_landing(spark, scenario, details=None)
    return full_model.share(
        *reports.SHARED_TABLES, "backlog", "registry", "activity", "dim_store"
    )
