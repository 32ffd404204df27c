import os
from contextlib import chdir
from pathlib import Path

import pytest

from legwork.plans.dataset import Dataset
from legwork.session import build_session
from tests.messy import make_messy_tables
from tests.support import LOW_LIMIT_SETTINGS, make_session, write_dataset

LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "8",
    # Lets the many test sessions share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start Spark outside the repository so that, as on a cluster, Python workers cannot import the library.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("legwork-tests", LOCAL_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(
    params=[{}, LOW_LIMIT_SETTINGS], ids=["usual-plan", "plan-for-huge-tables"]
)
def either_plan(request, spark):
    """A session parametrized over the default size limits and limits low enough for any table to exceed."""
    return make_session(spark, request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"]).resolve()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("messy"), make_messy_tables())


@pytest.fixture(scope="session")
def messy(spark, messy_dir) -> Dataset:
    return Dataset(spark, messy_dir)


@pytest.fixture(params=["medium_dir", "messy_dir"])
def either_dir(request) -> str:
    """A dataset directory, parametrized over the medium and messy datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})
