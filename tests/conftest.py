import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clipworks.session import STARTUP_SETTINGS
from tests.made_up import make_edge_case_tables
from tests.support import write_collection

# On tables this small, the JVM's optimizing JIT compiler costs more time than it saves.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession that allows one task retry. The unusual time zone exposes time-zone-dependent bugs."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a generated dataset of about 10,000 videos."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a small dataset in which nearly every row is an edge case."""
    return write_collection(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset with model weights but no input data."""
    weight_tables = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name.endswith("_weights")
    }
    return write_collection(tmp_path_factory.mktemp("empty"), **weight_tables)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out put")
