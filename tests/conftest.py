import os

import pytest

from quotelake.operators.skew import MIN_PIECE_ROWS_SETTING
from quotelake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "quotelake-tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # As on a cluster, workers cannot import the package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tiny_pieces(spark):
    """Lower the hot-key threshold so that small test data exercises the slicing and salting code paths."""
    spark.conf.set(MIN_PIECE_ROWS_SETTING, "4")
    yield
    spark.conf.unset(MIN_PIECE_ROWS_SETTING)
