import os
import sys

import pytest
from pyspark.sql import SparkSession

from starsift.sources.storage import SHARED_FOLDER_CONFIG_KEY
from starsift.sources.tables import TABLE_SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import read_table_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_CONFIG_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    """Return a data directory with enough reviews to train the models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tiny_dir, tmp_path_factory):
    """Return a data directory with the tiny tables plus edge-case rows for every rule."""
    tables = {
        name: read_table_rows(tiny_dir, name) + EDGE_CASE_ROWS[name]
        for name in TABLE_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def stop_words(tiny_dir):
    return [row["word"] for row in read_table_rows(tiny_dir, "stop_words")]
