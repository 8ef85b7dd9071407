import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Written tables and checkpoints of the tests go to a folder of this run.
    shared = str(tmp_path_factory.mktemp("shared"))
    spark = (
        SparkSession.builder.master("local[4]")
        .appName("clickscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", shared)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()
