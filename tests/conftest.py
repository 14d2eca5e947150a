import os
import tempfile

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", SparkConf().get("spark.checkpoint.dir")
                       or tempfile.mkdtemp(prefix="shoplens-tests-")))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def warehouse(spark):
    from shoplens.plans.inputs import new_warehouse

    return new_warehouse(spark, "tests")


@pytest.fixture
def workdir(spark):
    from shoplens.plans.inputs import new_workspace

    return new_workspace(spark, "tests")
