import os

import pytest
from pyspark.sql import DataFrameWriter

from starmart.session import (
    BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    MAX_TABLE_LOADS,
    get_session,
)
from tests.messy import generate_messy_tables
from tests.rows import write_tables

# Thresholds low enough that small test datasets exercise all the code paths meant for large data.
LOW_THRESHOLD_CONF = {
    BROADCAST_BYTES.name: "0",
    MAX_GROUP_ROWS.name: "7",
    MAX_TABLE_LOADS.name: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tight_spark(spark):
    session = spark.newSession()
    for name, value in LOW_THRESHOLD_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "tight_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def written(monkeypatch):
    """Record every Parquet write in a dict of output path to DataFrame."""
    original_parquet = DataFrameWriter.parquet
    writes = {}

    def record_write(writer, path):
        writes[path] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
