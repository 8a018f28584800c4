from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import CHECKPOINT_SETTING, build_session
from tests.builders import write_data_folder
from tests.odd_rows import EDGE_CASE_ROWS

# Jobs on tiny inputs finish before the optimizing JIT compiler pays off.
FAST_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        # Keep the checkout off the workers' sys.path, as on a cluster where the package isn't installed.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def large_scale_spark(spark) -> SparkSession:
    """Return a session with automatic broadcast joins and partition coalescing disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, sample_dir) -> str:
    """Return a data folder containing the sample tables plus the edge-case rows."""
    tables = {
        table: pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist() + rows
        for table, rows in EDGE_CASE_ROWS.items()
    }
    return write_data_folder(tmp_path_factory.mktemp("odd"), tables)
